"""Streams with state: stopped and started again, repeated and late messages.

All messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rookery.operators import live, profiles
from rookery.plans import live_jobs
from rookery.sources.feed import accepted_messages, decode_game_feed
from rookery.streaming import feed_streams, keyed_state, profile_streams

T0 = dt.datetime(2025, 3, 29, 9, 0, 0)
FEED = "msg_id long, topic string, publish_ts timestamp, payload string"
LIVE = "msg_id long, received_ts timestamp, payload string"


def _after(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _game(msg_id, game_id, seconds, white="ann", black="bob", winner=None, published=None, kind="blitz"):
    millis = int(_after(seconds).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    moves = [{"moveNumber": 1,
              "white": {"figure": "ROOK", "moveType": "CHECK", "field": "e4", "pgnNotation": "Re4+", "check": True},
              "black": {"figure": "KING", "moveType": "CASTLING_SHORT", "field": "O-O", "pgnNotation": "O-O"}},
             {"moveNumber": 2, "white": {"figure": "PAWN", "moveType": "NORMAL", "field": "a3", "pgnNotation": "a3"}}]
    body = {"gameId": game_id, "gameType": kind, "rated": True, "timestamp": millis, "moves": moves,
            "whitePlayer": {"name": white, "rating": 2000}, "blackPlayer": {"name": black, "rating": 1500},
            "winner": winner and {"name": winner, "color": "white" if winner == white else "black"}}
    return msg_id, "t", _after(published if published is not None else seconds), json.dumps(body)


def _move(msg_id, game, seconds, fen):
    stamp = _after(seconds).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return msg_id, T0, json.dumps({"fen": fen, "lm": "e2e4", "game_id": game, "timestamp": stamp})


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "root")


def _append(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_split_of_moves_survives_a_restart(spark, folder):
    first = [_move(1, "g", 20, "f2"), _move(2, "g", 30, "f3"), _move(3, "g", 10, "f1"), _move(4, "h", 0, "x")]
    rest = [_move(5, "g", 30, "f3"), _move(6, "g", 150, "f4"), _move(7, "g", 10, "f1"), _move(8, "g", 95, "f5"),
            _move(9, "g", 10, "f1"), (10, T0, "{not json")]
    state = f"{folder}/state"
    _append(spark, folder, "live_feed", first, LIVE)
    assert live_jobs.order_live_moves(spark, folder, folder=state).count() == 4
    _append(spark, folder, "live_feed", rest, LIVE)
    again = live_jobs.order_live_moves(spark, folder, folder=state)
    whole = live.order_live_moves(live_jobs.moves(spark, folder), 60).select(again.columns)
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))
    assert {(r.fen, r.seq, r.is_late) for r in again.where("game_id = 'g'").collect()} == {
        ("f1", 1, False), ("f2", 2, False), ("f3", 3, False), ("f5", 4, False), ("f4", 5, False), ("f1", None, True)}


def test_rating_totals_wait_for_the_clock(spark, folder):
    _append(spark, folder, "game_feed", [_game(1, "a", 0), _game(2, "b", 10, black="cy"), _game(3, "b", 10, black="cy")], FEED)
    found = {(r.player, r.due_ts): r.rating_total for r in feed_streams.delayed_rating_totals(spark, folder).collect()}
    # The clock stands at second 10, so nothing of the game at second 10 is due.
    assert found == {("ann", _after(2)): 4000, ("bob", _after(2)): 1500}


def test_snapshots_follow_the_clock_and_end_with_a_marker(spark, folder):
    day = 86_400
    arrivals = [[_game(1, "b", 20), _game(2, "a", 10, winner="ann")], [_game(3, "c", 100, "cy", "di")],
                [_game(4, "d", 8 * day, "cy", "di")], [_game(5, "e", 9 * day, "cy", "di")]]
    for rows in arrivals:
        _append(spark, folder, "game_feed", rows, FEED)
    stream = accepted_messages(feed_streams.read_table_stream(spark, feed_streams.feed_pattern(folder), 1))
    found = feed_streams.store_stream(keyed_state.profile_snapshots(stream), "snapshots").where("player = 'ann'")
    rows = [(r.snapshot_ts, r.is_empty, [(g.game_id, g.result) for g in r.games])
            for r in found.orderBy("snapshot_ts").collect()]
    assert rows == [(_after(100), False, [("a", "WON"), ("b", "DRAW")]), (_after(8 * day), True, [])]


def test_profiles_do_not_depend_on_batches(spark, folder):
    # Game "a" is sent again with another player, game "b" with another winner.
    arrivals = [[_game(1, "a", 0, winner="ann"), _game(2, "b", 10, winner="ann"), _game(3, "z", -10 * 86_400)],
                [_game(4, "c", 5, kind="rapid"), _game(5, "a", 0, white="eve")], [_game(6, "b", 10, winner="bob")]]
    for rows in arrivals:
        _append(spark, folder, "game_feed", rows, FEED)
    stored = profile_streams.player_profile_documents(spark, folder, max_files=1)
    games = decode_game_feed(spark.read.parquet(f"{folder}/game_feed.parquet"))
    recent = profiles.recent_games(profiles.player_events(games), profile_streams.AS_OF, 7)
    whole = profiles.profile_documents(recent).select(stored.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, whole.collect()))
    assert {(r.player, r.scope): (r.total_games_played, r.total_wins) for r in stored.collect()} == {
        ("ann", "blitz"): (1, 0), ("ann", "rapid"): (1, 0), ("ann", "summed"): (2, 0),
        ("bob", "blitz"): (2, 1), ("bob", "rapid"): (1, 0), ("bob", "summed"): (3, 1),
        ("eve", "blitz"): (1, 0), ("eve", "summed"): (1, 0)}


def test_last_delivery_counts_in_feed_reports(spark, folder):
    _append(spark, folder, "game_feed", [_game(1, "a", 0, winner="ann"), _game(2, "a", 7200, winner="bob")], FEED)
    hour = feed_streams.games_per_type_hourly(spark, folder).collect()
    assert [(r.window_start, r.games, r.white_wins, r.black_wins) for r in hour] == [(_after(7200), 1, 0, 1)]
    assert {r.window_start for r in feed_streams.games_sliding_window(spark, folder).collect()} == {
        _after(7200 - 900 * k) for k in range(4)}
    routed = feed_streams.fan_out_finished_games(spark, folder).collect()
    assert [(r.route, r.game_id, r.ts) for r in routed] == [("rated", "a", _after(7200))]


def _status(msg_id, game, seconds, status, turns=None):
    stamp = _after(seconds).strftime("%Y-%m-%dT%H:%M:%SZ")
    return msg_id, T0, json.dumps({"id": game, "speed": "blitz", "rated": True, "turns": turns, "timestamp": stamp,
                                   "status": status and {"name": status}, "players": {"white": {"user": {"name": "ann"}}}})


def test_closed_live_games_have_all_moves(spark, folder):
    arrivals = [[_status(1, "g", 0, "started"), _move(2, "g", 20, "f2"), _move(3, "g", 10, "f1"), _move(4, "open", 5, "x")],
                [_status(5, "g", 60, "resign", 9), _status(6, "g", 50, "mate", 4), _status(7, "bare", 9, "aborted")],
                [_move(8, "g", 20, "f2"), _move(9, "g", 30, "f3"), _status(10, "open", 9, None), (11, T0, "{cut")]]
    for rows in arrivals:
        _append(spark, folder, "live_feed", rows, LIVE)
    for files in (1, None):
        games = {r.game_id: r for r in live_jobs.finished_live_games(spark, folder, max_files=files).collect()}
        assert games.keys() == {"g", "bare"}
        game = games["g"]
        assert [(m.event_ts, m.fen, m.lm) for m in game.moves] == [(_after(10 * k), f"f{k}", "e2e4") for k in (1, 2, 3)]
        assert (game.white, game.black, game.status, game.ended_ts, game.missing_moves) == (
            "ann", None, "resign", _after(60), 6)
        assert games["bare"].moves == [] and games["bare"].missing_moves is None
