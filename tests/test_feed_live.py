"""Feed decoding and live move ordering on made-up messages and odd rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from rookery.operators import live, profiles
from rookery.sources.feed import decode_game_feed, parse_game_feed
from rookery.sources.live import parse_live_feed
from rookery.sources.polled import normalize_polled, parse_polled
from rookery.streaming import feed_streams

T0 = dt.datetime(2025, 3, 5, 9, 0, 0)


def _game(game_id, figure="PAWN", winner=None):
    # A made-up finished-game message for the test.
    return json.dumps({
        "gameId": game_id, "gameType": "ultraBullet", "rated": True,
        "whitePlayer": {"name": "w", "rating": 2000}, "blackPlayer": {"name": "b", "rating": 1900},
        "winner": winner, "terminationType": "resign", "timestamp": 1741165200000,
        "moves": [{"moveNumber": 1,
                   "white": {"figure": figure, "moveType": "NORMAL", "field": "e4",
                             "pgnNotation": "e4", "secondsLeft": 14, "check": False},
                   "black": None}]})


def test_decode_rejects_and_deduplicates(spark):
    rows = [(1, "t", T0, _game("A")), (2, "t", T0, _game("A")),
            (3, "t", T0, _game("B", figure="ARCHBISHOP")), (4, "t", T0, _game("C")[:40]),
            (5, "t", T0, _game("D", winner={"name": "w", "color": "white"}))]
    raw = spark.createDataFrame(rows, "msg_id long, topic string, publish_ts timestamp, payload string")
    reasons = {r.msg_id: r.reject_reason for r in parse_game_feed(raw).collect()}
    assert reasons == {1: None, 2: None, 3: "unknown_piece", 4: "malformed_json", 5: None}
    games = decode_game_feed(raw)
    assert sorted((r.game_id, r.msg_id) for r in games.collect()) == [("A", 2), ("D", 5)]
    events = {(r.game_id, r.color): r for r in profiles.player_events(games).collect()}
    assert events[("D", "WHITE")].result == "WON" and events[("D", "BLACK")].result == "LOST"
    assert events[("A", "WHITE")].result == "DRAW" and events[("A", "WHITE")].scope == "others"
    assert len(events[("A", "BLACK")].moves) == 0


def _move(msg_id, game, seconds, fen):
    # A made-up live move event for the test.
    stamp = (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return (msg_id, T0, json.dumps({"fen": fen, "lm": "e2e4", "wc": 60, "bc": 60,
                                    "game_id": game, "timestamp": stamp}))


def test_order_live_moves(spark):
    # Move 1 is held back until after move 3 (on time, reordered), repeated
    # once on time, and arrives again two minutes late.
    rows = [_move(1, "g", 20, "f2 b"), _move(2, "g", 30, "f3 w"), _move(3, "g", 10, "f1 w"),
            _move(4, "g", 30, "f3 w"), _move(5, "g", 150, "f4 b"), _move(6, "g", 10, "f1 w"),
            (7, T0, "{not json"), (8, T0, json.dumps({"id": "g", "status": {"name": "started"},
                                                       "timestamp": "2025-03-05T09:00:00Z"}))]
    raw = spark.createDataFrame(rows, "msg_id long, received_ts timestamp, payload string")
    parsed = parse_live_feed(raw)
    kinds = {r.msg_id: r.kind for r in parsed.collect()}
    assert kinds[7] is None and kinds[8] == "metadata" and kinds[1] == "move"
    moves = parsed.filter(F.col("kind") == "move")
    got = sorted((r.fen, r.is_late, r.seq, r.prev_fen)
                 for r in live.order_live_moves(moves, 60).collect())
    assert got == [("f1 w", False, 1, None), ("f1 w", True, None, None),
                   ("f2 b", False, 2, "f1 w"), ("f3 w", False, 3, "f2 b"),
                   ("f4 b", False, 4, "f3 w")]
    state = live.live_game_state(parsed.filter(F.col("kind").isNotNull())).collect()[0]
    assert state.status == "started" and state.fen == "f4 b"


def test_piece_on_reads_fen_board(spark):
    fen = "rnbqkbnr/pppppppp/8/8/4P3/8/PPPP1PPP/RNBQKBNR b KQkq - 0 1"
    df = spark.createDataFrame([(fen, "e4"), (fen, "e8"), (fen, "d5")], "fen string, sq string")
    got = [r[0] for r in df.select(live.piece_on(F.col("fen"), F.col("sq"))).collect()]
    assert got == ["Pawn", "King", None]


def test_feed_tables_decode_on_odd_rows(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/game_feed.parquet")
    games = decode_game_feed(raw)
    assert games.count() == games.select("game_id").distinct().count()
    assert parse_game_feed(raw).filter("reject_reason is not null").count() > 0


def test_records_roundtrip_keeps_awkward_values(spark, tmp_path):
    from rookery.streaming.feed_streams import records_roundtrip
    # Made-up player names for the test: empty, quoted, multi-line, Unicode, NULL.
    rows = [("g1", "blitz", True, "", 1, 'say "hi", ok', None, None, "", T0),
            ("g2", None, None, "line\nbreak", None, "Ünïcødé ♞", 2, "x,y", None, None)]
    games = spark.createDataFrame(rows, "game_id string, game_type string, rated boolean, "
                                        "white string, white_rating int, black string, "
                                        "black_rating int, winner_name string, "
                                        "termination_type string, ts timestamp")
    back = records_roundtrip(games, str(tmp_path / "rt"))
    for fmt in ("csv", "json"):
        got = back.filter(F.col("format") == fmt).drop("format")
        assert got.exceptAll(games).count() == 0 and games.exceptAll(got).count() == 0, fmt


DELIVERY = "msg_id long, topic string, publish_ts timestamp, payload string"


def test_retries_replace_and_faults_are_named(spark, tmp_path):
    # Made-up deliveries: a game sent again with another winner, and one of each fault.
    odd_case = _game("E").replace("PAWN", "pawn").replace("NORMAL", "en_passant")
    no_type = _game("F").replace('"moveType": "NORMAL", ', "")
    feed = [(1, "t", T0, _game("A")), (9, "t", T0, _game("")), (10, "t", T0, None), (11, "t", T0, "[1]")]
    retries = [(1, "t", T0, _game("A", winner={"name": "w", "color": "white"})), (2, "t", T0, odd_case),
               (3, "t", T0, no_type), (4, "t", T0, _game("G", figure=None))]
    for name, rows in (("game_feed", feed), ("feed_retries", retries)):
        spark.createDataFrame(rows, DELIVERY).write.parquet(f"{tmp_path}/{name}.parquet")
    games = {r.game_id: r for r in feed_streams.decoded_games(spark, str(tmp_path)).collect()}
    assert set(games) == {"A", "E"} and games["A"].winner_name == "w"
    assert games["E"].white_moves[0].figure == "PAWN" and games["E"].white_moves[0].move_type == "EN_PASSANT"
    assert games["E"].black_moves == [None]
    rejects = {(r.source, r.msg_id): r.reason for r in feed_streams.feed_rejects(spark, str(tmp_path)).collect()}
    assert rejects == {("game_feed", 9): "missing_id", ("game_feed", 10): "malformed_json",
                       ("game_feed", 11): "malformed_json", ("feed_retries", 3): "unknown_move_type",
                       ("feed_retries", 4): "unknown_piece"}


def test_polled_games_take_the_feeds_shape(spark):
    # Made-up response lines of a web API.
    def line(game_id, black=None, **more):
        return json.dumps({"id": game_id, "rated": True, "speed": "classical", "createdAt": 1741165200000,
                           "players": {"white": {"user": {"name": "w"}, "rating": 2000},
                                       "black": black or {"user": {"name": "b"}, "rating": 1900}}, **more})
    text = '[Event "x"]\n\n1. e4 { [%clk 0:01:05] } 1... O-O-O 2. exd8=Q+ Kxd8 3. Qh5# 1-0'
    rows = [(1, T0, line("A", status="started")), (2, T0 + dt.timedelta(1), line("A", winner="black", pgn=text)),
            (3, T0, '{"error": "slow down"}'), (4, T0, line("B", black={"aiLevel": 3})), (5, T0, line("C")[:30]),
            (6, T0, line("D", clock={"initial": 60, "increment": 1}).replace("classical", "bullet")), (7, T0, None)]
    parsed = parse_polled(spark.createDataFrame(rows, "msg_id long, fetched_at timestamp, body string"))
    assert {r.msg_id: r.set_aside for r in parsed.collect() if r.set_aside} == {
        3: "error", 4: "computer_opponent", 5: "malformed_json", 7: "malformed_json"}
    games = {r.game_id: r for r in normalize_polled(parsed).collect()}
    a, d = games["A"], games["D"]
    assert set(games) == {"A", "D"} and a.winner_name == "b" and a.tc_initial == 0 and d.tc_initial == 60
    assert a.topic.endswith("_others") and d.topic.endswith("_bullet") and d.white_moves == d.black_moves == []
    assert [(m.move_number, m.figure, m.move_type, m.field) for m in a.white_moves] == [
        (1, "PAWN", "NORMAL", "e4"), (2, "PAWN", "PROMOTION", "d8"), (3, "QUEEN", "CHECKMATE", "h5")]
    assert [m and m.move_type for m in a.black_moves] == ["CASTLING_LONG", "CAPTURE", None]
    assert a.white_moves[0].seconds_left == 65
