"""Input that once lost rows or stopped a job.  All games are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from rookery.operators.live import order_live_moves, piece_on
from rookery.sources.archive import game_records
from rookery.streaming.feed_streams import delivered_games, hourly_counts, records_roundtrip


def _message(k: int, game: str, day: int):
    ended = dt.datetime(2025, 3, day, 10, tzinfo=dt.timezone.utc)
    payload = {
        "gameId": game, "gameType": "blitz", "rated": True, "startDate": {"date": f"2025-03-{day:02}", "time": "09:50:00"},
        "whitePlayer": {"name": "w", "rating": 1500}, "blackPlayer": {"name": "b", "rating": 1500}, "winner": None,
        "terminationType": "draw", "timestamp": int(ended.timestamp() * 1000),
        "timeControl": {"initial": 180, "increment": 0}, "moves": []}
    return payload


def test_late_and_repeated_games_count_once(spark, tmp_path):
    root = str(tmp_path)
    deliveries = [("a", 1, 1), ("b", 9, 9), ("late", 2, 5), ("a", 1, 12)]
    for k, (game, played, published) in enumerate(deliveries):
        row = (k, "chess_finished_games_transformed_blitz", 0, k,
               dt.datetime(2025, 3, published), json.dumps(_message(k, game, played)))
        spark.createDataFrame([row], "msg_id long, topic string, kafka_partition int, kafka_offset long, "
                              "publish_ts timestamp, payload string").write.mode("append").parquet(
            f"{root}/game_feed.parquet")
    games = delivered_games(spark, root, "late_and_repeated", max_files=1)
    assert hourly_counts(games).agg(F.sum("games")).first()[0] == 3


def test_moves_without_a_time_are_kept(spark):
    rows = [(k, "g", None if k < 2 else dt.datetime(2025, 3, 1, 0, 0, k), f"f{k}", "e2e4") for k in range(4)]
    moves = spark.createDataFrame(rows, "msg_id long, game_id string, event_ts timestamp, fen string, lm string")
    assert order_live_moves(moves).count() == 4


def test_square_that_is_none_has_no_piece(spark):
    row = spark.range(1).select(piece_on(F.lit("8/8/8/8/8/8/8/K7 w - - 0 1"), F.lit("8q")).alias("x"),
                                piece_on(F.lit("8/8/8/8/8/8/8/K7 w - - 0 1"), F.lit("a1")).alias("y")).first()
    assert row["x"] is None and row["y"] == "King"


def test_many_blank_lines_after_a_game(spark):
    lines = ['[Event "x"]', "", "1. e4 e5", *[""] * 20000]
    table = spark.createDataFrame([(k, "f", text) for k, text in enumerate(lines)], "line_id long, file_name string, line string")
    assert game_records(table).first()["record_text"] == '[Event "x"]\n\n1. e4 e5'


def test_padded_text_survives_the_round_trip(spark, tmp_path):
    texts = [" padded ", "\\N", "\\\\N", "\\", "", None, 'a "b", c']
    games = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, name string")
    found = records_roundtrip(games, str(tmp_path)).orderBy("format", "k").collect()
    assert [r["name"] for r in found] == texts * 2
