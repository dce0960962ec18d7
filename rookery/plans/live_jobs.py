"""Jobs over the live-game feed and the position evaluations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators import live
from rookery.session import fresh_path
from rookery.sources.lake import read_table
from rookery.sources.live import (SPLIT_COLUMNS, accepted_events, best_position_evals,
                                  parse_live_feed, rejected_events)
from rookery.streaming.feed_streams import store_stream
from rookery.streaming.keyed_state import split_late_moves
from rookery.streaming.runner import read_table_stream, run_batches, run_to_files

ORDER_DELAY_SECONDS = 60


def events(spark: SparkSession, root: str) -> DataFrame:
    return accepted_events(parse_live_feed(read_table(spark, root, "live_feed")))


def moves(spark: SparkSession, root: str) -> DataFrame:
    return events(spark, root).filter(F.col("kind") == "move")


def split_live_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stream the mixed topic into move, metadata and rejects outputs."""
    out = fresh_path(spark, "streams", "split_live_feed")
    parsed = parse_live_feed(read_table_stream(spark, f"{root}/live_feed.parque[t]"))

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            accepted = accepted_events(batch).select(*SPLIT_COLUMNS)
            for kind in ("move", "metadata"):
                (accepted.filter(F.col("kind") == kind).write.mode("overwrite")
                 .parquet(f"{out}/{kind}/batch_id={batch_id}"))
            rejected_events(batch).write.mode("overwrite").parquet(
                f"{out}/rejects/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run_batches(parsed, f"{out}/checkpoint", route)
    split = spark.read.parquet(f"{out}/move").unionByName(spark.read.parquet(f"{out}/metadata"))
    return split.select(*SPLIT_COLUMNS)


def order_live_moves(spark: SparkSession, root: str, delay_seconds: int = ORDER_DELAY_SECONDS,
                     folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """On-time moves in order with their previous position; late moves go to an
    output of their own.

    Lateness is judged as the moves arrive, by state kept for each game under
    ``folder``.  A run with the folder of an earlier one goes on where that
    stopped and gives the same split as a single run.
    """
    out = folder or fresh_path(spark, "streams", "order_live_moves")
    stream = parse_live_feed(read_table_stream(spark, f"{root}/live_feed.parque[t]", max_files))
    split = split_late_moves(stream.where("kind = 'move'"), delay_seconds)
    run_to_files(split, f"{out}/moves", f"{out}/checkpoint", partition_by=("is_late",))
    return live.number_moves(spark.read.schema(split.schema).parquet(f"{out}/moves"))


def finished_live_games(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """One record per closed live game, from the stream of moves joined with the
    stream of metadata.

    The join keeps moves until their game closes and closing events for moves
    that come later still.
    """
    feed = parse_live_feed(read_table_stream(spark, f"{root}/live_feed.parque[t]", max_files)).drop("payload", "received_ts")
    closing = feed.where("kind = 'metadata' and status <> 'started'")
    played = feed.where("kind = 'move'").join(closing.select(F.col("game_id").alias("closed")), F.expr("game_id = closed"))
    return live.finished_games(store_stream(closing, "closed_live_games"),
                               store_stream(played, "moves_of_closed_live_games"))


def on_time_moves(spark: SparkSession, root: str) -> DataFrame:
    ordered = live.order_live_moves(moves(spark, root), ORDER_DELAY_SECONDS)
    return ordered.filter(~F.col("is_late"))


def valued_moves(spark: SparkSession, root: str) -> DataFrame:
    values = best_position_evals(read_table(spark, root, "position_evals"))
    return live.with_values(on_time_moves(spark, root), values)


def live_game_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest metadata and position of each live game."""
    return live.live_game_state(events(spark, root))


def live_metadata_fields(spark: SparkSession, root: str) -> DataFrame:
    """Nested metadata fields of rated games, timestamp as epoch milliseconds."""
    meta = events(spark, root).filter((F.col("kind") == "metadata") & F.col("rated"))
    millis = F.coalesce(F.unix_millis(F.col("event_ts")).cast("string"), F.lit("null"))
    payload_out = F.regexp_replace(F.col("payload"), r'"timestamp"\s*:\s*"[^"]*"',
                                   F.concat(F.lit('"timestamp":'), millis))
    return meta.select("msg_id", "game_id", "speed", "white", "black", "white_rating",
                       "black_rating", "status", payload_out.alias("payload_out"))


def live_square_control(spark: SparkSession, root: str) -> DataFrame:
    """Destination-square visits and shares per game and colour."""
    return live.live_square_control(on_time_moves(spark, root))


def live_best_sequence(spark: SparkSession, root: str) -> DataFrame:
    """The three consecutive own moves with the largest eval gain."""
    return live.live_best_sequence(valued_moves(spark, root))


def live_piece_quality(spark: SparkSession, root: str) -> DataFrame:
    """Move-quality counts and swing statistics per game, colour and piece."""
    return live.live_piece_quality(valued_moves(spark, root))


def live_feed_basic_ops(spark: SparkSession, root: str) -> DataFrame:
    """Everyday table operations over live moves: derive, drop, rename and
    replace columns, filter, distinct, a per-game count and maximum, and a
    join with the game's latest metadata."""
    evts = events(spark, root)
    mv = (evts.filter(F.col("kind") == "move")
          .withColumn("to_square", F.substring("lm", -2, 2))
          .withColumn("from_square", F.substring("lm", 1, 2))
          .withColumnRenamed("wc", "white_clock")
          .withColumn("bc", F.coalesce(F.col("bc"), F.lit(0)))
          .drop("payload", "status")
          .filter(F.col("event_ts").isNotNull())
          .dropDuplicates(["game_id", "event_ts", "fen"]))
    per_game = mv.groupBy("game_id").agg(F.count(F.lit(1)).alias("moves"),
                                         F.max("event_ts").alias("last_move_ts"),
                                         F.countDistinct("to_square").alias("squares_visited"))
    meta = live.live_game_state(evts).select("game_id", "status", "white", "black", "speed")
    return per_game.join(meta, "game_id", "inner")
