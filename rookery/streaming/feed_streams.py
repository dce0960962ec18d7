"""Streaming jobs over the finished-game feed.

The feed is read as a stream of files and every accepted delivery is stored.  A
game counts once, as last delivered, however late it is published or sent again.

Each job function replays the feed into fresh output and checkpoint folders
and returns the result read back; a production deployment keeps one
checkpoint per query and re-runs it on a schedule or continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.session import fresh_path
from rookery.sources.feed import (FLAT_COLUMNS, accepted_messages, decode_game_feed,
                                  latest_deliveries, rejected_messages, typed_games)
from rookery.sources.lake import read_table
from rookery.streaming import keyed_state
from rookery.streaming.runner import read_table_stream, run_batches, run_to_files

LONG_GAME_PAIRS = 60


FEED, RETRIES = "game_feed", "feed_retries"


def feed_pattern(root: str, table: str = FEED) -> str:
    """A pattern for the one table; a stream of files takes no plain file."""
    return f"{root}/{table}.parque[t]"


def all_deliveries(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The feed and its later retries as one stream, each with its ``source``."""
    feed, retries = (
        read_table_stream(spark, feed_pattern(root, table), max_files).select(
            F.lit(table).alias("source"), "msg_id", "topic", "publish_ts", "payload")
        for table in (FEED, RETRIES))
    return feed.unionByName(retries)


def store_stream(stream: DataFrame, name: str) -> DataFrame:
    """The rows of ``stream`` appended to a new output, read back."""
    out = fresh_path(stream.sparkSession, "streams", name)
    run_to_files(stream, f"{out}/result", f"{out}/checkpoint")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{out}/result")


def decoded_games(spark: SparkSession, root: str) -> DataFrame:
    """Typed finished games of the feed and its retries, one per game id.

    Every accepted delivery is stored as it arrives.  The last one of a game
    counts, so neither lateness nor the split into batches changes the result.
    """
    accepted = store_stream(accepted_messages(all_deliveries(spark, root)), "decode_game_feed")
    return typed_games(latest_deliveries(accepted, F.col("source") == RETRIES, "msg_id"))


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of the feed and its retries that were set aside, with the reason."""
    return store_stream(rejected_messages(all_deliveries(spark, root)), "feed_rejects").select(
        "source", "msg_id", "topic", "publish_ts", "reason", "payload")


def delivered_games(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The games of the feed alone, read as a stream, each as last delivered."""
    stream = accepted_messages(read_table_stream(spark, feed_pattern(root), max_files))
    return latest_deliveries(store_stream(stream, name), "msg_id")


def hourly_counts(games: DataFrame) -> DataFrame:
    """Games and results per game type and fixed UTC hour of the game time."""
    win = F.col("winner_color")
    agg = games.groupBy("game_type", F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(win == "white", 1)).alias("white_wins"),
        F.count(F.when(win == "black", 1)).alias("black_wins"),
        F.count(F.when(win.isNull(), 1)).alias("draws"))
    return agg.select("game_type", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "games", "white_wins", "black_wins",
                      "draws")


def sliding_counts(games: DataFrame) -> DataFrame:
    """Games and mean rating per game type in one-hour windows every 15 minutes."""
    mean_rating = (F.col("white_rating") + F.col("black_rating")) / 2.0
    agg = games.groupBy("game_type", F.window("ts", "1 hour", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("games"), F.avg(mean_rating).alias("avg_rating"))
    return agg.select("game_type", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "games", "avg_rating")


def games_per_type_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Finished games per type in fixed one-hour event-time windows."""
    return hourly_counts(delivered_games(spark, root, "games_per_type_hourly"))


def games_sliding_window(spark: SparkSession, root: str) -> DataFrame:
    """Finished games and mean rating in sliding one-hour windows."""
    return sliding_counts(delivered_games(spark, root, "games_sliding_window"))


def route_conditions() -> dict:
    """Route name to the condition a game must meet to be sent there."""
    return {
        "rated": F.col("rated").eqNullSafe(F.lit(True)),
        "casual": F.col("rated").eqNullSafe(F.lit(False)),
        "long": F.size("moves") > LONG_GAME_PAIRS,
    }


def fan_out(games: DataFrame) -> DataFrame:
    """One row per game and route whose condition it meets."""
    routes = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in route_conditions().items()]),
                      lambda route: route.isNotNull())
    return games.select(F.explode(routes).alias("route"), "game_id", "game_type", "ts")


def fan_out_finished_games(spark: SparkSession, root: str) -> DataFrame:
    """Send every game to the rated, casual and long outputs that it fits; each
    output is a folder of its own."""
    target = fresh_path(spark, "streams", "fan_out_finished_games", "routes")
    routed = fan_out(delivered_games(spark, root, "fan_out_finished_games"))
    routed.write.partitionBy("route").parquet(target)
    return spark.read.schema(routed.schema).parquet(target).select(*routed.columns)


def routed_game_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keep the latest delivered record of each game in an index named by
    its game type.  Each micro-batch is stored as a change set under its
    batch id (replaced on replay); the index view is the record with the
    greatest message id per index and game."""
    out = fresh_path(spark, "streams", "routed_game_upsert")
    changes = f"{out}/changes"
    messages = accepted_messages(read_table_stream(spark, feed_pattern(root))).select(
        F.col("game_type").alias("index"), "game_id", "msg_id", "publish_ts", "termination_type")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("index").parquet(f"{changes}/batch_id={batch_id}")

    run_batches(messages, f"{out}/checkpoint", store)
    return latest_records(spark.read.parquet(changes))


def latest_records(changes: DataFrame) -> DataFrame:
    latest = changes.groupBy("index", "game_id").agg(
        F.max_by(F.struct("msg_id", "publish_ts", "termination_type"), "msg_id").alias("r"))
    return latest.select("index", "game_id", "r.msg_id", "r.publish_ts", "r.termination_type")


# A NULL is written as \N and an empty string as ""; a text that begins with a
# backslash gets another one before it, so that no text reads back as NULL.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def _each_text(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` made to text columns where they begin with a backslash."""
    return df.select(*[F.when(F.col(name).startswith("\\"), change(F.col(name))).otherwise(F.col(name)).alias(name)
                       if kind == "string" else F.col(name) for name, kind in df.dtypes])


def records_roundtrip(games: DataFrame, folder: str) -> DataFrame:
    """Write ``games`` as CSV and as JSON record files under ``folder``,
    read each back as a stream of files with the same schema, and return
    the rows read, labelled by format."""
    spark = games.sparkSession
    columns = games.columns
    _each_text(games, lambda text: F.concat(F.lit("\\"), text)).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{folder}/csv")
    games.write.mode("overwrite").options(**JSON_OPTIONS).json(f"{folder}/json")
    parts = []
    for fmt, options in (("csv", CSV_OPTIONS), ("json", JSON_OPTIONS)):
        stream = spark.readStream.schema(games.schema).options(**options).format(fmt) \
            .load(f"{folder}/{fmt}")
        if fmt == "csv":
            stream = _each_text(stream, lambda text: F.substr(text, F.lit(2)))
        run_to_files(stream, f"{folder}/read_{fmt}", f"{folder}/checkpoint_{fmt}")
        parts.append(spark.read.schema(games.schema).parquet(f"{folder}/read_{fmt}")
                     .select(F.lit(fmt).alias("format"), *columns))
    return parts[0].unionByName(parts[1])


def game_records_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip the decoded games' flat columns through CSV and JSON files."""
    games = decode_game_feed(read_table(spark, root, "game_feed")).select(*FLAT_COLUMNS)
    return records_roundtrip(games, fresh_path(spark, "streams", "game_records_roundtrip"))


def delayed_rating_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each player's rating total at every game, once the feed's clock is two
    seconds past it."""
    stream = accepted_messages(read_table_stream(spark, feed_pattern(root))).dropDuplicates(["game_id"])
    return store_stream(keyed_state.delayed_rating_totals(stream), "delayed_rating_totals")


def profile_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each player's games of the last seven days per scope, every minute of the
    feed's clock, with an empty marker when they have run out."""
    stream = accepted_messages(read_table_stream(spark, feed_pattern(root)))
    return store_stream(keyed_state.profile_snapshots(stream), "profile_snapshots")
