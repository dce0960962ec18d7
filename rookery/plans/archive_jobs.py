"""Jobs over the PGN archive: ingest, bronze and silver tables.

Each job takes a session and the folder holding the source tables, builds
its plan from ``pgn_lines`` and returns the result DataFrame.  Jobs whose
product is a stored layer write it (replacing the previous one) under the
session's output folder and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators import archive_checks, ingest, players, silver
from rookery.plans.layers import materialized
from rookery.session import output_path
from rookery.sources import archive
from rookery.sources.lake import read_table
from rookery.sources.polled import latest_polls, parse_polled


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pgn_lines")


def records(spark: SparkSession, root: str) -> DataFrame:
    """Game records, stored once per version of the archive."""
    return materialized(spark, "pgn_game_records", [f"{root}/pgn_lines.parquet"],
                        lambda: archive.game_records(lines(spark, root)))


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze games layer, stored once per version of the archive."""
    return materialized(spark, "bronze_games", [f"{root}/pgn_lines.parquet"],
                        lambda: ingest.bronze_games(records(spark, root)))


BRONZE_COLUMNS = [
    "game_id", "game_type", "is_rated", "white", "black", "white_elo", "black_elo", "start_ts", "tc_initial",
    "tc_increment", "opening", "eco", "result", "winner_name", "winner_color", "termination", "white_diff",
    "black_diff", "white_moves", "black_moves"]


def bronze_games(spark: SparkSession, root: str) -> DataFrame:
    """The bronze layer: typed headers, result and both sides' moves of each game."""
    return ingest.paired_moves(bronze(spark, root)).select(BRONZE_COLUMNS)


def extended_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze games of the archive, ``source`` archive, and the polled games that
    it lacks, ``source`` api; stored once per version of both."""
    def build() -> DataFrame:
        archived = bronze(spark, root)
        polled = latest_polls(parse_polled(read_table(spark, root, "api_exports"))).join(
            archived.select("game_id"), "game_id", "left_anti")
        return archived.withColumn("source", F.lit("archive")).unionByName(
            ingest.polled_games(polled).withColumn("source", F.lit("api")))
    return materialized(spark, "extended_bronze_games",
                        [f"{root}/pgn_lines.parquet", f"{root}/api_exports.parquet"], build)


def append_polled_games(spark: SparkSession, root: str) -> DataFrame:
    """The bronze layer extended with newly polled finished games."""
    return ingest.paired_moves(extended_bronze(spark, root)).select(*BRONZE_COLUMNS, "source")


def land_raw_archive(spark: SparkSession, root: str) -> DataFrame:
    """Land the export files as text and check every line arrived."""
    landed = archive.land_raw_archive(lines(spark, root), output_path(spark, "raw", "pgn"))
    return landed.checkpoint(eager=True)


def pgn_game_records(spark: SparkSession, root: str) -> DataFrame:
    """Whole game records cut from the archive lines."""
    return archive.game_records(lines(spark, root))


def game_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag key/value rows per record; the last repeat of a key wins."""
    return ingest.game_tags(records(spark, root))


def game_headers(spark: SparkSession, root: str) -> DataFrame:
    """Typed headers, one row per game id."""
    return ingest.game_headers(records(spark, root))


def game_results(spark: SparkSession, root: str) -> DataFrame:
    """Result, winner, termination and rating changes per game id."""
    return ingest.game_results(records(spark, root))


def game_plies(spark: SparkSession, root: str) -> DataFrame:
    """Tokenised plies with clock, resolved eval and move features."""
    return ingest.game_plies(bronze(spark, root))


def initial_games(spark: SparkSession, root: str) -> DataFrame:
    """The lighter ingest, stored partitioned by the UTCDate text."""
    return materialized(spark, "initial_transformed_data", [f"{root}/pgn_lines.parquet"],
                        lambda: ingest.initial_games(records(spark, root)),
                        ["partition_date"], ["game_id"])


def rating_bands(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and strength band per game."""
    return silver.rating_bands(bronze(spark, root))


def silver_daily_layer(spark: SparkSession, root: str) -> DataFrame:
    """The daily silver layer, stored partitioned by year/month/day."""
    return materialized(spark, "silver_daily", [f"{root}/pgn_lines.parquet"],
                        lambda: silver.silver_daily(bronze(spark, root)),
                        ["year", "month", "day"], ["game_type", "opening"])


def silver_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily silver table, written partitioned and read back."""
    return silver_daily_layer(spark, root).select(
        "game_date", "year", "month", "day", "opening", "eco", "game_type", "elo_category",
        "rated", "white_win", "black_win", "draw")


def silver_games(spark: SparkSession, root: str) -> DataFrame:
    """The per-game silver table, stored partitioned by game type."""
    return materialized(spark, "silver_games", [f"{root}/pgn_lines.parquet"],
                        lambda: silver.silver_games(bronze(spark, root)), ["game_type"], ["game_id"])


def ply_eval_swings(spark: SparkSession, root: str) -> DataFrame:
    """Previous eval, swing credited to the mover and lead change per ply."""
    return silver.ply_eval_swings(bronze(spark, root))


def move_quality(spark: SparkSession, root: str) -> DataFrame:
    """Best-to-Blunder quality per ply."""
    return silver.move_qualities(bronze(spark, root))


def game_eval_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lead changes, extreme evals and swing summary per game."""
    return silver.game_eval_stats(bronze(spark, root))


def game_piece_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per game, colour and piece: moves, quality counts, captures, checks."""
    return silver.game_piece_stats(bronze(spark, root))


def game_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Clock time used per colour and in total."""
    return silver.game_time_stats(bronze(spark, root))


def game_styles(spark: SparkSession, root: str) -> DataFrame:
    """Playing style per game from its swings and lead changes."""
    return silver.game_styles(bronze(spark, root))


def player_games(spark: SparkSession, root: str) -> DataFrame:
    """Two player rows per game with rating change and outcome."""
    return players.player_games(bronze(spark, root))


def game_day_periods(spark: SparkSession, root: str) -> DataFrame:
    """Morning, Day or Evening by the UTC start hour."""
    return players.game_day_periods(bronze(spark, root))


def piece_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weighted score of each piece a player moved in a game."""
    return players.piece_scores(bronze(spark, root)).drop("start_ts")


def opening_name_words(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the opening names of all games."""
    games = bronze(spark, root)
    words = games.select(F.explode(F.split(F.trim(F.col("opening")), r"\s+")).alias("word"))
    return (words.filter(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def archive_validation(spark: SparkSession, root: str) -> DataFrame:
    """Problems found per archive record, written to the quarantine output."""
    problems = archive_checks.archive_problems(records(spark, root))
    problems.write.mode("overwrite").parquet(output_path(spark, "quarantine", "pgn_records"))
    return problems


def duplicate_archive_games(spark: SparkSession, root: str) -> DataFrame:
    """Games stored more than once, with their files and whether copies match."""
    return archive_checks.duplicate_games(records(spark, root))
