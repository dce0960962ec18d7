"""Archive quality checks: problem records and repeated games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions import pgn
from rookery.operators.ingest import game_id, with_tags

VALID_RESULTS = ["1-0", "0-1", "1/2-1/2", "*"]


def archive_problems(records: DataFrame) -> DataFrame:
    """One row per record and problem found; a record may have several."""
    tagged = with_tags(records)

    def t(name: str):
        return pgn.tag(F.col("tags"), name)

    def not_int(c):
        return c.isNull() | ~c.rlike(r"^\s*[+-]?\d+\s*$") | c.try_cast("int").isNull()

    def bad_diff(c):
        return c.isNotNull() & pgn.signed_int(c).isNull()

    moves = pgn.move_tokens(pgn.movetext(F.col("record_text"), F.col("_header")))
    checks = {
        "no_site_url": t("Site").isNull() | ~t("Site").startswith("http"),
        "bad_date": (F.try_to_timestamp(t("UTCDate"), F.lit("yyyy.MM.dd")).isNull()
                     | F.try_to_timestamp(t("UTCTime"), F.lit("HH:mm:ss")).isNull()),
        "bad_elo": not_int(t("WhiteElo")) | not_int(t("BlackElo")),
        "bad_rating_diff": bad_diff(t("WhiteRatingDiff")) | bad_diff(t("BlackRatingDiff")),
        "repeated_tag": F.size("tag_entries") > F.size(F.map_keys("tags")),
        "no_moves": F.size(moves) == 0,
        "unknown_result": ~F.coalesce(t("Result").isin(*VALID_RESULTS), F.lit(False)),
    }
    found = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                     lambda p: p.isNotNull())
    return tagged.select("first_line_id", "file_name", F.explode(found).alias("problem")) \
        .select("first_line_id", "problem", "file_name")


def duplicate_games(records: DataFrame) -> DataFrame:
    """Game ids with two or more records, their files and whether all
    copies are byte-identical (compared by hash, a partial aggregate)."""
    tagged = with_tags(records).withColumn("game_id", game_id(F.col("tags"), F.col("record_text")))
    digest = F.sha2(F.col("record_text"), 256)
    grouped = tagged.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("file_name")).alias("files"),
        (F.min(digest) == F.max(digest)).alias("identical"))
    return grouped.filter(F.col("copies") >= 2)
