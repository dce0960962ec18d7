"""Player profiles and live-game reports against plain SQL in another engine."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from rookery.plans import feed_jobs, feed_sql, live_jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def feeds(request, spark, data_dir, tmp_path_factory):
    """The folder of a table set, and a connection with its events and moves."""
    root, out = os.path.join(data_dir, request.param), tmp_path_factory.mktemp("feeds")
    tables = {
        "events": feed_jobs.events(spark, root).drop("moves").withColumn("ts", F.col("ts").cast("timestamp_ntz")),
        "moves": feed_jobs.move_phases(spark, root),
        "on_time": live_jobs.on_time_moves(spark, root),
        "position_evals": spark.read.parquet(f"{root}/position_evals.parquet")}
    con = duckdb.connect()
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}")
        con.execute(f"create view {name} as select * from '{out}/{name}/*.parquet'")
    con.execute(f"set variable as_of = timestamp '{feed_jobs.PROFILE_AS_OF:%Y-%m-%d %H:%M:%S}'")
    con.execute(feed_sql.PROFILE_VIEWS + feed_sql.LIVE_VIEWS)
    yield root, con
    con.close()


@pytest.mark.parametrize("job, sql", [
    (feed_jobs.recent_games, feed_sql.RECENT_GAMES),
    (feed_jobs.recent_form, feed_sql.RECENT_FORM),
    (feed_jobs.current_streak, feed_sql.CURRENT_STREAK),
    (feed_jobs.streak_transitions, feed_sql.STREAK_TRANSITIONS),
    (feed_jobs.predictive_streaks, feed_sql.PREDICTIVE_STREAKS),
    (feed_jobs.check_stats, feed_sql.CHECK_STATS),
    (feed_jobs.best_checking_phase, feed_sql.BEST_CHECKING_PHASE),
    (feed_jobs.best_checking_piece, feed_sql.BEST_CHECKING_PIECE),
    (feed_jobs.trailing_max_rating, feed_sql.TRAILING_MAX_RATING),
    (feed_jobs.top_two_ratings_per_type, feed_sql.TOP_TWO_RATINGS_PER_TYPE),
    (live_jobs.live_square_control, feed_sql.LIVE_SQUARE_CONTROL),
    (live_jobs.live_best_sequence, feed_sql.LIVE_BEST_SEQUENCE),
    (live_jobs.live_piece_quality, feed_sql.LIVE_PIECE_QUALITY),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_equals_plain_sql(spark, feeds, job, sql, assert_same_rows):
    root, con = feeds
    assert_same_rows(job(spark, root), con.execute(sql).fetchall())
