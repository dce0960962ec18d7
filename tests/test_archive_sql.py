"""Silver tables and archive reports against plain SQL in another engine."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from rookery.operators import ingest
from rookery.plans import archive_jobs, archive_sql, report_jobs

LEAST_GAMES = 3


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def archive(request, spark, data_dir, tmp_path_factory):
    """The folder of a table set, and a connection with its bronze layer."""
    root, out = os.path.join(data_dir, request.param), tmp_path_factory.mktemp("bronze")
    bronze = archive_jobs.bronze(spark, root).withColumn("start_ts", F.col("start_ts").cast("timestamp_ntz"))
    bronze.drop("plies").write.parquet(f"{out}/games")
    ingest.game_plies(bronze).write.parquet(f"{out}/plies")
    con = duckdb.connect()
    for name in ("games", "plies"):
        con.execute(f"create view {name} as select * from '{out}/{name}/*.parquet'")
    con.execute(archive_sql.VIEWS)
    con.execute(f"set variable least = {LEAST_GAMES}")
    yield root, con
    con.close()


@pytest.mark.parametrize("job, sql", [
    (archive_jobs.ply_eval_swings, archive_sql.PLY_EVAL_SWINGS),
    (archive_jobs.move_quality, archive_sql.MOVE_QUALITY),
    (archive_jobs.game_eval_stats, archive_sql.GAME_EVAL_STATS),
    (archive_jobs.game_styles, archive_sql.GAME_STYLES),
    (archive_jobs.rating_bands, archive_sql.RATING_BANDS),
    (archive_jobs.silver_daily, archive_sql.SILVER_DAILY),
    (archive_jobs.player_games, archive_sql.PLAYER_GAMES),
    (archive_jobs.game_day_periods, archive_sql.GAME_DAY_PERIODS),
    (archive_jobs.piece_scores, archive_sql.PIECE_SCORES),
    (archive_jobs.opening_name_words, archive_sql.OPENING_NAME_WORDS),
    (lambda spark, root: report_jobs.openings_above_average(spark, root, LEAST_GAMES),
     archive_sql.OPENINGS_ABOVE_AVERAGE),
    (report_jobs.opening_popularity_trend, archive_sql.OPENING_POPULARITY_TREND),
    (report_jobs.band_type_rollup, archive_sql.BAND_TYPE_ROLLUP),
    (report_jobs.opening_outcome_rates, archive_sql.OPENING_OUTCOME_RATES),
    (report_jobs.strong_day_periods, archive_sql.STRONG_DAY_PERIODS),
    (report_jobs.player_top_openings, archive_sql.PLAYER_TOP_OPENINGS),
    (report_jobs.player_color_stats, archive_sql.PLAYER_COLOR_STATS),
    (report_jobs.tilt_after_result, archive_sql.TILT_AFTER_RESULT),
    (report_jobs.best_worst_piece, archive_sql.BEST_WORST_PIECE),
    (report_jobs.player_style_trend, archive_sql.PLAYER_STYLE_TREND),
    (report_jobs.style_outcomes, archive_sql.STYLE_OUTCOMES),
    (report_jobs.termination_shares, archive_sql.TERMINATION_SHARES),
    (report_jobs.comeback_wins, archive_sql.COMEBACK_WINS),
], ids=lambda x: getattr(x, "__name__", "") if callable(x) else "sql")
def test_job_equals_plain_sql(spark, archive, job, sql, assert_same_rows):
    root, con = archive
    assert_same_rows(job(spark, root), con.execute(sql).fetchall())
