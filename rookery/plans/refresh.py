"""The scheduled batch run: land, bronze, silver, then every gold report.

Each step runs after the one before, as the scheduler chains them; all of
them share one session.  Returns one row per step with the rows it wrote.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from rookery.plans import archive_jobs, report_jobs

GOLD_REPORTS = [
    ("best_openings_by_band", report_jobs.best_openings_by_band),
    ("strong_day_periods", report_jobs.strong_day_periods),
    ("openings_above_average", report_jobs.openings_above_average),
    ("player_top_openings", report_jobs.player_top_openings),
    ("opening_popularity_trend", report_jobs.opening_popularity_trend),
    ("best_rating_run", report_jobs.best_rating_run),
    ("best_worst_piece", report_jobs.best_worst_piece),
    ("piece_slumps", report_jobs.piece_slumps),
    ("player_style_trend", report_jobs.player_style_trend),
    ("longest_streaks", report_jobs.longest_streaks),
    ("most_active_players", report_jobs.most_active_players),
]


def refresh_batch_layers(spark: SparkSession, root: str) -> DataFrame:
    """Land the archive, rebuild bronze and the silver layers, then every
    gold report in turn; one summary row per step."""
    steps = []

    def step(name: str, run) -> None:
        started = time.time()
        rows = run()
        steps.append((len(steps) + 1, name, int(rows), round(time.time() - started, 3)))

    step("land_raw_archive", lambda: archive_jobs.land_raw_archive(spark, root).count())
    step("bronze_games", lambda: archive_jobs.bronze(spark, root).count())
    step("silver_daily", lambda: archive_jobs.silver_daily(spark, root).count())
    step("silver_games", lambda: archive_jobs.silver_games(spark, root).count())
    for name, job in GOLD_REPORTS:
        step(name, lambda job=job: job(spark, root).count())
    return spark.createDataFrame(steps, "step int, name string, rows long, seconds double")
