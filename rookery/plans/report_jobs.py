"""Gold report jobs over the archive.

Reports read the stored bronze layer (or the daily silver layer for the
windowed opening reports, whose day partitions are pruned at the scan) and
replace their previous version under ``reports/<name>``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators import reports, silver
from rookery.operators.material import material_deficits
from rookery.operators.players import side_struct, piece_scores as piece_score_rows, player_games
from rookery.plans.archive_jobs import bronze, extended_bronze, records, silver_daily_layer
from rookery.operators import ingest
from rookery.session import checkpoint_dir, output_path
from rookery.sources.lake import write_report

DAY_WINDOW = 5


def publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Compute a report once, replace ``name`` in the report store with it and
    return it.  The returned rows stay valid when the report is replaced again."""
    checkpoint_dir(spark)
    result = df.checkpoint()
    write_report(result, output_path(spark, "reports", name))
    return result


def daily(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_daily(bronze(spark, root))


def players(spark: SparkSession, root: str) -> DataFrame:
    return player_games(bronze(spark, root))


def recent_daily(spark: SparkSession, root: str, n: int = DAY_WINDOW) -> tuple[DataFrame, list]:
    """The daily layer's rows of the ``n`` days ending at the latest game
    day, read with partition pruning, and the days in that window that hold
    games."""
    layer = silver_daily_layer(spark, root)
    day = F.make_date("year", "month", "day")
    end = layer.agg(F.max(day)).first()[0]
    if end is None:
        return layer.limit(0), []
    start = end - dt.timedelta(days=n - 1)
    window = layer.filter(day.between(F.lit(start), F.lit(end)))
    days = sorted(r[0] for r in window.select("game_date").distinct().collect())
    return window, days


def best_openings_by_band(spark: SparkSession, root: str, min_games: int = 100) -> DataFrame:
    """Per rating band, the openings with the best win, loss and draw rates."""
    return publish(spark, "best_openings_by_band",
                   reports.best_openings_by_band(daily(spark, root), min_games))


def openings_above_average(spark: SparkSession, root: str, min_games: int = 100) -> DataFrame:
    """Per game type, openings beating the type's White win rate in the last days."""
    window, _ = recent_daily(spark, root)
    return publish(spark, "openings_above_average",
                   reports.openings_above_average(window, min_games))


def opening_popularity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled daily trend of every opening that topped a recent day."""
    window, days = recent_daily(spark, root)
    return publish(spark, "opening_popularity_trend",
                   reports.opening_popularity_trend(window, days))


def strong_day_periods(spark: SparkSession, root: str) -> DataFrame:
    """Parts of the day in which each player beats their own win rate."""
    return publish(spark, "strong_day_periods", reports.strong_day_periods(players(spark, root)))


def player_top_openings(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each player's most played openings per game type and overall."""
    return publish(spark, "player_top_openings", reports.player_top_openings(players(spark, root), n))


def best_rating_run(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each player's best rating gain over a trailing window of games."""
    return publish(spark, "best_rating_run", reports.best_rating_run(players(spark, root), n))


def longest_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each player's longest win run and longest run without a win."""
    return publish(spark, "longest_streaks", reports.longest_streaks(players(spark, root)))


def best_worst_piece(spark: SparkSession, root: str) -> DataFrame:
    """Each player's highest and lowest scoring piece."""
    return publish(spark, "best_worst_piece",
                   reports.best_worst_piece(piece_score_rows(bronze(spark, root))))


def piece_slumps(spark: SparkSession, root: str) -> DataFrame:
    """Each player's longest run of non-positive scores per piece."""
    return publish(spark, "piece_slumps",
                   reports.piece_slumps(piece_score_rows(bronze(spark, root))))


def styled(spark: SparkSession, root: str) -> DataFrame:
    """Bronze games with their playing style."""
    games = bronze(spark, root)
    return games.drop("plies").join(silver.game_styles(games), "game_id")


def player_style_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per player, style and day: outcomes and percentages."""
    games = styled(spark, root)
    rows = games.select("start_ts", "style", F.inline(F.array(side_struct("White"), side_struct("Black"))))
    return publish(spark, "player_style_trend", reports.player_style_trend(rows))


def most_active_players(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Leaderboard of the most active players as White and as Black."""
    initial = ingest.initial_games(records(spark, root))
    return publish(spark, "most_active_players", reports.most_active_players(initial, k))


def band_type_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Games and White win rate per band and type, with an ALL level."""
    return reports.band_type_rollup(daily(spark, root))


def opening_outcome_rates(spark: SparkSession, root: str) -> DataFrame:
    """Result shares per opening and game type."""
    return reports.opening_outcome_rates(daily(spark, root))


def player_color_stats(spark: SparkSession, root: str) -> DataFrame:
    """Games, results and mean rating change per player and colour."""
    return reports.player_color_stats(players(spark, root))


def player_game_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Game number, previous outcome and previous rating per player game."""
    return reports.player_game_sequence(players(spark, root))


def running_rating_total(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each player's rating changes."""
    return reports.running_rating_total(players(spark, root))


def rating_change_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Rating change summed over consecutive pairs of a player's games."""
    return reports.rating_change_pairs(players(spark, root))


def tilt_after_result(spark: SparkSession, root: str) -> DataFrame:
    """Next-game outcomes after each previous outcome, against the player's rate."""
    return reports.tilt_after_result(players(spark, root))


def style_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Games and result shares per playing style."""
    return reports.style_outcomes(styled(spark, root))


def termination_shares(spark: SparkSession, root: str) -> DataFrame:
    """How each player's wins, losses and draws ended."""
    games = bronze(spark, root)
    last_mate = F.coalesce(F.element_at(F.col("plies"), -1)["is_mate"], F.lit(False))
    reason = F.when(F.size("plies") > 0,
                    F.when(last_mate, F.lit("Checkmate")).otherwise(F.col("termination"))) \
        .otherwise(F.col("termination"))
    rows = games.select(reason.alias("reason"), F.inline(F.array(side_struct("White"), side_struct("Black"))))
    return reports.termination_shares(rows.select("player", "outcome", "reason"))


def time_played_summary(spark: SparkSession, root: str) -> DataFrame:
    """Clock time used per game, summarised per game type."""
    timed = silver.game_time_stats(bronze(spark, root), "game_type", "start_ts", outer=True)
    return reports.time_played_summary(timed)


def comeback_wins(spark: SparkSession, root: str, threshold: float = -0.5) -> DataFrame:
    """Games in which a player was clearly behind in the middle game, and wins among them."""
    games = bronze(spark, root)
    sides = F.array(
        side_struct("White", {"behind": reports.behind_in_middle(F.col("plies"), "White", threshold)}),
        side_struct("Black", {"behind": reports.behind_in_middle(F.col("plies"), "Black", threshold)}))
    rows = games.select(F.inline(sides))
    return reports.comeback_wins(rows)


def material_deficit_wins(spark: SparkSession, root: str) -> DataFrame:
    """Games in which a player had less material than the opponent after a move
    of their own, and wins among them."""
    games = bronze(spark, root).withColumn("found", material_deficits(F.col("plies")))
    sides = F.array(*[side_struct(color, {"behind": F.col(f"found.{color.lower()}_behind")})
                      for color in ("White", "Black")])
    return reports.comeback_wins(games.select(F.inline(sides)))


def opening_shift(spark: SparkSession, root: str) -> DataFrame:
    """Popularity and success of openings in newly polled games against the archive."""
    return reports.opening_shift(extended_bronze(spark, root))


def player_quality_shift(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each player's moves in newly polled games against the archive."""
    return reports.player_quality_shift(extended_bronze(spark, root))


def opening_tree(spark: SparkSession, root: str, min_games: int = 2) -> DataFrame:
    """Opening explorer over all sequences of first moves that games share."""
    return reports.opening_tree(bronze(spark, root), min_games)
