"""Silver features against plain window and grouping formulations."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rookery.functions.chess import QUALITIES
from rookery.operators import ingest, silver
from rookery.sources.archive import game_records


def _bronze(spark, root):
    return ingest.bronze_games(game_records(spark.read.parquet(f"{root}/pgn_lines.parquet"))).cache()


def test_piece_stats_equal_grouped_plies(spark, odd_root):
    bronze = _bronze(spark, odd_root)
    in_row = silver.game_piece_stats(bronze)
    plies = silver.move_qualities(bronze).join(
        ingest.game_plies(bronze).select("game_id", "ply", "is_capture", "is_check"),
        ["game_id", "ply"])
    grouped = plies.groupBy("game_id", "color", "piece").agg(
        F.count(F.lit(1)).alias("moves"),
        *[F.count(F.when(F.col("quality") == q, 1)).alias(q.lower()) for q in QUALITIES],
        F.count(F.when(F.col("is_capture"), 1)).alias("captures"),
        F.count(F.when(F.col("is_check"), 1)).alias("checks"))
    assert in_row.exceptAll(grouped.select(*in_row.columns)).count() == 0
    assert grouped.select(*in_row.columns).exceptAll(in_row).count() == 0


def test_swings_equal_window_formulation(spark, odd_root):
    plies = ingest.game_plies(_bronze(spark, odd_root))
    prev = F.lag("eval").over(Window.partitionBy("game_id").orderBy("ply"))
    by_window = plies.select("game_id", "ply", silver.eval_swing(F.col("eval"), prev, F.col("color"))
                             .alias("swing"))
    in_row = silver.ply_eval_swings(_bronze(spark, odd_root)).select("game_id", "ply", "swing")
    assert in_row.exceptAll(by_window).count() == 0 and by_window.exceptAll(in_row).count() == 0


def test_time_stats_equal_window_formulation(spark, odd_root):
    bronze = _bronze(spark, odd_root)
    plies = ingest.game_plies(bronze)
    w = Window.partitionBy("game_id", "color").orderBy("ply")
    before = F.lag("clock").over(w)
    spent = F.when(F.col("clock").isNull(), None).when(before.isNull(), F.col("clock")) \
        .otherwise(before - F.col("clock"))
    per_color = plies.select("game_id", "color", spent.alias("spent")).groupBy("game_id").agg(
        F.sum(F.when(F.col("color") == "White", F.col("spent"))).alias("white_time_played"),
        F.sum(F.when(F.col("color") == "Black", F.col("spent"))).alias("black_time_played"))
    expected = per_color.withColumn("total_time_played",
                                    F.col("white_time_played") + F.col("black_time_played"))
    got = silver.game_time_stats(bronze)
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_piece_scores_match_piece_stats(spark, odd_root):
    from rookery.operators.players import piece_scores
    bronze = _bronze(spark, odd_root)
    scores = piece_scores(bronze).select("game_id", "color", "piece", "moves", "best", "great",
                                         "good", "inaccuracy", "mistake", "blunder", "captures",
                                         "checks")
    stats = silver.game_piece_stats(bronze)
    assert scores.exceptAll(stats).count() == 0 and stats.exceptAll(scores).count() == 0


def test_ply_features_are_compiled(spark, odd_root):
    """Lambdas over arrays are interpreted node by node, which took most of the time."""
    bronze = _bronze(spark, odd_root)
    for feature in (silver.game_piece_stats, silver.silver_games, silver.game_styles, silver.ply_eval_swings):
        plan = feature(bronze)._jdf.queryExecution().optimizedPlan().toString()
        assert "lambdafunction" not in plan.split("InMemoryRelation")[0], feature.__name__


def test_silver_games_keep_games_without_plies(spark, odd_root):
    bronze = _bronze(spark, odd_root)
    games = silver.silver_games(bronze)
    assert games.count() == bronze.count()
    empty = games.join(bronze.where(F.size("plies") == 0).select("game_id"), "game_id").collect()
    assert empty
    for game in empty:
        assert game.white_pieces == [] and game.black_pieces == []
        assert game.lead_changes is None and game.avg_eval_swing is None and game.total_time_played is None
