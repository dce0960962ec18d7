"""Silver features: per-ply swings and qualities, per-game statistics.

Every feature compares a ply with earlier ones of its game (previous ply =
element ``i - 1`` of the ply array, the same colour's previous ply = element
``i - 2``).  The arrays are zipped with shifted copies of themselves and
exploded, so each ply row brings what it is compared with and no window is
needed.  Statistics are hash aggregates: a game's plies are counted where they
are read, and only its few summed rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.chess import PIECES, QUALITIES, move_quality, rating_band, game_style
from rookery.functions.pgn import shifted
from rookery.functions.time import utc_date
from rookery.functions.chess import WHITE_WON, BLACK_WON, DRAW

COUNTERS = ["moves", "best", "great", "good", "inaccuracy", "mistake", "blunder",
            "captures", "checks"]


def eval_swing(eval_: Column, prev: Column, color: Column) -> Column:
    """Eval change credited to the mover: 0 without a previous eval, NULL
    when the eval disappears, the signed change when the sign holds, and
    abs(eval) + abs(prev) when the sign changes."""
    same_sign = F.signum(eval_) == F.signum(prev)
    signed = F.when(color == "White", eval_ - prev).otherwise(prev - eval_)
    return (F.when(prev.isNull(), F.lit(0))
            .when(eval_.isNull(), F.lit(None))
            .when(same_sign, signed)
            .otherwise(F.abs(eval_) + F.abs(prev))).cast("decimal(10,2)")


def lead_change(eval_: Column, prev: Column) -> Column:
    changed = eval_.isNotNull() & prev.isNotNull() & (F.signum(eval_) != F.signum(prev))
    return F.when(changed, F.lit(1)).otherwise(F.lit(0))


def ply_rows(games: DataFrame, *keep: str | Column, outer: bool = False) -> DataFrame:
    """One row per ply of bronze ``games``: the ``keep`` columns, the ply's own
    fields, ``prev_eval``, ``swing``, ``lead_change``, ``quality`` and ``spent``.
    With ``outer``, a game without plies has one row of NULL features.

    ``spent`` is the clock time used: the colour's previous clock minus this
    one, or the whole clock after a missing reading."""
    kept = games.select(*keep, "plies", shifted(F.col("plies.eval"), 1).alias("_evals"),
                        shifted(F.col("plies.clock"), 2).alias("_clocks"))
    names = [c for c in kept.columns if c not in ("plies", "_evals", "_clocks")]
    explode = F.explode_outer if outer else F.explode
    rows = kept.select(*names, explode(F.arrays_zip("plies", "_evals", "_clocks")).alias("_z")).select(
        *names, "_z.plies.*", F.col("_z._evals").alias("prev_eval"), F.col("_z._clocks").alias("_clock"))
    exists = F.col("ply").isNotNull()
    swing = eval_swing(F.col("eval"), F.col("prev_eval"), F.col("color"))
    spent = (F.when(F.col("clock").isNull(), F.lit(None).cast("int"))
             .when(F.col("_clock").isNull(), F.col("clock"))
             .otherwise(F.col("_clock") - F.col("clock")))
    return (rows.withColumns({"swing": F.when(exists, swing), "spent": spent,
                              "lead_change": F.when(exists, lead_change(F.col("eval"), F.col("prev_eval")))})
            .withColumn("quality", F.when(exists, move_quality(F.col("swing")))).drop("_clock"))


def piece_counters() -> list[Column]:
    """Moves, quality counts, captures and checks of a group of ply rows."""
    return [F.count("ply").alias("moves"),
            *[F.count(F.when(F.col("quality") == q, 1)).alias(q.lower()) for q in QUALITIES],
            F.count(F.when(F.col("is_capture"), 1)).alias("captures"),
            F.count(F.when(F.col("is_check"), 1)).alias("checks")]


def eval_sums() -> list[Column]:
    """Eval statistics of a group of ply rows, in a form that can be summed up further."""
    return [F.sum("lead_change").alias("lead_changes"), F.max("eval").alias("max_white_advantage"),
            F.min("eval").alias("max_black_advantage"),
            F.sum((F.col("swing") * 100).cast("bigint")).alias("_cents"), F.count("swing").alias("_swings"),
            F.max("swing").alias("max_eval_swing")]


def avg_eval_swing() -> Column:
    return F.when(F.col("_swings") > 0, F.col("_cents").cast("double") / F.col("_swings") / 100.0).alias(
        "avg_eval_swing")


def time_sums(spent: str) -> list[Column]:
    """Clock time used by each colour in a group of rows; NULL without a reading."""
    return [F.sum(F.when(F.col("color") == color, F.col(spent))).alias(f"{color.lower()}_time_played")
            for color in ("White", "Black")]


TOTAL_TIME = "white_time_played + black_time_played as total_time_played"


def rating_columns(white_elo: Column, black_elo: Column) -> list[Column]:
    avg = (white_elo.cast("double") + black_elo.cast("double")) / 2
    return [avg.alias("avg_rating"), rating_band(avg).alias("elo_category")]


def rating_bands(bronze: DataFrame) -> DataFrame:
    return bronze.select("game_id", *rating_columns(F.col("white_elo"), F.col("black_elo")))


def ply_eval_swings(bronze: DataFrame) -> DataFrame:
    return ply_rows(bronze, "game_id").select(
        "game_id", "ply", "color", "eval", "prev_eval", "swing", "lead_change")


def move_qualities(bronze: DataFrame) -> DataFrame:
    return ply_rows(bronze, "game_id").select("game_id", "ply", "color", "piece", "swing", "quality")


def game_eval_stats(bronze: DataFrame, outer: bool = False) -> DataFrame:
    """Lead changes, extreme evals and swings per game; with ``outer`` also for
    games without plies, as NULL."""
    sums = ply_rows(bronze, "game_id", outer=outer).groupBy("game_id").agg(*eval_sums())
    return sums.select("game_id", "lead_changes", "max_white_advantage", "max_black_advantage",
                       avg_eval_swing(), "max_eval_swing")


def game_time_stats(bronze: DataFrame, *keep: str, outer: bool = False) -> DataFrame:
    """Clock time used per colour and in total, with the games' ``keep`` columns."""
    sums = ply_rows(bronze, "game_id", *keep, outer=outer).groupBy("game_id", *keep).agg(*time_sums("spent"))
    return sums.selectExpr("*", TOTAL_TIME)


def game_piece_stats(bronze: DataFrame) -> DataFrame:
    return ply_rows(bronze, "game_id").groupBy("game_id", "color", "piece").agg(*piece_counters())


def game_styles(bronze: DataFrame) -> DataFrame:
    return game_eval_stats(bronze, outer=True).select(
        "game_id", "avg_eval_swing", "max_eval_swing", "lead_changes",
        game_style(F.col("avg_eval_swing"), F.col("max_eval_swing"), F.col("lead_changes"))
        .alias("style"))


def silver_daily(bronze: DataFrame) -> DataFrame:
    """One flat row per game: date parts, opening, type, band, one-hot result."""
    day = utc_date(F.col("start_ts"))
    one_hot = lambda label: F.when(F.col("result") == label, 1).otherwise(0)
    return bronze.select(
        day.alias("game_date"),
        F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
        "opening", "eco", "game_type",
        rating_columns(F.col("white_elo"), F.col("black_elo"))[1],
        F.when(F.col("is_rated"), 1).otherwise(0).alias("rated"),
        one_hot(WHITE_WON).alias("white_win"),
        one_hot(BLACK_WON).alias("black_win"),
        one_hot(DRAW).alias("draw"),
    )


def silver_games(bronze: DataFrame) -> DataFrame:
    """One row per game: headers, rating band, eval, clock and piece
    statistics; ratings and time control are dropped.

    Plies are summed per game, colour and piece, and those sums per game."""
    pieces = ply_rows(bronze, "game_id").groupBy("game_id", "color", "piece").agg(
        *piece_counters(), *eval_sums(), F.sum("spent").alias("_spent"))
    entry = F.struct("piece", *COUNTERS)
    sides = {f"{color.lower()}_pieces": F.sort_array(F.collect_list(F.when(F.col("color") == color, entry)))
             for color in ("White", "Black")}
    stats = pieces.groupBy("game_id").agg(
        F.sum("lead_changes").alias("lead_changes"), F.max("max_white_advantage").alias("max_white_advantage"),
        F.min("max_black_advantage").alias("max_black_advantage"), F.sum("_cents").alias("_cents"),
        F.sum("_swings").alias("_swings"), F.max("max_eval_swing").alias("max_eval_swing"),
        *time_sums("_spent"), *[found.alias(name) for name, found in sides.items()])
    headers = bronze.select(
        "game_id", "game_type", "total_moves", "start_ts", "is_rated", "opening", "eco",
        "white", "black", "result", "white_diff", "black_diff",
        rating_columns(F.col("white_elo"), F.col("black_elo"))[1])
    return headers.join(stats, "game_id", "left").select(
        *headers.columns, "lead_changes", "max_white_advantage", "max_black_advantage", avg_eval_swing(),
        "max_eval_swing", "white_time_played", "black_time_played", F.expr(TOTAL_TIME),
        *[F.coalesce(name, F.array().cast(stats.schema[name].dataType)).alias(name) for name in sides])
