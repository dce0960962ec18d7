"""Player-side views of games: one row per side, day periods, piece scores.

Each game becomes two rows by ``inline`` over a two-element array, a
narrow operation: one scan feeds both colours and nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.chess import WHITE_WON, BLACK_WON, day_period, piece_score
from rookery.functions.time import utc_hour
from rookery.operators.silver import COUNTERS, piece_counters, ply_rows

WIN, LOSS, DRAW = "Win", "Loss", "Draw"


def side_outcome(result: Column, color: str) -> Column:
    own, other = (WHITE_WON, BLACK_WON) if color == "White" else (BLACK_WON, WHITE_WON)
    return (F.when(result == own, F.lit(WIN))
            .when(result == other, F.lit(LOSS))
            .otherwise(F.lit(DRAW)))


def side_struct(color: str, extra: dict[str, Column] | None = None) -> Column:
    me, them = ("white", "black") if color == "White" else ("black", "white")
    fields = [
        F.lit(color).alias("color"),
        F.col(me).alias("player"),
        F.col(them).alias("opponent"),
        F.col(f"{me}_elo").alias("rating"),
        F.col(f"{me}_diff").alias("rating_change"),
        side_outcome(F.col("result"), color).alias("outcome"),
    ]
    for name, c in (extra or {}).items():
        fields.append(c.alias(name))
    return F.struct(*fields)


def player_games(bronze: DataFrame) -> DataFrame:
    """Two rows per game, one per side, with rating, rating change and the
    side's outcome; an unfinished or unknown result is a draw for both."""
    sides = F.array(side_struct("White"), side_struct("Black"))
    return bronze.select("game_id", "start_ts", "game_type", "opening", F.inline(sides)).select(
        "game_id", "color", "player", "opponent", "start_ts", "game_type", "opening",
        "rating", "rating_change", "outcome")


def game_day_periods(bronze: DataFrame) -> DataFrame:
    return bronze.select("game_id", "start_ts",
                         day_period(utc_hour(F.col("start_ts"))).alias("day_period"))


def piece_scores(bronze: DataFrame) -> DataFrame:
    """One row per game, colour and piece moved, with the side's player and
    outcome, the piece's counters and its weighted score.

    Plies are exploded and counted with a hash aggregate; the side's player,
    outcome and start time ride in the grouping key (they are fixed per game
    and colour), so no join is needed, and since a game's plies sit in one
    partition the partial aggregate collapses them before the shuffle.
    """
    def own(white: Column, black: Column) -> Column:
        return F.when(F.col("color") == "White", white).otherwise(black)

    plies = ply_rows(bronze, "game_id", "start_ts", "white", "black", "result")
    counts = plies.groupBy(
        "game_id", "color", "piece", own(F.col("white"), F.col("black")).alias("player"),
        own(side_outcome(F.col("result"), "White"), side_outcome(F.col("result"), "Black")).alias("outcome"),
        "start_ts").agg(*piece_counters())
    return counts.select(
        "game_id", "color", "piece", "player", "outcome", *COUNTERS,
        piece_score(F.col).alias("score"), "start_ts")
