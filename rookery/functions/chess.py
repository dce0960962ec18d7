"""Chess vocabularies and classification rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating bands on the mean of both ratings, highest first; each bound is
# inclusive.  Anything lower, or an unknown rating, is Low_Elo.
RATING_BANDS = [
    (2700, "Super_GM"),
    (2600, "Elite_GM"),
    (2500, "GM_Level"),
    (2400, "IM_Level"),
    (2300, "FideMaster"),
    (2200, "CandidateMaster"),
]
LOW_BAND = "Low_Elo"

# Move quality from the eval swing credited to the mover (pawns), best first.
QUALITY_THRESHOLDS = [
    ("10", "Best"),
    ("3", "Great"),
    ("0.1", "Good"),
    ("-0.1", "Inaccuracy"),
    ("-2", "Mistake"),
]
WORST_QUALITY = "Blunder"
QUALITIES = ["Best", "Great", "Good", "Inaccuracy", "Mistake", "Blunder"]

# Piece score weights: qualities, then captures and checks.
PIECE_SCORE_WEIGHTS = {
    "best": 5, "great": 3, "good": 2, "inaccuracy": -1, "mistake": -3, "blunder": -5,
    "captures": 0.5, "checks": 0.5,
}

# Piece names by SAN letter.
PIECE_LETTERS = {"K": "King", "Q": "Queen", "R": "Rook", "B": "Bishop", "N": "Knight"}
PIECES = ["Bishop", "King", "Knight", "Pawn", "Queen", "Rook"]

# Game type keywords looked for, in this order, in the lower-cased Event tag.
GAME_TYPE_KEYWORDS = ["blitz", "bullet", "rapid", "classical"]
OTHER_GAME_TYPE = "Other"

# Playing styles (labels as the reports publish them).
STYLE_SMOOTH = "Glatke"
STYLE_BALANCED = "Uravnotežene"
STYLE_SHARP = "Oštre"
STYLE_TIGHT = "Tesne"
STYLE_WILD = "Divlje"
STYLE_SURPRISING = "Iznenađujuće"

# Parts of the day by UTC hour.
MORNING, DAY, EVENING = "Morning", "Day", "Evening"

# Result labels of the archive.
WHITE_WON, BLACK_WON, DRAW = "White Won", "Black Won", "Draw"
PGN_RESULTS = {"1-0": WHITE_WON, "0-1": BLACK_WON, "1/2-1/2": DRAW}

# Finished-game feed vocabularies.
FEED_FIGURES = ["PAWN", "KING", "ROOK", "QUEEN", "BISHOP", "KNIGHT"]
FEED_MOVE_TYPES = ["NORMAL", "CAPTURE", "CASTLING_SHORT", "CASTLING_LONG", "PROMOTION",
                   "EN_PASSANT", "CHECK", "CHECKMATE"]
FEED_SCOPES = ["blitz", "rapid", "bullet"]
OTHERS_SCOPE = "others"
SUMMED_SCOPE = "summed"

# Game phases by move number / the side's last move number.
PHASES = ["EARLY", "MIDDLE", "LATE"]


def rating_band(avg_rating: Column) -> Column:
    expr = None
    for bound, name in RATING_BANDS:
        cond = avg_rating >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LOW_BAND))


def move_quality(swing: Column) -> Column:
    expr = None
    for bound, name in QUALITY_THRESHOLDS:
        cond = swing >= F.lit(bound).cast("decimal(10,2)")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(WORST_QUALITY))


def day_period(hour: Column) -> Column:
    return (F.when(hour.between(5, 11), F.lit(MORNING))
            .when(hour.between(12, 17), F.lit(DAY))
            .otherwise(F.lit(EVENING)))


def game_style(avg_swing: Column, max_swing: Column, lead_changes: Column) -> Column:
    """First rule that holds wins; a NULL statistic fails its rule."""
    a = F.abs(avg_swing)
    m = F.abs(max_swing)
    return (F.when(a < 0.4, F.lit(STYLE_SMOOTH))
            .when(m < 1.5, F.lit(STYLE_BALANCED))
            .when(m < 3, F.lit(STYLE_SHARP))
            .when(lead_changes <= 3, F.lit(STYLE_TIGHT))
            .when(lead_changes > 3, F.lit(STYLE_WILD))
            .otherwise(F.lit(STYLE_SURPRISING)))


def piece_from_letter(letter: Column) -> Column:
    expr = None
    for key, name in PIECE_LETTERS.items():
        cond = letter == F.lit(key)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def piece_score(c) -> Column:
    """Weighted score of a piece's counters; ``c(name)`` returns a counter."""
    total = None
    for name, weight in PIECE_SCORE_WEIGHTS.items():
        term = c(name).cast("double") * F.lit(float(weight))
        total = term if total is None else total + term
    return total


def game_phase(move_number: Column, last_move_number: Column) -> Column:
    """EARLY below 0.33 of the side's game, MIDDLE below 0.66, else LATE;
    compared in integers so the bounds are exact."""
    return (F.when(move_number * 100 < last_move_number * 33, F.lit("EARLY"))
            .when(move_number * 100 < last_move_number * 66, F.lit("MIDDLE"))
            .otherwise(F.lit("LATE")))


def feed_scope(game_type: Column) -> Column:
    return F.when(game_type.isin(*FEED_SCOPES), game_type).otherwise(F.lit(OTHERS_SCOPE))
