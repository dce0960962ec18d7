"""Material balance of a game, worked out from its moves alone.

A move names the square where a piece arrives, not where it came from.  That is
enough to know what a capture takes: the opponent's last piece that arrived on
the square, or the one that stood there at the start.  A pawn that takes where
the opponent's pawn has just passed takes that pawn (en passant).  One fold over
a game's plies keeps both sides' squares, so nothing is exploded or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rookery.functions.pgn import shifted

# Points of the pieces, by name and by the letter that a promotion names.
PIECE_POINTS = {"Pawn": 1, "Knight": 3, "Bishop": 3, "Rook": 5, "Queen": 9, "King": 0}
PROMOTION_POINTS = {"N": 3, "B": 3, "R": 5, "Q": 9}
BACK_RANK = ["Rook", "Knight", "Bishop", "Queen", "King", "Bishop", "Knight", "Rook"]

SQUARES = "map<string,int>"
FOLD = f"struct<white:{SQUARES},black:{SQUARES},lead:int,white_behind:boolean,black_behind:boolean>"


def _points(name: Column, table: dict[str, int]) -> Column:
    return F.create_map(*[F.lit(x) for pair in table.items() for x in pair])[name]


def _start(back: str, pawns: str) -> Column:
    """The points on each square of one side before the first move."""
    squares = {f"{file}{back}": PIECE_POINTS[piece] for file, piece in zip("abcdefgh", BACK_RANK, strict=True)}
    squares |= {f"{file}{pawns}": PIECE_POINTS["Pawn"] for file in "abcdefgh"}
    return F.create_map(*[F.lit(x) for pair in squares.items() for x in pair])


def _landed(ply: Column) -> Column:
    """The squares that a ply fills, with the points of the pieces there."""
    rank = F.when(ply["color"] == "White", F.lit("1")).otherwise(F.lit("8"))
    rook = F.lit(PIECE_POINTS["Rook"])
    promoted = _points(F.regexp_extract(ply["san"], "=([NBRQ])", 1), PROMOTION_POINTS)
    return (F.when(ply["move_type"] == "small_castling",
                   F.create_map(F.concat(F.lit("g"), rank), F.lit(0), F.concat(F.lit("f"), rank), rook))
            .when(ply["move_type"] == "big_castling",
                  F.create_map(F.concat(F.lit("c"), rank), F.lit(0), F.concat(F.lit("d"), rank), rook))
            .otherwise(F.create_map(ply["dest"], F.coalesce(promoted, _points(ply["piece"], PIECE_POINTS)))))


def _en_passant(ply: Column, before: Column) -> Column:
    """Whether a pawn takes the pawn that has just passed its square."""
    passed = F.when(ply["color"] == "White", F.lit("65")).otherwise(F.lit("34"))
    return F.coalesce(
        (ply["piece"] == "Pawn") & (before["piece"] == "Pawn") & ~before["is_capture"]
        & (F.concat(F.substring(ply["dest"], 2, 1), F.substring(before["dest"], 2, 1)) == passed)
        & (F.substring(ply["dest"], 1, 1) == F.substring(before["dest"], 1, 1)), F.lit(False))


def material_deficits(plies: Column) -> Column:
    """``lead`` (White's points minus Black's at the end) and, for each side,
    whether it had fewer points than the opponent after one of its own moves:
    ``white_behind`` and ``black_behind``.

    ``plies`` is the ply array of a bronze game; without plies nobody is behind.
    """
    moves = F.zip_with(plies, shifted(plies, 1), lambda p, before: F.struct(
        (p["color"] == "White").alias("white"), p["is_capture"].alias("takes"), p["dest"].alias("dest"),
        _en_passant(p, before).alias("en_passant"), _landed(p).alias("landed"),
        F.when(p["san"].contains("="), _points(F.regexp_extract(p["san"], "=([NBRQ])", 1), PROMOTION_POINTS)
               - PIECE_POINTS["Pawn"]).otherwise(0).alias("gain")))
    start = F.struct(_start("1", "2"), _start("8", "7"), F.lit(0), F.lit(False), F.lit(False)).cast(FOLD)

    def step(now, m):
        own = F.when(m["white"], now["white"]).otherwise(now["black"])
        other = F.when(m["white"], now["black"]).otherwise(now["white"])
        own = F.map_concat(F.map_filter(own, lambda square, _: ~F.map_contains_key(m["landed"], square)), m["landed"])
        taken = F.when(m["takes"], F.when(m["en_passant"], PIECE_POINTS["Pawn"]).otherwise(
            F.coalesce(F.try_element_at(other, m["dest"]), F.lit(PIECE_POINTS["Pawn"])))).otherwise(0)
        other = F.map_filter(other, lambda square, _: ~m["takes"] | (square != m["dest"]))
        lead = now["lead"] + (taken + m["gain"]) * F.when(m["white"], 1).otherwise(-1)
        return F.struct(
            F.when(m["white"], own).otherwise(other), F.when(m["white"], other).otherwise(own), lead,
            now["white_behind"] | (m["white"] & (lead < 0)),
            now["black_behind"] | (~m["white"] & (lead > 0))).cast(FOLD)

    return F.aggregate(moves, start, step, lambda end: F.struct(
        end["lead"].alias("lead"), end["white_behind"].alias("white_behind"), end["black_behind"].alias("black_behind")))
