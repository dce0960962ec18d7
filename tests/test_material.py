"""Material balance on hand-worked games, made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rookery.operators import ingest
from rookery.operators.material import material_deficits

GAMES = {
    # Black's knight takes a pawn, then a pawn takes the knight: Black is 2 down.
    "capture": ("1. e4 Nf6 2. a3 Nxe4 3. d3 h6 4. dxe4 h5", 2, True, True),
    # The pawn from d7 is taken on d5, beside the square where White's pawn lands.
    "en passant": ("1. e4 a6 2. e5 d5 3. exd6 h6", 1, False, True),
    # Black's bishop had left d6 before the pawn passed it: still only a pawn is lost.
    "empty square": ("1. e4 e6 2. e5 Bd6 3. a3 Bf8 4. b3 d5 5. exd6 h6", 1, False, True),
    # The pawn takes a rook and becomes a queen: 5 + 8 points.
    "promotion": ("1. a3 h6 2. gxh8=Q h5", 13, False, True),
    # A rook that has castled is taken on its new square.
    "castling": ("1. O-O a6 2. h3 Bxf1 3. h4 a5", -5, True, False),
    "quiet": ("1. e4 e5 2. Nf3 Nc6", 0, False, False),
    "no moves": ("*", 0, False, False),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [("f.pgn", n, f'[Event "{name}"]\n[Site "https://example.test/{n}"]\n\n{moves}')
            for n, (name, (moves, *_)) in enumerate(GAMES.items())]
    records = spark.createDataFrame(rows, "file_name string, first_line_id long, record_text string")
    games = ingest.bronze_games(records).select("first_line_id", material_deficits(F.col("plies")).alias("m"))
    names = list(GAMES)
    return {names[r.first_line_id]: tuple(r.m) for r in games.collect()}


@pytest.mark.parametrize("name", GAMES)
def test_material(found, name):
    assert found[name] == GAMES[name][1:]
