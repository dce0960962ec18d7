"""Hand-worked PGN records through tags, headers, results and plies."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rookery.operators import ingest

# A made-up game record for the test: a repeated tag, clocks with a tenth,
# mate scores in a row, annotation marks, castling, promotion and a mate.
GAME = "\n".join([
    '[Event "Rated UltraBullet game"]',
    '[Site "https://example.test/GAME0001"]',
    '[White "alice"]',
    '[Black "bob"]',
    '[Result "1-0"]',
    '[UTCDate "2025.03.02"]',
    '[UTCTime "10:11:12"]',
    '[WhiteElo "2450"]',
    '[WhiteElo "2460"]',
    '[BlackElo "?"]',
    '[WhiteRatingDiff "+5"]',
    '[BlackRatingDiff "+?"]',
    '[TimeControl "15+0"]',
    '[Termination "Normal"]',
    "",
    "1. e4 { [%eval 0.2] [%clk 0:00:15] } 1... O-O-O+?! { [%eval 0.3] [%clk 0:00:14.7] }",
    "2. exd8=Q { [%eval #2] [%clk 0:13] } 2... Nbd7 { [%eval #1] [%clk 0:00:09] }",
    "3. Qxf7# { [%clk 0:00:08] } 1-0",
])
# A second made-up record: unrated, no site URL, an invalid date, no moves.
EMPTY = "\n".join([
    '[Event "Unrated Casual game"]', '[Site "Lakeport"]', '[Result "*"]',
    '[UTCDate "2025.02.30"]', '[UTCTime "10:00:00"]', '[TimeControl "-"]', "", "*"])


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame([("f.pgn", 1, 18, GAME), ("f.pgn", 30, 8, EMPTY)],
                                 "file_name string, first_line_id long, line_count int, record_text string")


def test_tags_last_repeat_wins(records):
    tags = {(r.first_line_id, r.tag): r.value for r in ingest.game_tags(records).collect()}
    assert tags[(1, "WhiteElo")] == "2460"
    assert tags[(30, "Site")] == "Lakeport"
    assert len([k for k in tags if k[0] == 1]) == 13


def test_headers(records):
    rows = {r.game_id: r for r in ingest.game_headers(records).collect()}
    game = rows["GAME0001"]
    assert (game.game_type, game.is_rated, game.white_elo, game.black_elo) == ("Bullet", True, 2460, None)
    assert (game.tc_initial, game.tc_increment) == (15, 0)
    assert game.start_ts.isoformat().startswith("2025-03-02T10:11:12")
    other = [r for gid, r in rows.items() if gid != "GAME0001"][0]
    assert len(other.game_id) == 64
    assert (other.game_type, other.is_rated, other.start_ts) == ("Other", False, None)
    assert (other.tc_initial, other.tc_increment) == (0, 0)


def test_results(records):
    rows = {r.game_id: r for r in ingest.game_results(records).collect()}
    game = rows["GAME0001"]
    assert (game.result, game.winner_name, game.winner_color) == ("White Won", "alice", "White")
    assert (game.white_diff, game.black_diff) == (5, None)
    other = [r for gid, r in rows.items() if gid != "GAME0001"][0]
    assert (other.result, other.winner_name) == ("*", None)


def test_plies(records):
    plies = ingest.game_plies(ingest.bronze_games(records)).orderBy("game_id", "ply").collect()
    game = [p for p in plies if p.game_id == "GAME0001"]
    assert [p.san for p in game] == ["e4", "O-O-O+", "exd8=Q", "Nbd7", "Qxf7#"]
    assert [p.color for p in game] == ["White", "Black", "White", "Black", "White"]
    assert [p.clock for p in game] == [15, 14, 13, 9, 8]
    assert [p.eval for p in game] == [Decimal("0.20"), Decimal("0.30"), Decimal("10.30"),
                                      Decimal("20.30"), None]
    assert [p.mate_in for p in game] == [None, None, 2, 1, None]
    assert [p.move_type for p in game] == ["normal", "big_castling", "promotion", "normal", "normal"]
    assert [p.piece for p in game] == ["Pawn", "King", "Pawn", "Knight", "Queen"]
    assert [p.dest for p in game] == ["e4", "O-O-O", "d8", "d7", "f7"]
    assert [p.is_check for p in game] == [False, True, False, False, False]
    assert [p.is_mate for p in game] == [False, False, False, False, True]
    assert [p.is_capture for p in game] == [False, False, True, False, True]
    assert not [p for p in plies if p.game_id != "GAME0001"]


def test_initial_games_keep_pairs_with_white_eval(records):
    row = [r for r in ingest.initial_games(records).collect() if r.game_id == "GAME0001"][0]
    assert [m.move_number for m in row.moves] == [1, 2]
    assert row.moves[1].white.eval == "#2" and row.moves[0].black.clock == "0:00:14.7"
    assert row.result_token == "1-0" and row.partition_date == "2025.03.02"


def test_each_ply_is_matched_by_few_patterns(records):
    """Every regular expression inside a lambda runs once for each ply."""
    plan = ingest.typed_games(ingest.unique_games(records))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(lambda") <= 2
