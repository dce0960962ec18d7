"""Profile statistics on made-up recent histories, using the worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rookery.functions.chess import game_phase
from rookery.operators import profiles

T0 = dt.datetime(2025, 3, 20, 10, 0, 0)
MOVE = "struct<move_number:int,figure:string,move_type:string,is_check:boolean>"


def _recent(spark, results, moves=None):
    moves = moves or [[] for _ in results]
    rows = [("blitz", "p", f"g{i}", T0 + dt.timedelta(minutes=i), r, m)
            for i, (r, m) in enumerate(zip(results, moves))]
    return spark.createDataFrame(rows, f"scope string, player string, game_id string, "
                                       f"ts timestamp, result string, moves array<{MOVE}>")


@pytest.fixture(scope="module")
def history(spark):
    return _recent(spark, ["WON", "WON", "LOST", "DRAW", "LOST", "WON", "WON", "WON"])


def test_current_streak(history):
    row = profiles.current_streak(history).collect()[0]
    assert (row.streak_result, row.streak_number) == ("WON", 3)


def test_streak_transitions_current_state_has_none(history):
    row = profiles.streak_transitions(history).collect()[0]
    assert (row.streak_result, row.streak_number) == ("WON", 3)
    assert (row.next_game_win_percentage, row.next_game_lose_percentage,
            row.next_game_draw_percentage) == (0.0, 0.0, 0.0)


def test_predictive_streaks(history):
    got = {r.target: (r.streak_result, r.streak_number, r.percentage)
           for r in profiles.predictive_streaks(history).collect()}
    assert got == {"WON": ("WON", 1, 100.0), "LOST": ("DRAW", 1, 100.0),
                   "DRAW": ("LOST", 1, 50.0)}


def test_predictive_streaks_without_transitions(spark):
    got = {r.target: (r.streak_result, r.streak_number, r.percentage)
           for r in profiles.predictive_streaks(_recent(spark, ["LOST"])).collect()}
    assert got == {t: (None, 0, 0.0) for t in ("WON", "LOST", "DRAW")}


def _checks(n, figure):
    return [(i + 1, figure, "CHECK", True) for i in range(n)]


def test_check_stats_and_best_piece(spark):
    recent = _recent(spark, ["WON", "LOST"], [_checks(2, "QUEEN"), _checks(5, "ROOK")])
    row = profiles.check_stats(recent).collect()[0]
    assert (row.number_of_checks, row.checks_per_game) == (7, 3.5)
    assert (row.number_of_checks_with_most_wins, row.number_of_checks_win_percentage) == (2, 100.0)
    assert (row.number_of_checks_with_most_loses, row.number_of_checks_lose_percentage) == (5, 100.0)
    best = profiles.best_checking_piece(recent).collect()[0]
    assert best.figure == "QUEEN" and best.score == pytest.approx(2.6)
    assert best.number_of_checks == 2 and best.number_of_wins == 2


def test_best_piece_without_checks(spark):
    best = profiles.best_checking_piece(_recent(spark, ["WON"])).collect()[0]
    assert best.figure is None and best.number_of_checks == 0 and best.win_percentage == 0.0


def test_castling_cells_sum_to_parents(spark):
    castles = [[(3, "KING", "CASTLING_SHORT", False), (10, "KING", "NORMAL", False)],
               [(9, "KING", "CASTLING_LONG", False), (10, "PAWN", "NORMAL", False)],
               [(1, "PAWN", "NORMAL", False)]]
    rows = profiles.castling_stats(_recent(spark, ["WON", "LOST", "DRAW"], castles)).collect()
    assert len(rows) == 9
    cell = {(r.side, r.phase): r for r in rows}
    assert cell[("ALL", "ALL")].castlings == 2
    assert cell[("ALL", "ALL")].share == pytest.approx(200.0 / 3)
    assert cell[("SHORT", "EARLY")].castlings == 1 and cell[("SHORT", "EARLY")].win_pct == 100.0
    assert cell[("LONG", "LATE")].castlings == 1 and cell[("LONG", "LATE")].loss_pct == 100.0
    assert sum(cell[("SHORT", p)].castlings for p in ("EARLY", "MIDDLE", "LATE")) == 1


def test_move_phase_bounds(spark):
    df = spark.createDataFrame([(32,), (33,), (65,), (66,)], "n int")
    got = [r[0] for r in df.select(game_phase(F.col("n"), F.lit(100))).collect()]
    assert got == ["EARLY", "MIDDLE", "MIDDLE", "LATE"]


def test_sessions_gap_is_inclusive(spark):
    rows = [("g1", "WHITE", "p", "blitz", T0), ("g2", "WHITE", "p", "blitz", T0 + dt.timedelta(minutes=30)),
            ("g3", "WHITE", "p", "blitz", T0 + dt.timedelta(minutes=61))]
    events = spark.createDataFrame(rows, "game_id string, color string, player string, "
                                         "scope string, ts timestamp")
    got = sorted((r.session_start, r.games) for r in profiles.fixed_gap_sessions(events, 30).collect())
    assert got == [(T0, 2), (T0 + dt.timedelta(minutes=61), 1)]
    blitz = sorted(r.games for r in profiles.speed_gap_sessions(events).collect())
    assert blitz == [1, 1, 1]
    others = events.withColumn("scope", F.lit("others"))
    assert [r.games for r in profiles.speed_gap_sessions(others).collect()] == [3]
