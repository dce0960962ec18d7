"""Reports on small made-up player histories, with hand-worked answers."""

from __future__ import annotations

import datetime as dt

from rookery.operators import reports

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _games(spark, player, outcomes, changes=None, days_apart=1):
    changes = changes or [None] * len(outcomes)
    rows = []
    for i, (outcome, change) in enumerate(zip(outcomes, changes)):
        rows.append((f"g{i:02d}", "White", player, "opp", T0 + dt.timedelta(days=i * days_apart),
                     "Blitz", "Some Opening", 2000, change, outcome))
    return spark.createDataFrame(rows, "game_id string, color string, player string, "
                                       "opponent string, start_ts timestamp, game_type string, "
                                       "opening string, rating int, rating_change int, outcome string")


def test_best_rating_run_example(spark):
    games = _games(spark, "p", ["Win", "Loss", "Loss", "Win"], [8, -5, -5, 3])
    row = reports.best_rating_run(games, n=3).collect()[0]
    assert row.max_diff_in_window == 8
    assert row.start_ts == T0 and row.end_ts == T0


def test_longest_streaks_example(spark):
    games = _games(spark, "p", ["Win", "Win", "Loss", "Draw", "Loss", "Win", "Win", "Win"])
    row = reports.longest_streaks(games).collect()[0]
    assert row.win_streak_length == 3
    assert row.win_streak_start == T0 + dt.timedelta(days=5)
    assert row.win_streak_end == T0 + dt.timedelta(days=7)
    assert row.cold_streak_length == 3
    assert row.cold_streak_start == T0 + dt.timedelta(days=2)


def test_longest_streaks_null_player_and_undated(spark):
    rows = [("a", "White", None, None, "Win"), ("b", "Black", None, None, "Win"),
            ("c", "White", None, T0, "Loss")]
    games = spark.createDataFrame(rows, "game_id string, color string, player string, "
                                        "start_ts timestamp, outcome string")
    row = reports.longest_streaks(games).collect()[0]
    assert row.player is None and row.win_streak_length == 2 and row.cold_streak_length == 1


def test_piece_slumps_example(spark):
    rows = [(f"g{i}", "White", "p", "Pawn", T0 + dt.timedelta(days=i), float(s), "Win")
            for i, s in enumerate([0, -1, 2, -3])]
    scores = spark.createDataFrame(rows, "game_id string, color string, player string, "
                                         "piece string, start_ts timestamp, score double, "
                                         "outcome string")
    row = reports.piece_slumps(scores).collect()[0]
    assert (row.streak_length, row.wins_in_streak, row.win_percentage) == (2, 2, 100.0)


def test_rating_pairs_and_running_total(spark):
    games = _games(spark, "p", ["Win"] * 5, [1, None, 3, 4, 5])
    pairs = reports.rating_change_pairs(games).orderBy("block_no").collect()
    assert [(r.block_no, r.first_game_id, r.last_game_id, r.total_change) for r in pairs] == \
        [(1, "g00", "g01", 1), (2, "g02", "g03", 7)]
    totals = reports.running_rating_total(games).orderBy("game_id").collect()
    assert [r.running_total for r in totals] == [1, 1, 4, 8, 13]


def test_best_openings_ties_prefer_null_then_smaller_name(spark):
    rows = [("Low_Elo", None, 1, 0, 0), ("Low_Elo", "B", 1, 0, 0), ("Low_Elo", "A", 0, 1, 0)]
    daily = spark.createDataFrame(rows, "elo_category string, opening string, white_win int, "
                                        "black_win int, draw int")
    got = {r.measure: (r.opening, r.rate) for r in reports.best_openings_by_band(daily, 1).collect()}
    assert got["win"] == (None, 1.0)
    assert got["loss"] == ("A", 1.0)
    assert got["draw"] == (None, 0.0)


def test_most_active_players_cut_each_colour_first(spark):
    rows = [("w1", "b1")] * 3 + [("w2", "b1")] * 2 + [("w3", "w1")] + [(None, "b2")]
    initial = spark.createDataFrame(rows, "white string, black string")
    got = {r.player: r.total_games_played for r in reports.most_active_players(initial, 1).collect()}
    assert got == {"w1": 3, "b1": 5}
