"""Rolling player profiles from finished games.

The same DataFrame functions serve a table and a micro-batch: player events
(two per game), the recent window per game type and player, and the profile
statistics (form, streaks, castling, checks).  Statistics are grouped by
``(scope, player)`` with partial aggregation; streaks use the chunked
ordered scan, so an account with a huge history is still split by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.chess import PHASES, SUMMED_SCOPE, feed_scope, game_phase
from rookery.functions.time import day_chunk
from rookery.operators.sequence import runs, sequence_scan
from rookery.sources.feed import side_move

WON, LOST, DRAWN = "WON", "LOST", "DRAW"
TARGETS = [WON, LOST, DRAWN]
CASTLING_SIDES = {"SHORT": "CASTLING_SHORT", "LONG": "CASTLING_LONG"}
PROFILE_KEYS = ["scope", "player"]


def _side_moves(color: str) -> Column:
    side = "white" if color == "WHITE" else "black"
    picked = F.filter(F.col("moves"), lambda m: m[side].isNotNull())
    return F.transform(picked, lambda m: side_move(m, side))


def _event(color: str) -> Column:
    me = "white" if color == "WHITE" else "black"
    player = F.col(me)
    result = (F.when(F.col("winner_name").isNull(), F.lit(DRAWN))
              .when(F.col("winner_name") == player, F.lit(WON))
              .otherwise(F.lit(LOST)))
    return F.struct(F.lit(color).alias("color"), player.alias("player"),
                    F.col(f"{me}_rating").alias("rating"), result.alias("result"),
                    _side_moves(color).alias("moves"))


def player_events(games: DataFrame, *more: str) -> DataFrame:
    """Two events per decoded game: the side's player, scope, time, result,
    rating and its own moves (upper-cased piece and move type), and ``more``
    columns of the game."""
    out = games.select(*more, "game_id", "game_type", feed_scope(F.col("game_type")).alias("scope"), "ts",
                       F.inline(F.array(_event("WHITE"), _event("BLACK"))))
    return out.select("game_id", "color", "player", "scope", "ts", "result", "moves",
                      "rating", "game_type", *more)


def with_key_moves(events: DataFrame) -> DataFrame:
    """Events with only those moves that profiles count: castlings, checks and
    the last one, which sets the game's phases.  A handful of moves goes through
    the shuffles that follow instead of the whole game."""
    moves = F.col("moves")
    counted = F.filter(moves, lambda m: is_check(m) | m["move_type"].isin(*CASTLING_SIDES.values()))
    last = F.slice(moves, -1, 1)
    ends = F.try_element_at(counted, F.lit(-1)).eqNullSafe(F.try_element_at(moves, F.lit(-1)))
    return events.withColumn("moves", F.when(ends, counted).otherwise(
        F.concat(counted, last)))


def is_check(move: Column) -> Column:
    return F.coalesce(move["is_check"], F.lit(False)) | F.coalesce(move["move_type"] == "CHECK", F.lit(False))


def move_phases(events: DataFrame) -> DataFrame:
    """Each own move with its phase relative to the side's last move number."""
    last = F.element_at(F.col("moves"), -1)["move_number"]
    rows = events.select("game_id", "color", "player", last.alias("_last"), F.inline("moves"))
    return rows.select("game_id", "color", "move_number", "player", "figure", "move_type",
                       "is_check", game_phase(F.col("move_number"), F.col("_last")).alias("phase"))


def recent_games(events: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Events with ``as_of - days <= ts <= as_of``, once under the game's
    scope and once under ``summed``; one row per scope, player and game."""
    start = as_of - dt.timedelta(days=days)
    window = events.filter(F.col("ts").between(F.lit(start), F.lit(as_of)))
    scoped = window.withColumn("scope", F.explode(F.array(F.col("scope"), F.lit(SUMMED_SCOPE))))
    keep = F.struct(*[c for c in scoped.columns if c not in ("scope", "player", "game_id")])
    one = scoped.groupBy("scope", "player", "game_id").agg(F.min_by(keep, F.col("color")).alias("e"))
    return one.select("scope", "player", "game_id", "e.*")


def profile_order() -> list[Column]:
    return [F.col("ts").asc_nulls_first(), F.col("game_id").asc()]


def profile_chunk() -> Column:
    return day_chunk(F.col("ts"), F.col("game_id"))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double") * 100.0, den.cast("double")), F.lit(0.0))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def recent_form(recent: DataFrame) -> DataFrame:
    agg = recent.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("total_games_played"),
        count_if(F.col("result") == WON).alias("total_wins"))
    return agg.withColumn("win_percentage", pct(F.col("total_wins"), F.col("total_games_played")))


def streak_states(recent: DataFrame) -> DataFrame:
    """Every game with its streak state: result and run length so far."""
    return runs(recent, PROFILE_KEYS, profile_order(), profile_chunk(), F.col("result"),
                prefix="streak").withColumnRenamed("streak_pos", "streak_number")


def current_streak(recent: DataFrame) -> DataFrame:
    states = streak_states(recent)
    last = states.groupBy(*PROFILE_KEYS).agg(
        F.max_by(F.struct("result", "streak_number"), "seq").alias("s"))
    return last.select(*PROFILE_KEYS, F.col("s.result").alias("streak_result"),
                       F.col("s.streak_number").cast("int").alias("streak_number"))


def transitions(recent: DataFrame) -> DataFrame:
    """Per game after the first: the previous game's state and this result."""
    return streak_states(recent).filter(F.col("seq") > 1).select(
        *PROFILE_KEYS, F.col("prev_label").alias("from_result"), F.col("prev_streak_pos").alias("from_number"),
        F.col("result").alias("to_result"), "seq")


def streak_transitions(recent: DataFrame) -> DataFrame:
    """The current state and how games went after that state in the window."""
    current = current_streak(recent).withColumn("_k", F.struct(*PROFILE_KEYS))
    moves = transitions(recent).groupBy(*PROFILE_KEYS, "from_result", "from_number").agg(
        F.count(F.lit(1)).alias("n"),
        *[count_if(F.col("to_result") == t).alias(t) for t in TARGETS])
    moves = moves.withColumn("_k", F.struct(*PROFILE_KEYS)).drop(*PROFILE_KEYS)
    joined = current.join(
        moves, (current["_k"] == moves["_k"]) & (current["streak_result"] == moves["from_result"])
        & (current["streak_number"] == moves["from_number"]), "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return joined.select(
        *PROFILE_KEYS, "streak_result", "streak_number",
        pct(F.coalesce(F.col(WON), F.lit(0)), n).alias("next_game_win_percentage"),
        pct(F.coalesce(F.col(LOST), F.lit(0)), n).alias("next_game_lose_percentage"),
        pct(F.coalesce(F.col(DRAWN), F.lit(0)), n).alias("next_game_draw_percentage"))


def predictive_streaks(recent: DataFrame) -> DataFrame:
    """Per target result, the state most often followed by it (ties: the
    state seen first); with no transitions, length 0 and percentage 0."""
    per_state = transitions(recent).groupBy(*PROFILE_KEYS, "from_result", "from_number").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"),
        *[count_if(F.col("to_result") == t).alias(t) for t in TARGETS])
    per_target = per_state.select(
        *PROFILE_KEYS, "from_result", "from_number", "first_seq",
        F.inline(F.array(*[F.struct(F.lit(t).alias("target"),
                                    pct(F.col(t), F.col("n")).alias("percentage"))
                           for t in TARGETS])))
    best = per_target.groupBy(*PROFILE_KEYS, "target").agg(F.min_by(
        F.struct("from_result", "from_number", "percentage"),
        F.struct((-F.col("percentage")).alias("p"), F.col("first_seq"))).alias("b"))
    keys = recent.select(*PROFILE_KEYS).distinct().select(
        *PROFILE_KEYS, F.explode(F.array(*[F.lit(t) for t in TARGETS])).alias("target"))
    keys = keys.withColumn("_k", F.struct(*PROFILE_KEYS, "target"))
    best = best.withColumn("_k", F.struct(*PROFILE_KEYS, "target")).select("_k", "b")
    joined = keys.join(best, "_k", "left")
    return joined.select(
        *PROFILE_KEYS, "target", F.col("b.from_result").alias("streak_result"),
        F.coalesce(F.col("b.from_number"), F.lit(0)).cast("int").alias("streak_number"),
        F.coalesce(F.col("b.percentage"), F.lit(0.0)).alias("percentage"))


def _own_moves_with_phase(recent: DataFrame) -> DataFrame:
    last = F.element_at(F.col("moves"), -1)["move_number"]
    rows = recent.select(*PROFILE_KEYS, "game_id", "result", last.alias("_last"), F.inline("moves"))
    return rows.withColumn("phase", game_phase(F.col("move_number"), F.col("_last")))


def castling_stats(recent: DataFrame) -> DataFrame:
    """Nine cells per scope and player: all castlings, each side, and each
    side by phase, with share and outcome percentages; empty cells are 0."""
    def cell_count(side: str | None, phase: str | None, result: str | None) -> Column:
        def count_moves(m):
            cond = m["move_type"].isin(*CASTLING_SIDES.values()) if side is None \
                else m["move_type"] == CASTLING_SIDES[side]
            if phase is not None:
                cond = cond & (m["phase"] == phase)
            return cond
        n = F.size(F.filter(F.col("_moves"), count_moves))
        if result is not None:
            n = F.when(F.col("result") == result, n).otherwise(0)
        return n

    last = F.element_at(F.col("moves"), -1)["move_number"]
    games = recent.select(*PROFILE_KEYS, "result", F.transform(
        "moves", lambda m: F.struct(m["move_type"].alias("move_type"),
                                    game_phase(m["move_number"], last).alias("phase")))
        .alias("_moves"))
    cells = [("ALL", "ALL", None, None)]
    for side in CASTLING_SIDES:
        cells.append((side, "ALL", side, None))
        for phase in PHASES:
            cells.append((side, phase, side, phase))
    aggs = [F.count(F.lit(1)).alias("_games")]
    for side_label, phase_label, side, phase in cells:
        tag = f"{side_label}_{phase_label}"
        aggs.append(F.sum(cell_count(side, phase, None)).alias(f"n_{tag}"))
        for result in TARGETS:
            aggs.append(F.sum(cell_count(side, phase, result)).alias(f"{result}_{tag}"))
    agg = games.groupBy(*PROFILE_KEYS).agg(*aggs)

    def parent(side_label: str, phase_label: str) -> Column:
        if side_label == "ALL":
            return F.col("_games")
        if phase_label == "ALL":
            return F.col("n_ALL_ALL")
        return F.col(f"n_{side_label}_ALL")

    rows = []
    for side_label, phase_label, _, _ in cells:
        tag = f"{side_label}_{phase_label}"
        n = F.col(f"n_{tag}")
        rows.append(F.struct(
            F.lit(side_label).alias("side"), F.lit(phase_label).alias("phase"),
            n.cast("bigint").alias("castlings"),
            pct(n, parent(side_label, phase_label)).alias("share"),
            pct(F.col(f"{WON}_{tag}"), n).alias("win_pct"),
            pct(F.col(f"{LOST}_{tag}"), n).alias("loss_pct"),
            pct(F.col(f"{DRAWN}_{tag}"), n).alias("draw_pct")))
    return agg.select(*PROFILE_KEYS, F.inline(F.array(*rows)))


def _game_checks(recent: DataFrame) -> DataFrame:
    return recent.select(*PROFILE_KEYS, "game_id", "result",
                         F.size(F.filter("moves", is_check)).alias("checks"))


def check_stats(recent: DataFrame) -> DataFrame:
    """Checks given, checks per game, and the per-game check counts whose
    games have the best win rate and the best loss rate."""
    per_count = _game_checks(recent).groupBy(*PROFILE_KEYS, "checks").agg(
        F.count(F.lit(1)).alias("games"),
        count_if(F.col("result") == WON).alias("won"),
        count_if(F.col("result") == LOST).alias("lost"))
    rated = per_count.withColumn("win_rate", F.col("won") / F.col("games")) \
                     .withColumn("loss_rate", F.col("lost") / F.col("games"))
    agg = rated.groupBy(*PROFILE_KEYS).agg(
        F.sum(F.col("checks") * F.col("games")).alias("number_of_checks"),
        F.sum("games").alias("_games"),
        F.min_by(F.struct("checks", "win_rate"),
                 F.struct((-F.col("win_rate")).alias("r"), F.col("checks"))).alias("w"),
        F.min_by(F.struct("checks", "loss_rate"),
                 F.struct((-F.col("loss_rate")).alias("r"), F.col("checks"))).alias("l"))
    return agg.select(
        *PROFILE_KEYS, F.col("number_of_checks").cast("bigint"),
        (F.col("number_of_checks") / F.col("_games")).alias("checks_per_game"),
        F.col("w.checks").cast("bigint").alias("number_of_checks_with_most_wins"),
        (F.col("w.win_rate") * 100.0).alias("number_of_checks_win_percentage"),
        F.col("l.checks").cast("bigint").alias("number_of_checks_with_most_loses"),
        (F.col("l.loss_rate") * 100.0).alias("number_of_checks_lose_percentage"))


def _check_moves(recent: DataFrame) -> DataFrame:
    moves = _own_moves_with_phase(recent)
    return moves.filter(F.coalesce(F.col("is_check"), F.lit(False)) | (F.col("move_type") == "CHECK"))


def _best_checking(recent: DataFrame, by: str, weights: tuple[int, int], tiebreak: Column,
                   label: str, with_score: bool) -> DataFrame:
    w_weight, t_weight = weights
    per = _check_moves(recent).groupBy(*PROFILE_KEYS, F.col(by).alias(label)).agg(
        F.count(F.lit(1)).alias("t"), count_if(F.col("result") == WON).alias("w"))
    per = per.withColumn("_score10", F.col("w") * w_weight + F.col("t") * t_weight)
    best = per.groupBy(*PROFILE_KEYS).agg(
        F.sum("t").alias("all_checks"),
        F.min_by(F.struct(label, "t", "w", "_score10"),
                 F.struct((-F.col("_score10")).alias("s"), tiebreak.alias("o"))).alias("b"))
    players = recent.select(*PROFILE_KEYS).distinct().withColumn("_k", F.struct(*PROFILE_KEYS))
    best = best.withColumn("_k", F.struct(*PROFILE_KEYS)).drop(*PROFILE_KEYS)
    joined = players.join(best, "_k", "left")
    t = F.coalesce(F.col("b.t"), F.lit(0)).cast("bigint")
    w = F.coalesce(F.col("b.w"), F.lit(0)).cast("bigint")
    cols = [*PROFILE_KEYS, F.col(f"b.{label}").alias(label), t.alias("number_of_checks")]
    if with_score:
        cols.append((F.coalesce(F.col("b._score10"), F.lit(0)) / 10.0).alias("score"))
    cols += [pct(t, F.col("all_checks")).alias("check_percentage"),
             w.alias("number_of_wins"), pct(w, t).alias("win_percentage")]
    return joined.select(*cols)


def best_checking_piece(recent: DataFrame) -> DataFrame:
    """The piece maximising w + 0.3 t (checks in won games, all checks)."""
    return _best_checking(recent, "figure", (10, 3), F.col("figure"), "figure", True)


def best_checking_phase(recent: DataFrame) -> DataFrame:
    """The phase maximising 0.7 w + 0.3 t; ties to the earlier phase."""
    order = F.array_position(F.array(*[F.lit(p) for p in PHASES]), F.col("period"))
    return _best_checking(recent, "phase", (7, 3),
                          order, "period", False)


def combined_profile(recent: DataFrame) -> DataFrame:
    """Form, current streak and checks over every game type together."""
    summed = recent.filter(F.col("scope") == SUMMED_SCOPE)
    form = recent_form(summed)
    streak = current_streak(summed)
    checks = check_stats(summed)

    f = form.withColumn("_key", F.struct("player")).drop("scope")
    s = streak.withColumn("_key", F.struct("player")).drop("scope", "player")
    c = checks.withColumn("_key", F.struct("player")).drop("scope", "player")
    out = f.join(s, "_key", "left").join(c, "_key", "left")
    return out.select("player", "total_games_played", "total_wins", "win_percentage",
                      "streak_result", "streak_number", "number_of_checks", "checks_per_game")


def profile_documents(recent: DataFrame) -> DataFrame:
    """One document per scope and player with a recent game: form, what follows
    the current streak, predictive streaks, castlings, checks, and the piece and
    phase that check best."""
    def keyed(df: DataFrame) -> DataFrame:
        return df.select(F.struct(*PROFILE_KEYS).alias("_key"), *[c for c in df.columns if c not in PROFILE_KEYS])

    def listed(df: DataFrame, name: str) -> DataFrame:
        row = F.struct(*[c for c in df.columns if c not in PROFILE_KEYS])
        return df.groupBy(*PROFILE_KEYS).agg(F.sort_array(F.collect_list(row)).alias(name))

    def nested(df: DataFrame, name: str) -> DataFrame:
        return df.select(*PROFILE_KEYS, F.struct(*[c for c in df.columns if c not in PROFILE_KEYS]).alias(name))

    out = keyed(recent_form(recent))
    for part in (streak_transitions(recent), listed(predictive_streaks(recent), "predictive_streaks"),
                 listed(castling_stats(recent), "castling"), check_stats(recent),
                 nested(best_checking_piece(recent), "best_piece"), nested(best_checking_phase(recent), "best_phase")):
        out = out.join(keyed(part), "_key", "left")
    return out.select("_key.player", "_key.scope", *[c for c in out.columns if c != "_key"])


def form_vs_history(recent_form_summed: DataFrame, history: DataFrame) -> DataFrame:
    """Recent win percentage against the player's archive win percentage."""
    hist = history.filter(F.col("player").isNotNull()).groupBy("player").agg(
        F.count(F.lit(1)).alias("history_games"),
        count_if(F.col("outcome") == "Win").alias("_hw"))
    recent = recent_form_summed.select(
        "player", F.col("total_games_played").alias("recent_games"),
        F.col("win_percentage").alias("recent_win_percentage"))
    joined = recent.join(hist, "player", "left")
    history_pct = F.when(F.col("history_games").isNotNull(),
                         F.col("_hw") * 100.0 / F.col("history_games"))
    return joined.select("player", "recent_games", "recent_win_percentage", "history_games",
                         history_pct.alias("history_win_percentage"),
                         (F.col("recent_win_percentage") - history_pct).alias("difference"))


def top_two_ratings(events: DataFrame) -> DataFrame:
    best = (events.filter(F.col("rating").isNotNull() & F.col("player").isNotNull())
            .groupBy("game_type", "player").agg(F.max("rating").alias("max_rating")))
    w = Window.partitionBy("game_type").orderBy(F.col("max_rating").desc(), F.col("player").asc())
    return best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 2).select(
        "game_type", "rank", "player", "max_rating")


def trailing_max_rating(events: DataFrame) -> DataFrame:
    order = [F.col("ts").asc_nulls_first(), F.col("game_id").asc(), F.col("color").asc()]
    scanned = sequence_scan(events, ["player"], order, profile_chunk(), seq=None,
                            lags={"_r1": (F.col("rating"), 1), "_r2": (F.col("rating"), 2)})
    return scanned.select("player", "game_id", "ts", "rating",
                          F.greatest("rating", "_r1", "_r2").alias("trailing_max"))


SPEED_GAPS_MINUTES = {"bullet": 10, "blitz": 20, "rapid": 45, "others": 90}


def sessions(events: DataFrame, gap: Column) -> DataFrame:
    """Playing sessions per player: a game joins the open session when its
    time is at most the largest ``ts + gap`` of the session's games so far.
    ``gap`` is an interval column, per game."""
    games = (events.groupBy("player", "game_id")
             .agg(F.min("ts").alias("ts"), F.min_by(gap, "color").alias("_gap")))
    games = games.withColumn("_end", F.col("ts") + F.col("_gap"))
    order = [F.col("ts").asc_nulls_first(), F.col("game_id").asc()]
    scanned = sequence_scan(games, ["player"], order, profile_chunk(), seq=None,
                            maxes={"_open_end": (F.col("_end"), False)})
    starts = scanned.withColumn(
        "_new", F.when(F.col("_open_end").isNull() | (F.col("ts") > F.col("_open_end")), 1)
        .otherwise(0))
    numbered = sequence_scan(starts, ["player"], order, profile_chunk(), seq=None,
                             sums={"_session": (F.col("_new"), True)})
    return numbered.groupBy("player", "_session").agg(
        F.min("ts").alias("session_start"), F.max("_end").alias("session_end"),
        F.count(F.lit(1)).alias("games")).drop("_session")


def fixed_gap_sessions(events: DataFrame, minutes: int = 30) -> DataFrame:
    return sessions(events, F.expr(f"INTERVAL {int(minutes)} MINUTES"))


def speed_gap_sessions(events: DataFrame) -> DataFrame:
    gap = None
    for scope, minutes in SPEED_GAPS_MINUTES.items():
        interval = F.expr(f"INTERVAL {minutes} MINUTES")
        cond = F.col("scope") == scope
        gap = F.when(cond, interval) if gap is None else gap.when(cond, interval)
    return sessions(events, gap.otherwise(F.expr(f"INTERVAL {SPEED_GAPS_MINUTES['others']} MINUTES")))
