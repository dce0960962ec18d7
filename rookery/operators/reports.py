"""Gold reports over the silver tables and the player view.

Reports aggregate first and rank second: ``groupBy`` runs partial (map-side)
aggregation, and winners per group are picked with ``min_by`` over an
ordering struct, itself a partial aggregate, so a very large group never
has to sit in one task.  Per-player histories in time order go through
:func:`rookery.operators.sequence.sequence_scan`, which splits a player's
games by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.chess import BLACK_WON, QUALITIES, WHITE_WON, day_period, game_phase
from rookery.functions.chess import DRAW as DRAWN_RESULT
from rookery.functions.time import day_chunk, utc_date, utc_hour
from rookery.operators.players import WIN, LOSS, DRAW
from rookery.operators.sequence import runs, sequence_scan
from rookery.operators.silver import ply_rows

MEASURES = [("win", "white_win"), ("loss", "black_win"), ("draw", "draw")]


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def ratio(num: Column, den: Column) -> Column:
    return num.cast("double") / den.cast("double")


def player_order() -> list[Column]:
    """A player's games in time order: start time (undated first), game id, colour."""
    return [F.col("start_ts").asc_nulls_first(), F.col("game_id").asc(), F.col("color").asc()]


def player_chunk() -> Column:
    return day_chunk(F.col("start_ts"), F.col("game_id"))


def outcome_counts(outcome: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("games"),
            count_if(outcome == WIN).alias("wins"),
            count_if(outcome == LOSS).alias("losses"),
            count_if(outcome == DRAW).alias("draws")]


# --- reports over the daily silver table ------------------------------------

def best_openings_by_band(daily: DataFrame, min_games: int = 100) -> DataFrame:
    """Per rating band, the opening with the highest White win, loss and draw
    rate among openings played at least ``min_games`` times."""
    groups = (daily.groupBy("elo_category", "opening")
              .agg(F.count(F.lit(1)).alias("games"),
                   *[F.sum(col).alias(col) for _, col in MEASURES])
              .filter(F.col("games") >= min_games))
    per_measure = groups.select(
        "elo_category", "opening", "games",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"),
                                    ratio(F.col(col), F.col("games")).alias("rate"))
                           for m, col in MEASURES])))
    best = per_measure.groupBy("elo_category", "measure").agg(
        F.min_by(F.struct("opening", "rate", "games"),
                 F.struct((-F.col("rate")).alias("r"), F.col("opening"))).alias("b"))
    return best.select("elo_category", "measure", "b.opening", "b.rate",
                       F.col("b.games").cast("bigint").alias("games"))


def openings_above_average(daily: DataFrame, min_games: int = 100) -> DataFrame:
    """Per game type, openings with at least ``min_games`` games whose White
    win rate beats the type's rate over all its games."""
    groups = daily.groupBy("game_type", "opening").agg(
        F.count(F.lit(1)).alias("used_num"), F.sum("white_win").alias("white_wins"))
    per_type = Window.partitionBy("game_type")
    rated = groups.select(
        "game_type", "opening", "used_num",
        ratio(F.col("white_wins"), F.col("used_num")).alias("win_rate"),
        ratio(F.sum("white_wins").over(per_type), F.sum("used_num").over(per_type))
        .alias("global_win_rate"))
    return rated.filter((F.col("used_num") >= min_games)
                        & (F.col("win_rate") > F.col("global_win_rate")))


def daily_top_openings(daily: DataFrame) -> DataFrame:
    """Each day's most played opening (ties: smaller name, NULL first)."""
    per_day = daily.groupBy("game_date", "opening").agg(F.count(F.lit(1)).alias("used"))
    return per_day.groupBy("game_date").agg(
        F.min_by("opening", F.struct((-F.col("used")).alias("u"), F.col("opening"))).alias("opening"))


def opening_popularity_trend(daily: DataFrame, days: Sequence) -> DataFrame:
    """Daily games and results for every opening that topped some day,
    zero-filled over ``days`` (the days present in the window)."""
    facts = daily.groupBy("opening", "game_date").agg(
        F.count(F.lit(1)).alias("used_num"),
        F.sum("white_win").alias("white_win"),
        F.sum("black_win").alias("black_win"),
        F.sum("draw").alias("draw"))
    tops = daily_top_openings(daily).select("opening").distinct()
    grid = tops.select("opening", F.explode(F.array(*[F.lit(d) for d in days])).alias("game_date"))
    joined = grid.alias("g").join(
        facts.alias("f"),
        F.col("g.opening").eqNullSafe(F.col("f.opening"))
        & (F.col("g.game_date") == F.col("f.game_date")), "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(f"f.{c}"), F.lit(0)).cast("bigint").alias(c)

    return joined.select(F.col("g.opening").alias("opening"), F.col("g.game_date").alias("game_date"),
                         zero("used_num"), zero("white_win"), zero("black_win"), zero("draw"))


def band_type_rollup(daily: DataFrame) -> DataFrame:
    """Games and White win rate per band and game type, plus an ALL row per band."""
    grouped = daily.groupingSets(
        [["elo_category", "game_type"], ["elo_category"]], "elo_category", "game_type"
    ).agg(F.count(F.lit(1)).alias("games"), F.sum("white_win").cast("bigint").alias("white_wins"),
          F.grouping("game_type").alias("_g"))
    is_all = F.col("_g") == 1
    return grouped.select(
        "elo_category",
        F.when(is_all, F.lit("ALL")).otherwise(F.col("game_type")).alias("game_type"),
        is_all.alias("is_all"), "games", "white_wins",
        ratio(F.col("white_wins"), F.col("games")).alias("white_win_rate"))


def opening_outcome_rates(daily: DataFrame) -> DataFrame:
    counts = daily.groupBy("opening", "game_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("white_win").cast("bigint").alias("white_wins"),
        F.sum("black_win").cast("bigint").alias("black_wins"),
        F.sum("draw").cast("bigint").alias("draws"))
    return counts.select(
        "opening", "game_type", "games", "white_wins", "black_wins", "draws",
        ratio(F.col("white_wins"), F.col("games")).alias("white_win_rate"),
        ratio(F.col("black_wins"), F.col("games")).alias("black_win_rate"),
        ratio(F.col("draws"), F.col("games")).alias("draw_rate"))


# --- reports over player games -------------------------------------------------

def strong_day_periods(player_games: DataFrame) -> DataFrame:
    """Per player, day periods whose win rate is strictly above the player's."""
    periods = player_games.withColumn("day_period", day_period(utc_hour(F.col("start_ts"))))
    agg = periods.groupBy("player", "day_period").agg(*outcome_counts(F.col("outcome")))
    per_player = Window.partitionBy("player")
    rated = agg.select(
        "player", "day_period", "games", "wins", "losses", "draws",
        ratio(F.col("wins"), F.col("games")).alias("win_rate"),
        ratio(F.sum("wins").over(per_player), F.sum("games").over(per_player))
        .alias("global_win_rate"))
    return rated.filter(F.col("win_rate") > F.col("global_win_rate"))


def player_top_openings(player_games: DataFrame, n: int = 5) -> DataFrame:
    """Each player's ``n`` most played openings per game type and over ALL."""
    scoped = player_games.withColumn("scope", F.explode(F.array(F.col("game_type"), F.lit("ALL"))))
    agg = scoped.groupBy("player", "scope", "opening").agg(*outcome_counts(F.col("outcome")))
    rank_w = Window.partitionBy("player", "scope").orderBy(
        F.col("games").desc(), F.col("opening").asc_nulls_first())
    ranked = agg.withColumn("rank", F.row_number().over(rank_w)).filter(F.col("rank") <= n)
    return ranked.select(
        "player", "scope", "rank", "opening", "games", "wins", "losses", "draws",
        ratio(F.col("wins"), F.col("games")).alias("win_pct"),
        ratio(F.col("losses"), F.col("games")).alias("loss_pct"),
        ratio(F.col("draws"), F.col("games")).alias("draw_pct"))


def best_rating_run(player_games: DataFrame, n: int = 10) -> DataFrame:
    """Per player, the largest sum of rating changes over a trailing window
    of ``n`` games (shorter at the start), with the window's first and last
    start time; ties go to the window ending first."""
    lags = {}
    for k in range(1, n):
        lags[f"_rc{k}"] = (F.col("rating_change"), k)
        lags[f"_ts{k}"] = (F.col("start_ts"), k)
    scanned = sequence_scan(player_games.select("player", "game_id", "color", "start_ts",
                                                "rating_change"),
                            ["player"], player_order(), player_chunk(), lags=lags)
    total = F.coalesce(F.col("rating_change"), F.lit(0)).cast("bigint")
    for k in range(1, n):
        total = total + F.coalesce(F.col(f"_rc{k}"), F.lit(0))
    starts = F.array(F.col("start_ts"), *[F.col(f"_ts{k}") for k in range(1, n)])
    window_start = F.element_at(starts, F.least(F.col("seq"), F.lit(n)).cast("int"))
    windows = scanned.select("player", "seq", total.alias("window_sum"),
                             window_start.alias("start_ts"), F.col("start_ts").alias("end_ts"))
    best = windows.groupBy("player").agg(F.min_by(
        F.struct("window_sum", "start_ts", "end_ts"),
        F.struct((-F.col("window_sum")).alias("s"), F.col("seq"))).alias("b"))
    return best.select("player", F.col("b.window_sum").alias("max_diff_in_window"),
                       "b.start_ts", "b.end_ts")


def longest_streaks(player_games: DataFrame) -> DataFrame:
    """Per player, the longest run of wins and of games without a win."""
    games = player_games.select("player", "game_id", "color", "start_ts",
                                (F.col("outcome") == WIN).alias("is_win"))
    labelled = runs(games, ["player"], player_order(), player_chunk(), F.col("is_win"))
    per_run = labelled.groupBy("player", "is_win", "run_start").agg(
        F.count(F.lit(1)).alias("length"),
        F.min_by("start_ts", "seq").alias("first_ts"),
        F.max_by("start_ts", "seq").alias("last_ts"))

    def longest(win: bool) -> Column:
        key = F.struct((-F.col("length")).alias("l"), F.col("run_start"))
        return F.min_by(F.struct("length", "first_ts", "last_ts"),
                        F.when(F.col("is_win") == win, key))

    best = per_run.groupBy("player").agg(longest(True).alias("w"), longest(False).alias("c"))
    return best.select(
        "player",
        F.col("w.length").alias("win_streak_length"), F.col("w.first_ts").alias("win_streak_start"),
        F.col("w.last_ts").alias("win_streak_end"),
        F.col("c.length").alias("cold_streak_length"), F.col("c.first_ts").alias("cold_streak_start"),
        F.col("c.last_ts").alias("cold_streak_end"))


def player_color_stats(player_games: DataFrame) -> DataFrame:
    return player_games.groupBy("player", "color").agg(
        *outcome_counts(F.col("outcome")), F.avg("rating_change").alias("avg_rating_change"))


def player_game_sequence(player_games: DataFrame) -> DataFrame:
    scanned = sequence_scan(player_games, ["player"], player_order(), player_chunk(),
                            lags={"previous_outcome": (F.col("outcome"), 1),
                                  "previous_rating": (F.col("rating"), 1)})
    return scanned.select("game_id", "color", "player", F.col("seq").cast("bigint").alias("game_no"),
                          "previous_outcome", "previous_rating")


def running_rating_total(player_games: DataFrame) -> DataFrame:
    scanned = sequence_scan(player_games, ["player"], player_order(), player_chunk(), seq=None,
                            sums={"running_total": (F.col("rating_change"), True)})
    return scanned.select("game_id", "color", "player", "rating_change",
                          F.col("running_total").cast("bigint"))


def rating_change_pairs(player_games: DataFrame, n: int = 2) -> DataFrame:
    """Rating change summed over consecutive blocks of ``n`` games; an
    incomplete last block is not emitted."""
    scanned = sequence_scan(player_games, ["player"], player_order(), player_chunk())
    block = F.floor((F.col("seq") - 1) / n) + 1
    blocks = scanned.groupBy("player", block.cast("bigint").alias("block_no")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("game_id", "seq").alias("first_game_id"),
        F.max_by("game_id", "seq").alias("last_game_id"),
        F.sum(F.coalesce(F.col("rating_change"), F.lit(0))).cast("bigint").alias("total_change"))
    return blocks.filter(F.col("_n") == n).drop("_n")


def tilt_after_result(player_games: DataFrame) -> DataFrame:
    """Per player and previous outcome: how the next game went, against the
    player's overall win rate."""
    scanned = sequence_scan(player_games, ["player"], player_order(), player_chunk(),
                            lags={"previous_outcome": (F.col("outcome"), 1)})
    agg = scanned.groupBy("player", "previous_outcome").agg(*outcome_counts(F.col("outcome")))
    per_player = Window.partitionBy("player")
    rated = agg.select(
        "player", "previous_outcome", "games", "wins", "losses", "draws",
        ratio(F.col("wins"), F.col("games")).alias("win_rate"),
        ratio(F.sum("wins").over(per_player), F.sum("games").over(per_player))
        .alias("overall_win_rate"))
    return (rated.filter(F.col("previous_outcome").isNotNull())
            .withColumn("gap", F.col("win_rate") - F.col("overall_win_rate")))


# --- reports over piece scores --------------------------------------------------

def best_worst_piece(piece_scores: DataFrame) -> DataFrame:
    counters = ["moves", "best", "great", "good", "inaccuracy", "mistake", "blunder",
                "captures", "checks"]
    totals = piece_scores.groupBy("player", "piece").agg(
        F.sum("score").alias("score"), *[F.sum(c).cast("bigint").alias(c) for c in counters])
    row = F.struct("piece", "score", *counters)
    picked = totals.groupBy("player").agg(
        F.min_by(row, F.struct((-F.col("score")).alias("s"), F.col("piece"))).alias("best"),
        F.min_by(row, F.struct(F.col("score"), F.col("piece"))).alias("worst"))
    both = picked.select("player", F.inline(F.array(
        F.struct(F.lit("best").alias("which"), F.col("best").alias("p")),
        F.struct(F.lit("worst").alias("which"), F.col("worst").alias("p")))))
    return both.select("player", "which", "p.*")


def piece_slumps(piece_scores: DataFrame) -> DataFrame:
    """Per player and piece, the longest run of consecutive games (among those
    where the piece moved) in which it scored zero or less."""
    labelled = runs(piece_scores.select("player", "piece", "game_id", "color", "start_ts",
                                        "score", "outcome"),
                    ["player", "piece"], player_order(), player_chunk(), F.col("score") <= 0)
    slumps = labelled.filter(F.col("score") <= 0).groupBy("player", "piece", "run_start").agg(
        F.count(F.lit(1)).alias("streak_length"),
        count_if(F.col("outcome") == WIN).alias("wins_in_streak"))
    best = slumps.groupBy("player", "piece").agg(F.min_by(
        F.struct("streak_length", "wins_in_streak"),
        F.struct((-F.col("streak_length")).alias("l"), F.col("run_start"))).alias("b"))
    return best.select("player", "piece", "b.streak_length", "b.wins_in_streak",
                       (F.col("b.wins_in_streak") * 100.0 / F.col("b.streak_length"))
                       .alias("win_percentage"))


# --- reports over games with styles and results --------------------------------

def pct2(count: Column, total: Column) -> Column:
    """100 * count / total rounded half up to two decimals."""
    exact = count.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.round(exact, 2).cast("decimal(5,2)")


def player_style_trend(styled_players: DataFrame) -> DataFrame:
    """Per player, style and UTC day: outcome counts and percentages."""
    agg = styled_players.groupBy("player", "style", utc_date(F.col("start_ts")).alias("game_date")) \
        .agg(*outcome_counts(F.col("outcome")))
    return agg.select("player", "style", "game_date", "games", "wins", "losses", "draws",
                      pct2(F.col("wins"), F.col("games")).alias("win_pct"),
                      pct2(F.col("losses"), F.col("games")).alias("loss_pct"),
                      pct2(F.col("draws"), F.col("games")).alias("draw_pct"))


def style_outcomes(styled_games: DataFrame) -> DataFrame:
    agg = styled_games.groupBy("style").agg(
        F.count(F.lit(1)).alias("games"),
        count_if(F.col("result") == WHITE_WON).alias("white_wins"),
        count_if(F.col("result") == BLACK_WON).alias("black_wins"),
        count_if(F.col("result") == DRAWN_RESULT).alias("draws"))
    return agg.select("style", "games", "white_wins", "black_wins", "draws",
                      ratio(F.col("white_wins"), F.col("games")).alias("white_win_share"),
                      ratio(F.col("black_wins"), F.col("games")).alias("black_win_share"),
                      ratio(F.col("draws"), F.col("games")).alias("draw_share"))


def termination_shares(player_reasons: DataFrame) -> DataFrame:
    agg = player_reasons.groupBy("player", "outcome", "reason").agg(
        F.count(F.lit(1)).alias("games"))
    per_outcome = Window.partitionBy("player", "outcome")
    return agg.withColumn("share", ratio(F.col("games"), F.sum("games").over(per_outcome)))


def time_played_summary(timed_games: DataFrame) -> DataFrame:
    t = F.col("total_time_played")
    return timed_games.groupBy("game_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(t).alias("timed_games"),
        F.sum(t).cast("bigint").alias("total_seconds"),
        F.avg(t).alias("mean_seconds"),
        F.min(t).cast("bigint").alias("min_seconds"),
        F.max(t).cast("bigint").alias("max_seconds"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"))


def comeback_wins(player_sides: DataFrame) -> DataFrame:
    """Per player, games flagged ``behind`` and how many of them were won."""
    behind = player_sides.filter(F.col("behind"))
    agg = behind.groupBy("player").agg(F.count(F.lit(1)).alias("behind_games"),
                                        count_if(F.col("outcome") == WIN).alias("wins"))
    return agg.withColumn("win_share", ratio(F.col("wins"), F.col("behind_games")))


def behind_in_middle(plies: Column, color: str, threshold: float) -> Column:
    """True when one of ``color``'s MIDDLE-phase plies has an own-side eval
    strictly below ``threshold``."""
    n = F.size(plies)
    last = F.ceil(n / 2) if color == "White" else F.floor(n / 2)
    sign = 1 if color == "White" else -1

    def check(p):
        move_number = F.floor(p["ply"] / 2) + 1
        own_eval = p["eval"] * sign
        return ((p["color"] == color) & (game_phase(move_number, last) == "MIDDLE")
                & (own_eval < F.lit(threshold)))
    return F.coalesce(F.exists(plies, check), F.lit(False))


def most_active_players(initial: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` names by games as White and by games as Black (ties by
    name), each list cut separately, then summed per name."""
    def top(col: str) -> DataFrame:
        counts = initial.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("player")) \
            .agg(F.count(F.lit(1)).alias("n"))
        return counts.orderBy(F.col("n").desc(), F.col("player").asc()).limit(k)
    both = top("white").unionByName(top("black"))
    return both.groupBy("player").agg(F.sum("n").cast("bigint").alias("total_games_played"))


def opening_shift(games: DataFrame) -> DataFrame:
    """Per opening, how often it was played and how those games ended, in games
    whose ``source`` is api (new) and archive (past)."""
    new, past = F.col("source") == "api", F.col("source") == "archive"
    totals = games.agg(count_if(new).alias("new"), count_if(past).alias("past")).first()
    per = games.groupBy("opening").agg(*[
        count_if(cond & outcome).alias(f"{name}{tag}")
        for name, cond in (("new", new), ("past", past))
        for tag, outcome in (("_games", F.lit(True)), ("_white", F.col("result") == WHITE_WON),
                             ("_draw", F.col("result") == DRAWN_RESULT))])

    def share(part: str | Column, whole: Column) -> Column:
        return F.try_divide(F.col(part).cast("double"), whole.cast("double"))

    per = per.withColumns({f"{name}_share": share(f"{name}_games", F.lit(totals[name])) for name in ("new", "past")})
    return per.select(
        "opening", "new_games", "past_games", "new_share", "past_share",
        (F.col("new_share") - F.col("past_share")).alias("share_change"),
        *[share(f"{name}_{tag}", F.col(f"{name}_games")).alias(f"{name}_{tag}{word}_share")
          for tag, word in (("white", "_win"), ("draw", "")) for name in ("new", "past")])


def player_quality_shift(games: DataFrame) -> DataFrame:
    """Per player and move quality, the number and share of the player's moves in
    new and in past games, among games that have evaluations.

    Players without moves in new games are left out."""
    rated = games.where(F.exists("plies", lambda p: p["eval"].isNotNull()))
    moves = ply_rows(rated, "source", "white", "black").select(
        (F.col("source") == "api").alias("new"), "quality",
        F.when(F.col("color") == "White", F.col("white")).otherwise(F.col("black")).alias("player"))
    counts = moves.groupBy("player").agg(
        count_if(F.col("new")).alias("all_new"), count_if(~F.col("new")).alias("all_past"),
        *[count_if((F.col("quality") == q) & cond).alias(f"{q}_{name}")
          for q in QUALITIES for name, cond in (("new", F.col("new")), ("past", ~F.col("new")))])
    rows = counts.where("all_new > 0").select("player", "all_new", "all_past", F.inline(F.array(*[
        F.struct(F.lit(q).alias("quality"), F.col(f"{q}_new").alias("new_moves"), F.col(f"{q}_past").alias("past_moves"))
        for q in QUALITIES])))
    shares = rows.withColumn("new_share", F.col("new_moves") / F.col("all_new")).withColumn(
        "past_share", F.try_divide(F.col("past_moves").cast("double"), F.col("all_past").cast("double")))
    return shares.select("player", "quality", "new_moves", "past_moves", "new_share", "past_share",
                         (F.col("new_share") - F.col("past_share")).alias("share_change"))


def opening_tree(games: DataFrame, min_games: int = 2) -> DataFrame:
    """Every sequence of first moves that at least ``min_games`` games begin
    with: ``moves, plies, games`` and the shares of results.

    Only a hash of each beginning is counted at first.  Texts are written out for
    the beginnings that are shared, and counted exactly; a clash of hashes costs
    no more than a text in vain.
    """
    lines = games.where(F.size("plies") > 0).select("result", F.transform("plies", lambda p: p["san"]).alias("sans"))
    begun = lines.select("*", F.explode(F.sequence(F.lit(1), F.size("sans"))).alias("plies")).withColumn(
        "line", F.xxhash64(F.expr("slice(sans, 1, plies)")))
    shared = begun.groupBy("line").count().where(F.col("count") >= min_games).select("line")
    counts = begun.join(shared, "line", "left_semi").groupBy(
        F.expr("array_join(slice(sans, 1, plies), ' ')").alias("moves"), "plies").agg(
        F.count(F.lit(1)).alias("games"),
        *[count_if(F.col("result") == label).alias(name) for name, label in (
            ("white", WHITE_WON), ("draw", DRAWN_RESULT), ("black", BLACK_WON))])
    return counts.where(F.col("games") >= min_games).select(
        "moves", "plies", "games", ratio(F.col("white"), F.col("games")).alias("white_win_share"),
        ratio(F.col("draw"), F.col("games")).alias("draw_share"),
        ratio(F.col("black"), F.col("games")).alias("black_win_share"))
