"""Streams that remember something for each game or player and act on timers.

The state lives in Spark's state store under the query's checkpoint, so a query
that is stopped and started again goes on where it was.  Timers follow the
stream's watermark instead of the wall clock: a replay gives the same rows as
the first run.

* Live moves are split into those in time and those too late.  A game's state is
  the newest time seen and the moves within the allowed delay.
* Rating totals come out once the watermark passes a game's time and a pause.
* Window snapshots come out a minute after a player's first game and every
  minute from then on, until the window is empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rookery.functions.chess import feed_scope
from rookery.operators.profiles import player_events

DAY_MS = 86_400_000


def _split_by_lateness(delay_us: int):
    def split(key, frames, state):
        newest, seen = state.get if state.exists else (None, [])
        rows = pd.concat(list(frames)).sort_values("msg_id")
        times = rows["event_us"].astype(float)
        before = np.fmax(times.cummax().ffill().shift(), np.nan if newest is None else newest)
        late = times < before - delay_us
        marks = times.map("{:.0f}".format) + " " + rows["fen"].fillna("")
        repeat = ~late & (marks.isin(seen) | marks.where(~late, rows["msg_id"]).duplicated())
        high = np.fmax(times.max(), np.nan if newest is None else newest)
        keep = {m: float(m.split(" ")[0]) for m in [*seen, *marks[~late]]}
        state.update((None if np.isnan(high) else int(high),
                      [m for m, t in keep.items() if not t < high - delay_us]))
        yield rows.assign(game_id=key[0], is_late=late)[~repeat]
    return split


def split_late_moves(moves: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """A stream of moves with ``is_late``: older than the newest earlier arrival
    of the game by more than the delay.  Repeats of a move in time are dropped.
    """
    rows = moves.select("msg_id", "game_id", F.unix_micros("event_ts").alias("event_us"), "fen", "lm")
    flagged = rows.groupBy("game_id").applyInPandasWithState(
        _split_by_lateness(delay_seconds * 1_000_000),
        "msg_id long, game_id string, event_us long, fen string, lm string, is_late boolean",
        "newest long, seen array<string>", "append", GroupStateTimeout.NoTimeout)
    return flagged.select("msg_id", "game_id", F.timestamp_micros("event_us").alias("event_ts"), "fen", "lm", "is_late")


def _totals_when_due(wait_ms: int):
    def add(key, frames, state):
        total, due = state.get if state.exists else (0, [])
        due = list(due)
        for rows in frames:
            total += int(rows["rating"].fillna(0).sum())
            due += (rows["game_ms"].dropna().astype(int) + wait_ms).tolist()
        now = state.getCurrentWatermarkMs()
        later = [d for d in due if d > now]
        state.update((total, later))
        if later:
            state.setTimeoutTimestamp(min(later))
        fired = sorted(d for d in due if d <= now)
        yield pd.DataFrame({"player": key[0], "due_ms": fired, "rating_total": total})
    return add


def delayed_rating_totals(games: DataFrame, wait_seconds: int = 2) -> DataFrame:
    """Per player and game, the sum of the player's ratings over all games that
    have arrived, once the watermark of ``publish_ts`` passes the game's time by
    ``wait_seconds``.  Games without a time count in the sums only.
    """
    events = games.withWatermark("publish_ts", "0 seconds").select("publish_ts", "ts", F.inline(F.array(
        F.struct(F.col("white").alias("player"), F.col("white_rating").alias("rating")),
        F.struct(F.col("black").alias("player"), F.col("black_rating").alias("rating")))))
    totals = events.select("player", "rating", "publish_ts", F.unix_millis("ts").alias("game_ms")).groupBy(
        "player").applyInPandasWithState(
        _totals_when_due(wait_seconds * 1000), "player string, due_ms long, rating_total long",
        "total long, due array<long>", "append", GroupStateTimeout.EventTimeTimeout)
    return totals.select("player", F.timestamp_millis("due_ms").alias("due_ts"), "rating_total")


def _window_snapshots(window_ms: int, every_ms: int):
    def snapshot(key, frames, state):
        times, ids, results, following = state.get if state.exists else ([], [], [], None)
        games = {i: (t, r) for t, i, r in zip(times, ids, results, strict=True)}
        now = state.getCurrentWatermarkMs()
        for rows in frames:
            games |= {i: (t, r) for i, t, r in zip(rows["game_id"], rows["game_ms"].tolist(), rows["result"], strict=True)}
            following = following or int(rows["published_ms"].min()) + every_ms
        held = sorted((t, i, r) for i, (t, r) in games.items() if t >= now - window_ms)
        columns = [list(c) for c in zip(*held, strict=True)] or [[], [], []]
        if state.hasTimedOut:
            yield pd.DataFrame({"player": [key[0]], "scope": [key[1]], "snapshot_ms": [now], "is_empty": [not held],
                                "times": [columns[0]], "game_ids": [columns[1]], "results": [columns[2]]})
            following = now + every_ms
        if held or not state.hasTimedOut:
            state.update((*columns, following))
            state.setTimeoutTimestamp(max(following, now + 1))
        else:
            state.remove()
    return snapshot


def profile_snapshots(games: DataFrame, days: int = 7, every_seconds: int = 60) -> DataFrame:
    """Per player and scope, the finished games of the last ``days`` in order of
    time, every ``every_seconds`` by the clock of ``publish_ts``; at last one row
    with ``is_empty`` when the window has run out.

    A snapshot comes out when a micro-batch has moved the clock on, so there is
    at most one for each batch.  Games without a time or an id are left out.
    """
    events = player_events(games.where("ts is not null and game_id is not null").drop("moves").withColumn(
        "moves", F.expr("array()").cast(games.schema["moves"].dataType)).withWatermark("publish_ts", "0 seconds"),
        "publish_ts")
    rows = events.select("player", "scope", "game_id", "result", "publish_ts", F.unix_millis("ts").alias("game_ms"),
                         F.unix_millis("publish_ts").alias("published_ms"))
    found = rows.groupBy("player", "scope").applyInPandasWithState(
        _window_snapshots(days * DAY_MS, every_seconds * 1000),
        "player string, scope string, snapshot_ms long, is_empty boolean, times array<long>, game_ids array<string>, "
        "results array<string>", "times array<long>, ids array<string>, results array<string>, following long",
        "append", GroupStateTimeout.EventTimeTimeout)
    return found.select(
        "player", "scope", F.timestamp_millis("snapshot_ms").alias("snapshot_ts"), "is_empty",
        F.transform(F.arrays_zip("times", "game_ids", "results"), lambda g: F.struct(
            F.timestamp_millis(g["times"]).alias("ts"), g["game_ids"].alias("game_id"),
            g["results"].alias("result"))).alias("games"))
