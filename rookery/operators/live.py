"""Live games: move ordering, latest state and per-move analysis.

Moves of a game arrive out of order and repeated.  Lateness is judged
against the newest event time among the game's earlier arrivals (an
exclusive running maximum in arrival order), on-time repeats are dropped,
and on-time moves are numbered by event time.  Both scans use the chunked
ordered scan, so a single long game never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.chess import move_quality, QUALITIES
from rookery.operators.sequence import sequence_scan
from rookery.operators.silver import eval_swing

ARRIVAL_CHUNK = 1_000_000
FEN_PIECES = {"K": "King", "Q": "Queen", "R": "Rook", "B": "Bishop", "N": "Knight", "P": "Pawn"}


def order_live_moves(moves: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Split moves into on-time and late, drop on-time repeats, and number
    on-time moves per game by event time with the previous position."""
    arrival = [F.col("msg_id").asc()]
    scanned = sequence_scan(moves, ["game_id"], arrival,
                            F.floor(F.col("msg_id") / ARRIVAL_CHUNK), seq=None,
                            maxes={"_high": (F.col("event_ts"), False)})
    late = F.coalesce(F.col("event_ts") < F.col("_high") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"),
                      F.lit(False))
    return number_moves(scanned.withColumn("is_late", late))


def number_moves(flagged: DataFrame) -> DataFrame:
    """Moves split by ``is_late``, each once; those in time numbered per game by
    event time, with the position before them."""
    distinct = flagged.groupBy("game_id", "event_ts", "fen", "is_late").agg(
        F.min_by("lm", "msg_id").alias("lm"), F.min("msg_id").alias("msg_id"))
    on_time = distinct.filter(~F.col("is_late"))
    numbered = sequence_scan(
        on_time, ["game_id"], [F.col("event_ts").asc_nulls_first(), F.col("msg_id").asc()],
        F.floor(F.unix_seconds(F.col("event_ts")) / 86400),
        lags={"prev_fen": (F.col("fen"), 1)})
    on_time_rows = numbered.select("game_id", "event_ts", "fen", "lm", "prev_fen",
                                   F.col("seq").cast("int").alias("seq"), "is_late")
    late_rows = distinct.filter(F.col("is_late")).select(
        "game_id", "event_ts", "fen", "lm", F.lit(None).cast("string").alias("prev_fen"),
        F.lit(None).cast("int").alias("seq"), "is_late")
    return on_time_rows.unionByName(late_rows)


def live_game_state(events: DataFrame) -> DataFrame:
    """Latest metadata and latest position per game."""
    order = F.struct("event_ts", "msg_id")
    is_meta = F.col("kind") == "metadata"
    is_move = F.col("kind") == "move"
    state = events.groupBy("game_id").agg(
        F.max_by(F.struct("status", "white", "black", "speed"), F.when(is_meta, order)).alias("m"),
        F.max_by(F.struct("fen", "lm", "wc", "bc", "event_ts"), F.when(is_move, order)).alias("p"))
    return state.select("game_id", "m.status", "m.white", "m.black", "m.speed", "p.fen", "p.lm",
                        "p.wc", "p.bc", F.col("p.event_ts").alias("last_move_ts"))


def finished_games(closings: DataFrame, played: DataFrame) -> DataFrame:
    """One record per closed game, from its last closing event: all its moves in
    order of time and how many never arrived.

    ``closings`` holds metadata events that close a game and ``played`` the moves
    of closed games; both may hold repeats.  A move delivered again counts once,
    as first delivered.
    """
    fields = ["white", "black", "speed", "rated", "status", F.col("event_ts").alias("ended_ts"), "turns"]
    last = closings.where("game_id is not null").groupBy("game_id").agg(
        F.max_by(F.struct(*fields), F.struct("event_ts", "msg_id")).alias("end"))
    once = played.groupBy("game_id", "event_ts", "fen").agg(
        F.min("msg_id").alias("msg_id"), F.min_by(F.struct("lm", "wc", "bc"), "msg_id").alias("m"))
    moves = once.groupBy("game_id").agg(F.sort_array(F.collect_list(
        F.struct("event_ts", "msg_id", "m.lm", "fen", "m.wc", "m.bc"))).alias("moves"))
    listed = F.transform("moves", lambda m: m.dropFields("msg_id"))
    games = last.join(moves, "game_id", "left").select("game_id", "end.*", F.coalesce(listed, F.array()).alias("moves"))
    return games.withColumn("missing_moves", F.col("turns") - F.size("moves")).drop("turns")


def mover(fen: Column) -> Column:
    """The side that made the move leading to ``fen``: White when Black is to move."""
    return F.when(F.get(F.split(fen, " "), 1) == "b", F.lit("White")).otherwise(F.lit("Black"))


def piece_on(fen: Column, square: Column) -> Column:
    """Piece name on ``square`` (e.g. ``e4``) of the FEN board, NULL if empty."""
    file_index = F.ascii(F.substring(square, 1, 1)) - F.ascii(F.lit("a")) + 1
    rank = F.substring(square, 2, 1).try_cast("int")
    row = F.get(F.split(F.get(F.split(fen, " "), 0), "/"), F.lit(8) - rank)
    for digit in range(8, 0, -1):
        row = F.regexp_replace(row, str(digit), " " * digit)
    letter = F.upper(F.substring(row, file_index, 1))
    expr = None
    for key, name in FEN_PIECES.items():
        cond = letter == key
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def with_values(on_time: DataFrame, values: DataFrame) -> DataFrame:
    """Attach the value of the position and of the previous position."""
    cur = values.select(F.col("fen").alias("_f"), F.col("value").alias("value"))
    prev = values.select(F.col("fen").alias("_pf"), F.col("value").alias("prev_value"))
    out = on_time.join(cur, on_time["fen"] == cur["_f"], "left") \
        .join(prev, on_time["prev_fen"] == prev["_pf"], "left")
    return out.drop("_f", "_pf").withColumn("color", mover(F.col("fen")))


def live_square_control(on_time: DataFrame) -> DataFrame:
    moves = on_time.select("game_id", mover(F.col("fen")).alias("color"),
                           F.substring(F.col("lm"), 3, 2).alias("square"))
    visits = moves.groupBy("game_id", "color", "square").agg(F.count(F.lit(1)).alias("visits"))
    per_side = Window.partitionBy("game_id", "color")
    return visits.withColumn("share", F.col("visits") * 100.0 / F.sum("visits").over(per_side))


def live_best_sequence(valued: DataFrame, n: int = 3) -> DataFrame:
    """Per game and colour, the ``n`` consecutive own moves with the largest
    total gain; windows with a missing gain do not count."""
    sign = F.when(F.col("color") == "White", 1).otherwise(-1)
    gain = ((F.col("value") - F.col("prev_value")) * sign).cast("decimal(12,2)")
    moves = valued.withColumn("gain", gain)
    lags = {}
    for k in range(1, n):
        lags[f"_g{k}"] = (F.col("gain"), k)
    lags["_first"] = (F.col("seq"), n - 1)
    scanned = sequence_scan(moves, ["game_id", "color"], [F.col("seq").asc()],
                            F.floor(F.col("seq") / 10000), seq="_own", lags=lags)
    parts = [F.col("gain")] + [F.col(f"_g{k}") for k in range(1, n)]
    complete = F.col("_own") >= n
    for p in parts:
        complete = complete & p.isNotNull()
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    windows = scanned.filter(complete).select("game_id", "color",
                                              total.cast("double").alias("total"),
                                              F.col("_first").alias("first_seq"),
                                              F.col("seq").alias("last_seq"))
    best = windows.groupBy("game_id", "color").agg(F.min_by(
        F.struct("total", "first_seq", "last_seq"),
        F.struct((-F.col("total")).alias("t"), F.col("first_seq"))).alias("b"))
    return best.select("game_id", "color", F.col("b.total").alias("best_total"),
                       F.col("b.first_seq").cast("int").alias("first_seq"),
                       F.col("b.last_seq").cast("int").alias("last_seq"))


def live_piece_quality(valued: DataFrame) -> DataFrame:
    swing = eval_swing(F.col("value"), F.col("prev_value"), F.col("color"))
    moves = valued.select(
        "game_id", "color",
        piece_on(F.col("fen"), F.substring(F.col("lm"), 3, 2)).alias("piece"),
        swing.alias("swing"))
    moves = moves.withColumn("quality", move_quality(F.col("swing")))
    agg = moves.groupBy("game_id", "color", "piece").agg(
        F.count(F.lit(1)).alias("moves"),
        *[F.count(F.when(F.col("quality") == q, 1)).alias(q.lower()) for q in QUALITIES],
        F.avg(F.col("swing").cast("double")).alias("avg_swing"),
        F.stddev_pop(F.col("swing").cast("double")).alias("stddev_swing"))
    return agg
