"""The live-game topic: move events and game-metadata events on one feed.

A payload that is not a JSON object is rejected.  An object with a ``fen``
key and no ``id`` key is a move; every other object is game metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.functions.time import parse_iso_instant

_USER = T.StructType([T.StructField("user", T.StructType([
    T.StructField("name", T.StringType()), T.StructField("id", T.StringType())])),
    T.StructField("rating", T.IntegerType())])
LIVE_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("fen", T.StringType()),
    T.StructField("lm", T.StringType()),
    T.StructField("wc", T.IntegerType()),
    T.StructField("bc", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("speed", T.StringType()),
    T.StructField("rated", T.BooleanType()),
    T.StructField("turns", T.IntegerType()),
    T.StructField("status", T.StructType([T.StructField("id", T.IntegerType()),
                                          T.StructField("name", T.StringType())])),
    T.StructField("players", T.StructType([T.StructField("white", _USER),
                                           T.StructField("black", _USER)])),
])


def parse_live_feed(raw: DataFrame) -> DataFrame:
    """Every message with ``kind`` (move, metadata, or NULL when rejected)
    and its decoded fields."""
    keys = F.json_object_keys(F.col("payload"))
    is_move = F.array_contains(keys, "fen") & ~F.array_contains(keys, "id")
    kind = F.when(keys.isNull(), F.lit(None)).when(is_move, F.lit("move")) \
        .otherwise(F.lit("metadata"))
    e = F.from_json(F.col("payload"), LIVE_EVENT)
    move = F.col("kind") == "move"

    def move_only(c: Column) -> Column:
        return F.when(move, c)

    staged = raw.withColumn("kind", kind).withColumn("e", e)
    return staged.select(
        "msg_id", "received_ts", "payload", "kind",
        F.when(move, F.col("e.game_id")).otherwise(F.col("e.id")).alias("game_id"),
        parse_iso_instant(F.col("e.timestamp")).alias("event_ts"),
        move_only(F.col("e.fen")).alias("fen"),
        move_only(F.col("e.lm")).alias("lm"),
        move_only(F.col("e.wc")).alias("wc"),
        move_only(F.col("e.bc")).alias("bc"),
        F.when(~move, F.col("e.status.name")).alias("status"),
        F.col("e.speed").alias("speed"),
        F.col("e.rated").alias("rated"),
        F.col("e.turns").alias("turns"),
        F.col("e.players.white.user.name").alias("white"),
        F.col("e.players.black.user.name").alias("black"),
        F.col("e.players.white.rating").alias("white_rating"),
        F.col("e.players.black.rating").alias("black_rating"),
    )


SPLIT_COLUMNS = ["msg_id", "kind", "game_id", "event_ts", "fen", "lm", "wc", "bc", "status"]


def accepted_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind").isNotNull())


def rejected_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind").isNull()).select("msg_id", "received_ts", "payload")


def best_position_evals(evals: DataFrame) -> DataFrame:
    """One value per position, in pawns for White: the deepest evaluation
    (ties: more nodes, then smaller centipawns); a mate counts as +/-100."""
    best = evals.groupBy("fen").agg(F.max_by(
        F.struct("cp", "mate"),
        F.struct("depth", "knodes", (-F.col("cp")).alias("neg_cp"))).alias("b"))
    value = (F.when(F.col("b.cp").isNotNull(), F.col("b.cp") / F.lit(100))
             .when(F.col("b.mate") > 0, F.lit(100))
             .when(F.col("b.mate").isNotNull(), F.lit(-100)))
    return best.select("fen", value.cast("decimal(9,2)").alias("value"))
