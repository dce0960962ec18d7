"""Finished-game feed: JSON messages from the per-type topics.

Messages are decoded with ``from_json`` against a declared schema.  A
message whose payload is not a JSON object, has no game id, or uses a piece or
move type outside the vocabulary is rejected (kept aside with a reason)
instead of failing the job.  The same game can be delivered more than once;
:func:`decode_game_feed` keeps the last accepted delivery of each game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.functions.chess import FEED_FIGURES, FEED_MOVE_TYPES

MOVE = T.StructType([
    T.StructField("figure", T.StringType()),
    T.StructField("moveType", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("pgnNotation", T.StringType()),
    T.StructField("secondsLeft", T.IntegerType()),
    T.StructField("check", T.BooleanType()),
])
PLAYER = T.StructType([T.StructField("name", T.StringType()), T.StructField("rating", T.IntegerType())])
GAME = T.StructType([
    T.StructField("gameId", T.StringType()),
    T.StructField("gameType", T.StringType()),
    T.StructField("rated", T.BooleanType()),
    T.StructField("startDate", T.StructType([T.StructField("date", T.StringType()),
                                             T.StructField("time", T.StringType())])),
    T.StructField("whitePlayer", PLAYER),
    T.StructField("blackPlayer", PLAYER),
    T.StructField("winner", T.StructType([T.StructField("name", T.StringType()),
                                          T.StructField("color", T.StringType())])),
    T.StructField("terminationType", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("timeControl", T.StructType([T.StructField("initial", T.IntegerType()),
                                               T.StructField("increment", T.IntegerType())])),
    T.StructField("moves", T.ArrayType(T.StructType([
        T.StructField("moveNumber", T.IntegerType()),
        T.StructField("white", MOVE),
        T.StructField("black", MOVE),
    ]))),
])

START_FORMAT = "yyyy-MM-dd HH:mm:ss Z"

FLAT_COLUMNS = ["game_id", "game_type", "rated", "white", "white_rating", "black", "black_rating",
                "winner_name", "termination_type", "ts"]


def _any_unknown(field: str, known: list[str]) -> Column:
    """Whether a move's ``field`` is absent or not a ``known`` value in any
    letter case.  A null side of a pair is no move."""
    def unknown(move: Column) -> Column:
        return move.isNotNull() & ~F.coalesce(F.upper(move[field]).isin(*known), F.lit(False))
    return F.coalesce(F.exists(F.col("game.moves"), lambda m: unknown(m["white"]) | unknown(m["black"])),
                      F.lit(False))


def side_move(pair: Column, side: str) -> Column:
    """The ``white`` or ``black`` move of a move pair; NULL if it has none."""
    return F.when(pair[side].isNotNull(), F.struct(
        pair["moveNumber"].alias("move_number"),
        F.upper(pair[side]["figure"]).alias("figure"),
        F.upper(pair[side]["moveType"]).alias("move_type"),
        pair[side]["field"].alias("field"),
        pair[side]["pgnNotation"].alias("pgn_notation"),
        pair[side]["secondsLeft"].alias("seconds_left"),
        pair[side]["check"].alias("is_check"),
    ))


def parse_game_feed(raw: DataFrame) -> DataFrame:
    """Add ``game`` (the decoded payload) and ``reject_reason`` (NULL when
    the message is accepted)."""
    game = F.from_json(F.col("payload"), GAME, {"mode": "PERMISSIVE"})
    parsed = raw.withColumn("game", game)
    reason = (F.when(~F.coalesce(F.expr("json_object_keys(payload)").isNotNull(), F.lit(False)),
                     F.lit("malformed_json"))
              .when(F.coalesce(F.col("game.gameId"), F.lit("")) == "", F.lit("missing_id"))
              .when(_any_unknown("figure", FEED_FIGURES), F.lit("unknown_piece"))
              .when(_any_unknown("moveType", FEED_MOVE_TYPES), F.lit("unknown_move_type")))
    return parsed.withColumn("reject_reason", reason)


def flatten(parsed: DataFrame) -> DataFrame:
    g = F.col("game")
    return parsed.select(
        *[c for c in ("source", "msg_id", "topic", "publish_ts") if c in parsed.columns],
        g["gameId"].alias("game_id"),
        g["gameType"].alias("game_type"),
        g["rated"].alias("rated"),
        g["whitePlayer"]["name"].alias("white"),
        g["whitePlayer"]["rating"].alias("white_rating"),
        g["blackPlayer"]["name"].alias("black"),
        g["blackPlayer"]["rating"].alias("black_rating"),
        g["winner"]["name"].alias("winner_name"),
        g["winner"]["color"].alias("winner_color"),
        g["terminationType"].alias("termination_type"),
        F.timestamp_millis(g["timestamp"]).alias("ts"),
        g["startDate"]["date"].alias("start_date"),
        g["startDate"]["time"].alias("start_time"),
        g["timeControl"]["initial"].alias("tc_initial"),
        g["timeControl"]["increment"].alias("tc_increment"),
        F.coalesce(g["moves"], F.array().cast(GAME["moves"].dataType)).alias("moves"),
    )


def accepted_messages(raw: DataFrame) -> DataFrame:
    """Every accepted delivery, flattened; repeats of a game included."""
    return flatten(parse_game_feed(raw).filter(F.col("reject_reason").isNull()))


def rejected_messages(raw: DataFrame) -> DataFrame:
    """Every delivery set aside, unchanged, with the reason."""
    return parse_game_feed(raw).filter(F.col("reject_reason").isNotNull()).select(
        *raw.columns, F.col("reject_reason").alias("reason"))


def latest_deliveries(accepted: DataFrame, *order: Column | str) -> DataFrame:
    """One row per game id, its last in the order of ``order``.

    ``max_by`` is a partial aggregate, so repeated deliveries are collapsed
    on the map side before the shuffle.
    """
    last = accepted.groupBy("game_id").agg(
        F.max_by(F.struct(*[c for c in accepted.columns if c != "game_id"]), F.struct(*order)).alias("m"))
    return last.select("game_id", "m.*").select(*accepted.columns)


def decode_game_feed(raw: DataFrame) -> DataFrame:
    """Accepted games, one row per game id (its last delivery)."""
    return latest_deliveries(accepted_messages(raw), "msg_id")


def typed_games(games: DataFrame) -> DataFrame:
    """Decoded games with a start time and one array of moves per side, as
    long as the game has move pairs; a side that made no move is NULL there."""
    start = F.concat_ws(" ", "start_date", "start_time", F.lit("+0000"))
    return games.select(
        "game_id", "game_type", "rated", "white", "white_rating", "black", "black_rating",
        "winner_name", "winner_color", "termination_type",
        F.when(F.col("start_date").isNotNull() & F.col("start_time").isNotNull(),
               F.try_to_timestamp(start, F.lit(START_FORMAT))).alias("start_ts"),
        "ts", "tc_initial", "tc_increment",
        F.transform("moves", lambda m: side_move(m, "white")).alias("white_moves"),
        F.transform("moves", lambda m: side_move(m, "black")).alias("black_moves"))
