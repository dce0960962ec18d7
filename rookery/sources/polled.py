"""Finished games polled from the web API, one JSON line per game and poll.

The lines come in another shape than the finished-game feed.  They are turned
into the feed's decoded games, so that everything built on the feed can use
them too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions import pgn
from rookery.functions.chess import FEED_SCOPES, OTHERS_SCOPE

SIDE = "struct<user:struct<name:string>,rating:int,aiLevel:string>"
GAME = (f"id string, rated boolean, speed string, createdAt long, lastMoveAt long, status string, winner string, "
        f"players struct<white:{SIDE},black:{SIDE}>, clock struct<initial:int,increment:int>, pgn string")
TOPIC_PREFIX = "chess_finished_games_transformed_"


def parse_polled(raw: DataFrame) -> DataFrame:
    """Add ``game`` (the decoded line) and ``set_aside``: why the line holds no
    game between two people, else NULL."""
    keys = F.json_object_keys("body")
    players = F.col("game.players")
    return raw.withColumn("game", F.from_json("body", GAME)).withColumn(
        "set_aside",
        F.when(keys.isNull(), F.lit("malformed_json"))
        .when(F.array_contains(keys, "error"), F.lit("error"))
        .when(F.coalesce(F.col("game.id"), F.lit("")) == "", F.lit("missing_id"))
        .when(players["white"]["aiLevel"].isNotNull() | players["black"]["aiLevel"].isNotNull(),
              F.lit("computer_opponent")))


def latest_polls(parsed: DataFrame) -> DataFrame:
    """``game`` of each id as last polled."""
    return (parsed.filter(F.col("set_aside").isNull()).groupBy(F.col("game.id").alias("game_id"))
            .agg(F.max_by("game", F.struct("fetched_at", "msg_id")).alias("game")))


def _move_type(san: Column) -> Column:
    """The feed's move type of a SAN move; the first that fits."""
    return (F.when(san.contains("#"), F.lit("CHECKMATE"))
            .when(san.startswith("O-O-O"), F.lit("CASTLING_LONG"))
            .when(san.startswith("O-O"), F.lit("CASTLING_SHORT"))
            .when(san.contains("="), F.lit("PROMOTION"))
            .when(san.contains("x"), F.lit("CAPTURE"))
            .when(san.contains("+"), F.lit("CHECK"))
            .otherwise(F.lit("NORMAL")))


def _moves(text: Column) -> Column:
    """All moves of a game's PGN text in order, in the feed's terms."""
    tokens = pgn.move_tokens(pgn.movetext(text, pgn.header_text(text)))
    return F.transform(F.coalesce(tokens, F.array()), lambda t, i: F.struct(
        (F.floor(i / 2) + 1).cast("int").alias("move_number"),
        F.upper(pgn.san_piece(t["san"])).alias("figure"),
        _move_type(t["san"]).alias("move_type"),
        pgn.san_destination(t["san"]).alias("field"),
        t["san"].alias("pgn_notation"),
        pgn.clock_seconds(t["token"]).alias("seconds_left"),
        t["san"].contains("+").alias("is_check")))


def normalize_polled(parsed: DataFrame) -> DataFrame:
    """One decoded game per polled id, with the feed topic of its speed.

    Both sides' moves have one element per move pair; where White moved last,
    Black's last element is NULL, as in the feed.
    """
    g = F.col("game")
    white, black = g["players"]["white"], g["players"]["black"]
    speed = F.when(g["speed"].isin(*FEED_SCOPES), g["speed"]).otherwise(F.lit(OTHERS_SCOPE))
    games = latest_polls(parsed).select(
        F.concat(F.lit(TOPIC_PREFIX), speed).alias("topic"),
        "game_id",
        g["speed"].alias("game_type"),
        g["rated"].alias("rated"),
        white["user"]["name"].alias("white"),
        white["rating"].alias("white_rating"),
        black["user"]["name"].alias("black"),
        black["rating"].alias("black_rating"),
        F.when(g["winner"] == "white", white["user"]["name"])
        .when(g["winner"] == "black", black["user"]["name"]).alias("winner_name"),
        g["winner"].alias("winner_color"),
        g["status"].alias("termination_type"),
        F.timestamp_millis(g["createdAt"]).alias("start_ts"),
        F.timestamp_millis(g["lastMoveAt"]).alias("ts"),
        F.coalesce(g["clock"]["initial"], F.lit(0)).alias("tc_initial"),
        F.coalesce(g["clock"]["increment"], F.lit(0)).alias("tc_increment"),
        _moves(g["pgn"]).alias("_moves"))
    whites = F.filter("_moves", lambda m, i: i % 2 == 0)
    blacks = F.filter("_moves", lambda m, i: i % 2 == 1)
    return games.select(
        *[c for c in games.columns if c != "_moves"],
        whites.alias("white_moves"),
        F.zip_with(whites, blacks, lambda w, b: b).alias("black_moves"))
