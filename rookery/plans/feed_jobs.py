"""Jobs over the finished-game feed: player events and rolling profiles.

Profiles are computed for a given instant ``as_of`` over the seven days
before it, which makes them reproducible; the streaming form in
:mod:`rookery.streaming.feed_streams` maintains the same statistics as
games arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.chess import SUMMED_SCOPE
from rookery.operators import profiles
from rookery.plans.report_jobs import players as archive_players
from rookery.session import fresh_path
from rookery.sources.feed import decode_game_feed
from rookery.sources.lake import read_table
from rookery.sources.polled import normalize_polled, parse_polled

PROFILE_AS_OF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
PROFILE_DAYS = 7


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return decode_game_feed(read_table(spark, root, "game_feed"))


def events(spark: SparkSession, root: str) -> DataFrame:
    return profiles.player_events(decoded(spark, root))


def recent(spark: SparkSession, root: str, as_of: dt.datetime = PROFILE_AS_OF,
           days: int = PROFILE_DAYS) -> DataFrame:
    return profiles.recent_games(profiles.with_key_moves(events(spark, root)), as_of, days)


def player_events(spark: SparkSession, root: str) -> DataFrame:
    """One event per finished game and side, with that side's moves."""
    return events(spark, root).select("game_id", "color", "player", "scope", "ts", "result", "moves")


def move_phases(spark: SparkSession, root: str) -> DataFrame:
    """Every own move with its EARLY, MIDDLE or LATE phase."""
    return profiles.move_phases(events(spark, root))


def recent_games(spark: SparkSession, root: str) -> DataFrame:
    """The seven days of games before the profile instant, per scope and player."""
    return recent(spark, root).select("scope", "player", "game_id", "ts", "result")


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Games, wins and win percentage per scope and player."""
    return profiles.recent_form(recent(spark, root))


def current_streak(spark: SparkSession, root: str) -> DataFrame:
    """Result and length of the latest run of equal results."""
    return profiles.current_streak(recent(spark, root))


def streak_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How games went after the player's current streak state."""
    return profiles.streak_transitions(recent(spark, root))


def predictive_streaks(spark: SparkSession, root: str) -> DataFrame:
    """The streak states most often followed by a win, a loss and a draw."""
    return profiles.predictive_streaks(recent(spark, root))


def castling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Castling counts and outcome percentages by side and phase."""
    return profiles.castling_stats(recent(spark, root))


def check_stats(spark: SparkSession, root: str) -> DataFrame:
    """Checks given and the check counts with the best win and loss rates."""
    return profiles.check_stats(recent(spark, root))


def best_checking_piece(spark: SparkSession, root: str) -> DataFrame:
    """The piece whose checks best combine volume and wins."""
    return profiles.best_checking_piece(recent(spark, root))


def best_checking_phase(spark: SparkSession, root: str) -> DataFrame:
    """The game phase whose checks best combine wins and volume."""
    return profiles.best_checking_phase(recent(spark, root))


def combined_profile(spark: SparkSession, root: str) -> DataFrame:
    """Form, streak and checks over all of a player's recent games."""
    return profiles.combined_profile(recent(spark, root))


def form_vs_history(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day win rate from the feed against the archive win rate."""
    form = profiles.recent_form(recent(spark, root).filter(F.col("scope") == SUMMED_SCOPE))
    return profiles.form_vs_history(form, archive_players(spark, root))


def top_two_ratings_per_type(spark: SparkSession, root: str) -> DataFrame:
    """The two highest-rated players per game type."""
    return profiles.top_two_ratings(events(spark, root))


def trailing_max_rating(spark: SparkSession, root: str) -> DataFrame:
    """Highest rating over each game and the player's two previous games."""
    return profiles.trailing_max_rating(events(spark, root))


def player_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Playing sessions separated by more than ``gap_minutes``."""
    return profiles.fixed_gap_sessions(events(spark, root), gap_minutes)


def player_sessions_by_speed(spark: SparkSession, root: str) -> DataFrame:
    """Playing sessions where the allowed pause depends on the game's speed."""
    return profiles.speed_gap_sessions(events(spark, root))


def normalize_api_exports(spark: SparkSession, root: str) -> DataFrame:
    """Polled web-API games as decoded feed games, one output folder per topic;
    errors, broken lines and games against computers go to their own output."""
    parsed = parse_polled(read_table(spark, root, "api_exports"))
    out = fresh_path(spark, "polled_games")
    parsed.filter(F.col("set_aside").isNotNull()).drop("game").write.parquet(f"{out}/set_aside")
    games = normalize_polled(parsed)
    games.write.partitionBy("topic").parquet(f"{out}/topics")
    return spark.read.schema(games.schema).parquet(f"{out}/topics").select(*games.columns)
