"""Rolling player profiles maintained from the finished-game stream.

Every micro-batch appends its player events, cut down to the moves that profiles
count, to a table of events.  It then finds the profiles that the batch can have
changed, computes only those anew and stores them as a change set under the
batch id, so that a replayed batch replaces itself.  The stored profile is the
latest change of each player and scope: the player's other scopes stay as they
were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.chess import FEED_SCOPES, OTHERS_SCOPE, SUMMED_SCOPE
from rookery.operators import profiles
from rookery.session import checkpoint_dir, fresh_path
from rookery.sources.feed import accepted_messages
from rookery.streaming.feed_streams import feed_pattern
from rookery.streaming.runner import read_table_stream, run_batches

SCOPES = [*FEED_SCOPES, OTHERS_SCOPE, SUMMED_SCOPE]
AS_OF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def maintain_profiles(deliveries: DataFrame, folder: str, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """Bring the profiles under ``folder`` up to date with a stream of accepted
    deliveries and return them, one row per player and scope.

    Only a game's last delivery counts.  When it names other players or another
    time than an earlier one, the profiles of that one are computed anew too.
    """
    spark = deliveries.sparkSession
    checkpoint_dir(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        arrived = f"{folder}/events/batch_id={batch_id}"
        profiles.with_key_moves(profiles.player_events(batch, "msg_id")).write.mode("overwrite").parquet(arrived)
        events = spark.read.parquet(f"{folder}/events").drop("batch_id")
        changed = events.join(spark.read.parquet(arrived).select("game_id").distinct(), "game_id", "left_semi")
        touched = profiles.recent_games(changed, as_of, days).select(F.struct("player", "scope").alias("_key")).distinct()
        last = events.groupBy("game_id").agg(F.max("msg_id").alias("msg_id"))
        recent = profiles.recent_games(events.join(last, ["game_id", "msg_id"], "left_semi"), as_of, days)
        mine = recent.withColumn("_key", F.struct("player", "scope")).join(touched, "_key", "left_semi").drop("_key")
        documents = profiles.profile_documents(mine.checkpoint())
        document = F.struct(*[c for c in documents.columns if c not in ("player", "scope")])
        (touched.join(documents.select(F.struct("player", "scope").alias("_key"), document.alias("document")),
                      "_key", "left").select("_key.*", "document")
         .write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}"))

    run_batches(deliveries, f"{folder}/checkpoint", upsert)
    latest = spark.read.parquet(f"{folder}/changes").groupBy("player", "scope").agg(
        F.max_by(F.struct("document"), "batch_id").alias("last"))
    return latest.where("last.document is not null").select("player", "scope", "last.document.*")


def player_profile_documents(spark: SparkSession, root: str, folder: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Every stored profile as it stands after all deliveries of the feed."""
    deliveries = accepted_messages(read_table_stream(spark, feed_pattern(root), max_files))
    return maintain_profiles(deliveries, folder or fresh_path(spark, "streams", "player_profiles"))


def upsert_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profile store with one row per player and one column per scope."""
    documents = player_profile_documents(spark, root)
    document = F.struct(*[c for c in documents.columns if c not in ("player", "scope")])
    return documents.groupBy("player").pivot("scope", SCOPES).agg(F.first(document))
