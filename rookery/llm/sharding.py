"""Shards balanced in bytes, tokens and rows at once, by vector bin packing.

Rows with equal texts form a group and stay together, unless the group is larger
than a shard; then it is split.  Small groups are joined by hash
into a bounded number of items.  An item is a vector of bytes, tokens and rows.
Largest first, each item goes to the shard where the dot product of the vector
with the shard's remaining capacity is highest.

A group is an item of its own when it holds more than one in ``LARGEST_PIECES`` of
a shard's bytes; there are at most ``shards * LARGEST_PIECES`` such groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.mixing import WORD
from rookery.llm.tables import stored
from rookery.sources.lake import read_table

SHARDS = 24
ITEMS_PER_SHARD = 256
LARGEST_PIECES = 16


def place_items(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; columns are its sizes in each dimension."""
    share = items / np.maximum(items.sum(0) / shards, 1e-9)
    room = np.ones((shards, items.shape[1]))
    out = np.zeros(len(items), np.int64)
    for k in np.lexsort((np.arange(len(items)), -share.max(1))):
        out[k] = int(np.argmax(room @ share[k]))
        room[out[k]] -= share[k]
    return out


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8; ``slot`` numbers a shard's rows
    from 0 without gaps.  Null texts count as empty ones.  Repeated rows are
    placed each; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")))
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    items = shards * ITEMS_PER_SHARD
    most = (rows.agg(F.sum("size")).first()[0] or 0) / (shards * LARGEST_PIECES)
    large = rows.groupBy("group").agg(*sums).where((F.col("size") > most) & (F.col("rows") > 1)).select(
        "group", F.least(F.ceil(F.col("size") / max(most * LARGEST_PIECES, 1)), "rows").alias("pieces")).orderBy("group").collect()
    first = items + np.cumsum([0, *(r["pieces"] for r in large)])
    split = F.broadcast(spark.createDataFrame(
        [(r["group"], r["pieces"], int(n)) for r, n in zip(large, first)], "group long, pieces long, first long"))
    rows = rows.join(split, "group", "left").withColumn("item", F.coalesce(
        F.col("first") + F.pmod(F.xxhash64("doc_id", F.lit(5)), "pieces"), F.pmod("group", F.lit(items))))
    totals = rows.groupBy("item").agg(*sums).orderBy("item").collect()
    placed = place_items(np.array([r[1:] for r in totals], float).reshape(-1, 3), shards)
    used = np.zeros(shards, np.int64)
    where = []
    for r, shard in zip(totals, placed.tolist(), strict=True):
        where.append((r["item"], shard, int(used[shard])))
        used[shard] += r["rows"]
    order = Window.partitionBy("item").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(spark.createDataFrame(where, "item long, shard int, before long")), "item")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shards of ``documents`` with nearly equal bytes."""
    return shard_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
