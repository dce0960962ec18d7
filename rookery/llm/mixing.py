"""A training mix with a target share of words for each source.

Each source's documents are dealt by hash into blocks.  A source's target says
how many times all its blocks are taken and how many blocks, in a random order,
are taken once more.  A splitting tree hands these block quotas to the output
shards: at every node the quotas of all sources are split between the two
halves of its shards by a multivariate hypergeometric draw, so the shards get
equally many blocks, each shard looks like a random sample of the mix, and the
quotas add up exactly.  Every shard then takes its own run of the permuted
blocks and shuffles its documents locally.

Only one row per source and tables of blocks, whose number doesn't grow with
the data, are handled as a whole; documents stay distributed.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.tables import stored
from rookery.sources.lake import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
BLOCKS = 4096
SHARDS = 64
PART_WORDS = 20_000_000
SEED = 11


def source_targets(sizes: dict, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> dict:
    """Words to take from each source.

    Sources in code-point order (null last) weigh ``weights``, repeating, and
    share the sum of all sizes.  A target stops at ``most`` times its source's
    size; the excess is shared again by weight until no target is above.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = dict(zip(names, cycle(weights)))
    full: dict = {}
    while True:
        free = [s for s in names if s not in full]
        left = sum(sizes.values()) - sum(full.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: float(most * sizes[s]) for s in free if shares[s] > most * sizes[s]}
        if not over:
            return full | shares
        full |= over


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """``(shards, sources)`` block counts that add up to ``quotas``; shards
    differ by at most one block in all per level of the tree."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(part, left, rng), split_quotas(quotas - part, shards - left, rng)])


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS,
                  shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """How often and where each row of ``docs`` is taken.

    Returns ``doc_id, source, size`` (words), ``source_size``, ``target``
    (words wanted from the source) and ``copies``, an array of ``(shard,
    words)``.  All copies are whole but for at most one document per source,
    of which the last copy has only its first words, so that the source's
    words meet the target to the word.  Reruns agree.  Null or empty texts
    have no words and aren't taken; null is a source of its own; repeated rows
    count each; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(
        F.col("doc_id").cast("long"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BLOCKS)).cast("int").alias("block")))
    blocks = stored(rows.groupBy("source", "block").agg(F.sum("size").alias("words")))
    sizes = {r["source"]: r["words"] for r in blocks.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = source_targets(sizes, weights, most)
    names = list(targets)
    plan = [(s, sizes[s], float(targets[s]), round(targets[s]) // max(1, sizes[s]),
             round(targets[s]) % max(1, sizes[s])) for s in names]
    wanted = F.broadcast(spark.createDataFrame(
        plan, f"source {docs.schema['source'].dataType.simpleString()}, source_size long, target double, "
              "rounds long, rest long").withColumnRenamed("source", "s"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")
    placed = (blocks.where("words > 0").join(wanted, F.col("source").eqNullSafe(F.col("s"))).drop("s")
              .withColumn("place", F.row_number().over(order) - 1)
              .withColumn("before", F.sum("words").over(order) - F.col("words"))
              .withColumn("part", F.greatest(F.lit(0), F.least("words", F.col("rest") - F.col("before")))))
    placed = stored(placed)
    counts = {r["source"]: (r["blocks"], r["quota"]) for r in placed.groupBy("source").agg(
        F.count("*").alias("blocks"),
        F.sum(F.col("rounds") + (F.col("part") > 0).cast("long")).alias("quota")).collect()}
    quotas = np.array([counts.get(s, (0, 0))[1] for s in names], np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0) if len(names) else quotas
    runs = F.broadcast(spark.createDataFrame(
        [(s, counts.get(s, (0, 0))[0], ends[:, k].tolist()) for k, s in enumerate(names)],
        f"s {docs.schema['source'].dataType.simpleString()}, blocks long, ends array<long>"))
    placed = (placed.join(runs, F.col("source").eqNullSafe(F.col("s"))).drop("s")
              .withColumn("shards", F.expr(
                  "transform(sequence(0L, rounds), turn -> size(filter(ends, e -> e <= turn * blocks + place)))"))
              .select(F.col("source").alias("s"), F.col("block").alias("b"), "rounds", "part", "shards"))
    inside = Window.partitionBy("source", "block").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
    taken = (rows.withColumn("before", F.sum("size").over(inside) - F.col("size"))
             .join(placed, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left")
             .withColumn("rest", F.greatest(F.lit(0), F.least("size", F.col("part") - F.col("before"))))
             .withColumn("copies", F.expr("""
                 filter(transform(coalesce(shards, array()), (shard, turn) -> named_struct(
                     'shard', shard, 'words', if(turn < rounds, size, rest))), c -> c.words > 0)""")))
    return (taken.drop("s", "rounds").join(wanted, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mixed_texts(docs: DataFrame, mix: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix as rows of ``docs``, one for each copy, in shards that are
    shuffled locally.  ``doc_id`` must be unique.

    Documents stay whole: a copy of which the mix wants at least half the words is
    taken, another isn't, so a source misses its target by half a document at
    most."""
    copies = mix.select("doc_id", "size", F.posexplode("copies").alias("turn", "copy")).where(
        2 * F.col("copy.words") >= F.col("size"))
    part = F.pmod(F.xxhash64("doc_id", "turn"), F.lit(mix.agg(
        (F.sum(F.expr("aggregate(copies, 0L, (a, c) -> a + c.words)")) / (SHARDS * PART_WORDS) + 1)
        .cast("long")).first()[0] or 1))
    return (docs.join(copies, "doc_id")
            .repartition(F.col("copy.shard"), part)
            .sortWithinPartitions("copy.shard", F.xxhash64(F.lit(seed), "doc_id", "turn"))
            .select(docs.columns))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document of ``documents``."""
    return mix_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target",
        F.expr("aggregate(copies, 0L, (a, c) -> a + c.words)").alias("taken"))
