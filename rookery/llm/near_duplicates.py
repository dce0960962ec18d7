"""Near-duplicate documents by an exact Jaccard join of their word shingles.

All shingles have one global order, that of their 64-bit hashes.  The order is
cut into fragments (vertical partitioning), and documents are compared one
fragment at a time:

1. Texts with equal shingle sets become one set.
2. In the lowest fragments, shingles that only one set holds are counted.  A
   set with more of them than the similarity allows has no partner; this ends
   the search for nearly all ordinary texts, also for those that share a
   popular passage.  The sets left are counted again over all fragments.
3. The shingles of the sets still open are put in order again, rarest first.
   Two similar sets share one near the start of their lists, and its places in
   both tell how far apart they are at least.  Sets that this leaves possible
   are candidates.
4. For each candidate pair, the partial overlaps are counted fragment by
   fragment and summed.

A group of near copies isn't expanded into all its pairs.  The sets that share
a shingle are first compared with the most typical one, a few times over; after that
only pairs between sets that aren't connected yet are compared, so no link that
matters for a component is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.components import connected_components
from rookery.llm.tables import map_texts, small_side, stored
from rookery.llm.textbytes import mix, shingle_sets, slices
from rookery.sources.lake import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
COUNTED_FRAGMENTS = 8
SLICE_BYTES = 1 << 19
CENTRAL_ROUNDS = 2


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    sizes = np.array([len(s) for s in sets], np.uint64)
    sums = np.array([mix(s).sum(dtype=np.uint64) if len(s) else np.uint64(0) for s in sets], np.uint64)
    return mix(sums + sizes * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _members(width: int):
    def members(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(part.column("text"), width)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array(_set_keys(sets))})
    return members


def _low_fragments(width: int, share: float):
    top = np.uint64(int(share * 2**64))

    def low(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(part.column("text"), width)
                keys = _set_keys(sets)
                lows = [s[:np.searchsorted(s, top)] for s in sets]
                yield pa.record_batch({
                    "shingle": pa.array(np.concatenate(lows).view(np.int64) if lows else np.zeros(0, np.int64)),
                    "set_key": pa.array(np.repeat(keys, [len(s) for s in lows]))})
    return low


def _cut(width: int):
    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(part.column("text"), width)
                counts = [np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=32) for s in sets]
                pieces = []
                for s in sets:
                    ends = np.searchsorted(s, np.arange(1, COUNTED_FRAGMENTS, dtype=np.uint64)
                                           * np.uint64(2**64 // COUNTED_FRAGMENTS))
                    pieces.append([p.view(np.int64) for p in np.split(s, ends)])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "set_key": part.column("set_key"),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "counts": pa.array(counts, pa.list_(pa.int64())),
                    "pieces": pa.array(pieces, pa.list_(pa.list_(pa.int64())))})
    return cut


def _possible(pairs: DataFrame, cuts: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose shingle counts in 32 fine fragments already differ by
    more than similar sets can."""
    left, right = (cuts.select(F.col("set_key").alias(k), F.col("n").alias(f"n_{k}"), F.col("counts").alias(f"c_{k}"))
                   for k in ("a", "b"))
    apart = F.expr("aggregate(zip_with(c_a, c_b, (x, y) -> abs(x - y)), 0L, (n, x) -> n + x)")
    return (pairs.join(left, "a").join(right, "b")
            .where(apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b"))


def _similar(pairs: DataFrame, cuts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose partial overlaps, summed over all fragments,
    reach the similarity.  Only shingles of sets that lie in a pair are moved."""
    pairs = stored(_possible(pairs, cuts, percent))
    chosen = small_side(pairs, pairs.count())
    pieces = cuts.select("set_key", "n", F.posexplode("pieces").alias("fragment", "grams"))
    left, right = (pieces.select(F.col("set_key").alias(k), F.col("n").alias(f"n_{k}"), "fragment",
                                 F.col("grams").alias(f"grams_{k}")).join(chosen, k) for k in ("a", "b"))
    return (left.join(right, ["a", "b", "fragment"])
            .withColumn("part", F.size(F.array_intersect("grams_a", "grams_b")))
            .groupBy("a", "b", "n_a", "n_b").agg(F.sum("part").alias("both"))
            .where(F.col("both") * 100 >= percent * (F.col("n_a") + F.col("n_b") - F.col("both")))
            .select("a", "b"))


def _rare_first(cuts: DataFrame, percent: int) -> DataFrame:
    """``(key, set_key, common, n, place)``: the first shingles of each set,
    rarest first, of which two similar sets share at least one.  Shingles that
    no other set holds take their places but are left out.  ``common`` is higher
    the more sets hold a set's shingles."""
    grams = cuts.select("set_key", "n", F.explode(F.flatten("pieces")).alias("key"))
    counts = grams.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    return (grams.join(counts, "key").groupBy("set_key", "n")
            .agg(F.sort_array(F.collect_list(F.struct("sets", "key"))).alias("ordered"))
            .withColumn("alone", F.col("n") - F.size("ordered"))
            .where(F.col("alone") < first)
            .withColumn("common", F.expr("aggregate(ordered, 0D, (s, o) -> s + ln(o.sets))") / F.col("n"))
            .select("set_key", "n", "alone", "common", F.posexplode(
                F.slice("ordered", F.lit(1), (first - F.col("alone")).cast("int"))).alias("at", "gram"))
            .select("gram.key", "set_key", "common", F.col("n").cast("int"),
                    (F.col("alone") + F.col("at")).cast("int").alias("place")))


def _near_enough(percent: int):
    """Whether sets whose first common shingle has these places can be similar:
    all before it differs, and the rest differs by its length at least."""
    apart = F.col("place") + F.col("place_2") + F.abs(
        F.col("n") - F.col("place") - F.col("n_2") + F.col("place_2"))
    return apart * (100 + percent) <= (F.col("n") + F.col("n_2")) * (100 - percent)


def _still_mixed(keyed: DataFrame) -> DataFrame:
    """The rows of keys whose sets aren't all connected, without the central
    set of each key, which has been compared with all others."""
    mixed = keyed.groupBy("key").agg(
        F.min("label").alias("x"), F.max("label").alias("y"),
        F.max(F.struct("common", "set_key")).getField("set_key").alias("centre")).where("x <> y")
    return keyed.join(mixed.select("key", "centre"), "key").where("set_key <> centre").drop("centre")


def _links(cuts: DataFrame, percent: int) -> DataFrame:
    """Links between sets that connect all sets joined by similar pairs.

    In each of ``CENTRAL_ROUNDS`` rounds, the sets of a key are compared with
    the one whose shingles are the most common: in a group of edited copies that
    is the text they were made from, or the copy closest to it.  Then all pairs
    that share a key and aren't connected yet are compared.
    """
    keyed = stored(_rare_first(cuts, percent).withColumn("label", F.col("set_key")))
    links = None
    for _ in range(CENTRAL_ROUNDS):
        centre = keyed.groupBy("key").agg(
            F.max(F.struct("common", "set_key", "n", "place", "label")).alias("c")
        ).select("key", *[F.col(f"c.{c}").alias(f"{c}_2") for c in ("set_key", "n", "place", "label")])
        found = stored(_similar(_pairs(keyed, centre, percent), cuts, percent))
        links = found if links is None else links.unionByName(found)
        label = connected_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("label"))
        keyed = stored(_still_mixed(keyed.drop("label").join(label, "set_key", "left").withColumn(
            "label", F.coalesce("label", "set_key"))))
        if keyed.isEmpty():
            return links
    other = keyed.select("key", *[F.col(c).alias(f"{c}_2") for c in ("set_key", "n", "place", "label")])
    return links.unionByName(stored(_similar(_pairs(keyed, other, percent), cuts, percent)))


def _pairs(keyed: DataFrame, other: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a < b`` that share a key, aren't connected and can be similar."""
    return (keyed.join(other, "key")
            .where((F.col("label") != F.col("label_2")) & _near_enough(percent))
            .select(F.least("set_key", "set_key_2").alias("a"), F.greatest("set_key", "set_key_2").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS,
                          percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Two documents link when their distinct ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` %.  ``component_id`` is the
    smallest ``doc_id`` that links reach.  A text with fewer words has one
    shingle, its whole sequence.  Null texts and texts without words have no
    shingles and no links, and are their own components.  Repeated rows are
    equal texts; a null ``doc_id`` takes the component of its group.  Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    members = stored(map_texts(texts, _members(width), "doc_id long, n_shingles long, set_key long"))
    share = min(1.0, 1.5 * (100 - percent) / 100)
    alone = (map_texts(texts, _low_fragments(width, share), "shingle long, set_key long")
             .groupBy("shingle").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
             .where("set_key = other").groupBy("set_key").agg(F.count("*").alias("alone")))
    sets = members.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    open_sets = stored(sets.join(alone, "set_key", "left")
                       .where(F.coalesce("alone", F.lit(0)) * 100 <= F.col("n") * (100 - percent))
                       .where("doc_id is not null").select("doc_id", "set_key"))
    chosen = small_side(open_sets, open_sets.count())
    cuts = stored(texts.join(chosen, "doc_id").dropDuplicates(["set_key"]).mapInArrow(
        _cut(width),
        "doc_id long, set_key long, n long, counts array<long>, pieces array<array<long>>"))
    groups = connected_components(_links(cuts, percent)).select(
        F.col("node").alias("set_key"), "component")
    named = sets.select("set_key", "doc_id").join(groups, "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(least, "component").select("set_key", "component_id")
    return (members.join(by_set, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
