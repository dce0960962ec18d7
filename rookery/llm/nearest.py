"""Nearest neighbours by inner product over balanced posting lists.

Centroids come from a bounded sample that is halved again and again at the
median, so lists stay balanced also where vectors crowd.  Every distinct vector
is filed under its nearest centroid and, near a boundary, under others almost
as near.  Their centroids are found through a graph of neighbours held in
memory.  A query reads every list whose centroid is within a distance ratio of
the nearest one, however many these are: where vectors spread evenly in many
dimensions, near ones lie in nearly all lists.

The sample also tells a score that each query's results reach at least, so
that a list returns only vectors that can be among them.

Inner products become distances by one more dimension: a stored vector ``x``
gets ``sqrt(m^2 - |x|^2)``, with ``m`` the largest norm, and a query gets 0.

Equal vectors are searched once.  Of each, only as many ids are kept as a
result can show; the rest share the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.tables import stored
from rookery.sources.lake import read_table

NEAREST = 20
QUERY_STEP = 20
SAMPLE = 100_000
PER_CENTROID = 8
LINKS = 16
BEAM = 64
COPIES = 4
COPY_RATIO = 1.08
QUERY_RATIO = 1.35
CHUNK = 20_000


def balanced_centroids(x: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` equally large groups, by halving at the median along
    the direction between two far groups."""
    parts = [x]
    while len(parts) < count:
        parts.sort(key=len)
        part = parts.pop()
        if len(part) < 2:
            parts.append(part)
            break
        a = part[np.argmax(((part - part.mean(0)) ** 2).sum(1))]
        b = part[np.argmax(((part - a) ** 2).sum(1))]
        for _ in range(3):
            near = ((part - a) ** 2).sum(1) <= ((part - b) ** 2).sum(1)
            if near.all() or not near.any():
                break
            a, b = part[near].mean(0), part[~near].mean(0)
        order = np.argsort(part @ (a - b), kind="stable")
        parts += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
    return np.stack([p.mean(0) for p in parts])


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each with links to its nearest others and a few random ones."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @staticmethod
    def build(centroids: np.ndarray) -> CentroidGraph:
        count = len(centroids)
        near = min(LINKS, count - 1)
        norms = (centroids ** 2).sum(1)
        links = [np.argsort(norms - 2 * block @ centroids.T, axis=1, kind="stable")[:, :near + 1]
                 for block in np.array_split(centroids, -(-count // 1024))]
        rng = np.random.default_rng(3)
        far = rng.integers(0, count, (count, 4))
        entries = np.unique(np.linspace(0, count - 1, min(count, 32)).astype(int))
        return CentroidGraph(centroids, np.concatenate([np.concatenate(links), far], 1), entries)

    def search(self, x: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """``(centroids, squared distances)`` near each row, nearest first;
        missing ones are at infinite distance.  All rows walk the graph
        together, each opening its nearest unopened centroid."""
        c, norms = self.centroids, (self.centroids ** 2).sum(1)
        own = (x ** 2).sum(1)[:, None]
        rows = np.arange(len(x))
        seen = np.zeros((len(x), len(c)), bool)
        seen[:, self.entries] = True
        ids = np.full((len(x), beam + len(self.entries)), 0)
        gaps = np.full(ids.shape, np.inf)
        ids[:, :len(self.entries)] = self.entries
        gaps[:, :len(self.entries)] = own + norms[self.entries] - 2 * x @ c[self.entries].T
        opened = ~np.isfinite(gaps)
        while True:
            order = np.argsort(gaps, axis=1, kind="stable")[:, :beam]
            ids, gaps, opened = (np.take_along_axis(v, order, 1) for v in (ids, gaps, opened))
            best = np.argmin(opened, axis=1)
            live = ~opened[rows, best]
            if not live.any():
                return ids, np.maximum(gaps, 0)
            opened[rows, best] = True
            next_ids = np.sort(self.links[ids[rows, best]], axis=1)
            fresh = ~np.take_along_axis(seen, next_ids, 1) & live[:, None]
            fresh[:, 1:] &= next_ids[:, 1:] != next_ids[:, :-1]
            seen[rows[:, None], next_ids] |= live[:, None]
            far = own + norms[next_ids] - 2 * np.einsum("ij,ikj->ik", x, c[next_ids])
            ids = np.concatenate([ids, next_ids], 1)
            gaps = np.concatenate([gaps, np.where(fresh, far, np.inf)], 1)
            opened = np.concatenate([opened, ~fresh], 1)


def _filed(graph: CentroidGraph, norm: float):
    """Add the lists under which each vector is filed, and the nearest one."""
    def file(frames):
        for frame in frames:
            for start in range(0, len(frame), 512):
                part = frame.iloc[start:start + 512].copy()
                x = np.stack(part["vector"].to_numpy()).astype(float)
                ids, gaps = graph.search(np.c_[x, np.sqrt(np.maximum(norm ** 2 - (x ** 2).sum(1), 0))])
                good = np.sqrt(gaps) <= COPY_RATIO * np.sqrt(gaps[:, :1]) + 1e-12
                good[:, COPIES:] = False
                good[:, 0] = True
                part["lists"] = [i[g] for i, g in zip(ids, good, strict=True)]
                part["home"] = ids[:, 0]
                yield part
    return file


def lists_to_read(x: np.ndarray, centroids: np.ndarray, held: np.ndarray) -> list[np.ndarray]:
    """For each query the lists within ``QUERY_RATIO`` of the nearest one, and
    the nearest ones that together hold over twice ``NEAREST`` vectors."""
    inner = x @ centroids[:, :-1].T
    gaps = np.sqrt(np.maximum((x ** 2).sum(1)[:, None] + (centroids ** 2).sum(1) - 2 * inner, 0))
    order = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, order, 1)
    before = held[order].cumsum(1) - held[order]
    good = (gaps <= QUERY_RATIO * gaps[:, :1] + 1e-12) | (before <= 2 * NEAREST)
    return [i[g] for i, g in zip(order, good, strict=True)]


def _looked_up(centroids: np.ndarray, held: np.ndarray, sample: np.ndarray):
    """Add the lists that each query reads and the least score of a result."""
    def look(frames):
        for frame in frames:
            for start in range(0, len(frame), 64):
                part = frame.iloc[start:start + 64].copy()
                x = np.stack(part["vector"].to_numpy()).astype(float)
                part["lists"] = lists_to_read(x, centroids, held)
                part["least"] = -np.inf
                if len(sample) > NEAREST:
                    scores = x @ sample.T
                    scores.partition(len(sample) - NEAREST - 1, axis=1)
                    slack = 1e-9 * np.sqrt((x ** 2).sum(1) * (sample ** 2).sum(1).max())
                    part["least"] = scores[:, len(sample) - NEAREST - 1] - slack
                yield part
    return look


def _scan(keys, lists: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The best vectors of one chunk of a list for each query that reads it;
    of those that tie at the cut, the ones with the smallest keys."""
    out = {"query": [], "key": [], "score": []}
    if len(lists) and len(queries):
        x = np.stack(lists["vector"].to_numpy()).astype(float)
        ids = lists["key"].to_numpy()
        for start in range(0, len(queries), 256):
            part = queries.iloc[start:start + 256]
            q = np.stack(part["vector"].to_numpy()).astype(float)
            scores = q @ x.T
            take = min(len(ids), NEAREST + 1)
            cut = -np.partition(-scores, take - 1, axis=1)[:, take - 1]
            slack = 1e-12 * np.sqrt((q ** 2).sum(1) * (x ** 2).sum(1).max())
            row, place = np.nonzero(scores >= np.maximum(cut - slack, part["least"].to_numpy())[:, None])
            exact = np.concatenate([np.zeros(0)] + [
                np.einsum("ij,ij->i", q[row[k:k + 65536]], x[place[k:k + 65536]]) for k in range(0, len(row), 65536)])
            order = np.lexsort((ids[place], -exact, row))
            row, place, exact = row[order], place[order], exact[order]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < take
            out["query"].append(part["key"].to_numpy()[row[keep]])
            out["key"].append(ids[place[keep]])
            out["score"].append(exact[keep])
    return pd.DataFrame({k: np.concatenate(v) if v else np.zeros(0, float if k == "score" else int)
                         for k, v in out.items()})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``NEAREST`` rows of ``vectors``
    with the largest inner product for each row of ``queries``, never the
    query's own id.

    Both tables hold ``vec_id`` and ``embedding``; queries are also rows of
    ``vectors``.  Ties go to the smaller ``vec_id``.  Rows whose id or vector is
    null, whose vector is zero or holds a null or non-finite number, or whose
    length isn't the commonest take no part.  Repeated rows count once.  Other columns
    are ignored.  Centroids are fitted on at most ``SAMPLE`` vectors; every
    vector is filed.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.expr(
            "transform(embedding, v -> cast(v as double) + 0.0D)").alias("vector")).where(
            "vec_id is not null and size(vector) > 0 and exists(vector, v -> v <> 0) and "
            "forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))")

    data = usable(vectors)
    width = data.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if width is None:
        return empty
    own = Window.partitionBy("vector").orderBy("vec_id")
    ranked = data.where(F.size("vector") == width["n"]).distinct().withColumn("n", F.row_number().over(own)).where(
        F.col("n") <= NEAREST + 1)
    groups = stored(ranked.groupBy("vector").agg(F.min("vec_id").alias("key"), F.sort_array(
        F.collect_list("vec_id")).alias("ids")))
    stats = groups.agg(F.count("*").alias("n"), F.max(F.expr(
        "aggregate(vector, 0D, (a, v) -> a + v * v)")).alias("norm")).first()
    norm = float(np.sqrt(stats["norm"]))
    sample = groups.orderBy(F.xxhash64("key")).limit(SAMPLE) if stats["n"] <= SAMPLE else groups.where(
        F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int((1 << 30) * SAMPLE / stats["n"]))
    x = np.array([r[0] for r in sample.select("key", "vector").orderBy("key").select("vector").collect()])
    count = int(min(np.sqrt(stats["n"]) / 2, len(x) / PER_CENTROID)) if stats["n"] > 2000 else 1
    graph = CentroidGraph.build(balanced_centroids(
        np.c_[x, np.sqrt(np.maximum(norm ** 2 - (x ** 2).sum(1), 0))], max(1, count)))
    filed = stored(groups.select("key", "vector").mapInPandas(
        _filed(graph, norm), "key long, vector array<double>, lists array<long>, home long"))
    homes = np.zeros(len(graph.centroids), np.int64)
    sizes = np.zeros(len(graph.centroids), np.int64)
    for r in filed.groupBy("home").count().collect():
        homes[r["home"]] = r["count"]
    for r in filed.select(F.explode("lists").alias("list")).groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    chunks = F.broadcast(spark.createDataFrame(
        [(k, int(n)) for k, n in enumerate(-(-sizes // CHUNK)) if n], "list long, chunks long"))
    postings = filed.select("key", "vector", F.explode("lists").alias("list")).join(chunks, "list").withColumn(
        "chunk", F.pmod(F.xxhash64("key"), "chunks")).select("list", "chunk", "key", "vector")
    asked = stored(usable(queries).join(groups.select("vector", "key"), "vector").select("vec_id", "key").distinct())
    looks = (groups.join(asked.select("key").distinct(), "key").select("key", "vector").mapInPandas(
        _looked_up(graph.centroids, homes, x), "key long, vector array<double>, lists array<long>, least double")
        .select("key", "vector", "least", F.explode("lists").alias("list")).join(chunks, "list")
        .withColumn("chunk", F.explode(F.expr("sequence(0L, chunks - 1)")))
        .select("list", "chunk", "key", "vector", "least"))
    hits = postings.groupBy("list", "chunk").cogroup(looks.groupBy("list", "chunk")).applyInPandas(
        _scan, "query long, key long, score double").distinct()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    found = (hits.withColumn("n", F.row_number().over(best)).where(F.col("n") <= NEAREST + 1)
             .join(groups.select("key", "ids"), "key")
             .select("query", "score", F.explode("ids").alias("vec_id"))
             .groupBy("query").agg(F.slice(F.sort_array(F.collect_list(F.struct(
                 (-F.col("score")).alias("below"), "vec_id"))), 1, NEAREST + 1).alias("found")))
    return (asked.join(found, asked["key"] == found["query"])
            .select(F.col("vec_id").alias("query_id"), F.posexplode(F.expr(
                f"slice(filter(found, f -> f.vec_id <> vec_id), 1, {NEAREST})")).alias("place", "f"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("f.vec_id").alias("vec_id"),
                    (-F.col("f.below")).alias("score")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours in ``embeddings`` of every row whose id is divisible by
    ``QUERY_STEP``."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
