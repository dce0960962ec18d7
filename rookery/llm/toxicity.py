"""Toxicity scores by compression distance.

Two zstandard dictionaries are made, one from the wording of toxic texts and
one from ordinary text.  Every word of a text is compressed as a window of its
own under both; the difference of the two lengths says which dictionary knows
it better.  A text's profile counts its windows at each difference, and a
logistic curve fitted on labelled texts turns the profile into a score.

Each window starts with a preamble that both dictionaries hold.  Without it
zstandard stores such short inputs as they are, and the lengths say nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.llm.tables import labelled_sample, map_texts, stored
from rookery.llm.textbytes import slices
from rookery.sources.lake import read_table

PREAMBLE = b"0123456789#+*~0918273645<>[]{}|_"
DICTIONARY_BYTES = 4096
TEXTS_PER_LABEL = 2500
TYPICAL = 15.0
STEPS = 10
CACHED_WORDS = 300_000
THRESHOLD = 0.5

WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and the curve over window profiles.  Without weights, no
    toxic or no ordinary text was known, and every score is 0."""

    toxic: bytes = PREAMBLE
    ordinary: bytes = PREAMBLE
    centre: tuple = ()
    spread: tuple = ()
    weights: tuple = ()


def _dictionary(words: list[str]) -> bytes:
    """``words`` behind each other, the first nearest to the end, where it is
    cheapest to refer to."""
    return b"".join(b" " + w.encode("utf-8", "replace") + b" " for w in reversed(words)) + PREAMBLE


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    setting = zstandard.ZstdCompressionParameters.from_level(
        19, source_size=64, dict_size=max(DICTIONARY_BYTES, len(content)), min_match=4,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=False)
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=setting)


class Windows:
    """Window profiles under one pair of dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self._toxic, self._ordinary = _compressor(toxic), _compressor(ordinary)
        self._known: dict[str, int] = {}

    def _gain(self, word: str) -> int:
        window = PREAMBLE + b" " + word.encode("utf-8", "replace") + b" "
        gain = len(self._ordinary.compress(window)) - len(self._toxic.compress(window))
        gain = min(max(gain, -1), STEPS - 2) + 1
        if len(word) < 40:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            self._known[word] = gain
        return gain

    def profile(self, text: str) -> np.ndarray:
        known = self._known.get
        gains = [g if (g := known(w)) is not None else self._gain(w) for w in WORD.findall(text.lower())]
        counts = np.bincount(gains, minlength=STEPS).astype(float)
        above = counts[::-1].cumsum()[::-1][1:]
        best = max(gains, default=0)
        return np.concatenate([np.log1p(above), above / max(1, len(gains)), [best, math.log1p(len(gains))]])


def _count_words(batches):
    """Per slice of texts and label, how many texts hold each word and how often."""
    for batch in batches:
        for part in slices(batch, "text"):
            texts, times = Counter(), Counter()
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                found = Counter((toxic, w) for w in WORD.findall(text.lower()))
                texts.update(found.keys())
                times.update(found)
            yield pa.record_batch({
                "toxic": pa.array([k for k, _ in times], pa.int32()), "word": pa.array([w for _, w in times], pa.string()),
                "texts": pa.array([texts[x] for x in times], pa.int64()), "times": pa.array(times.values(), pa.int64())})


def learn_dictionaries(sample: DataFrame, n_toxic: int, n_ordinary: int) -> tuple[bytes, bytes]:
    """Dictionaries of toxic and of ordinary wording from the columns ``toxic`` and
    ``text``.

    The toxic one holds every word that is typical of toxic texts, by the
    log-likelihood ratio of the texts that hold it; the ordinary one the commonest
    other words, up to ``DICTIONARY_BYTES``.  Commoner words are nearer to the end.
    """
    counts = map_texts(sample, _count_words, "toxic int, word string, texts long, times long").groupBy("word").agg(
        *[F.coalesce(F.sum(F.when(F.col("toxic") == k, F.col(c))), F.lit(0)).alias(f"{c}_{k}")
          for k in (0, 1) for c in ("texts", "times")])
    share = (F.col("texts_1") + F.col("texts_0")) / (n_toxic + n_ordinary)
    parts = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (n * share))).otherwise(0.0)
             for c, n in (("texts_1", n_toxic), ("texts_0", n_ordinary))]
    typical = (F.col("texts_1") * n_ordinary > F.col("texts_0") * n_toxic) & (2 * (parts[0] + parts[1]) > TYPICAL)
    counts = stored(counts.withColumn("typical", typical))
    toxic = [r["word"] for r in counts.where("typical").orderBy(F.desc("times_1"), "word").collect()]
    room, ordinary = DICTIONARY_BYTES - len(PREAMBLE), []
    for r in counts.where("not typical and times_0 > 0").orderBy(F.desc("times_0"), "word").limit(room // 3).collect():
        room -= len(r["word"].encode("utf-8", "replace")) + 2
        if room < 0:
            break
        ordinary.append(r["word"])
    return _dictionary(toxic), _dictionary(ordinary)


def _profiler(toxic: bytes, ordinary: bytes):
    def profile(batches):
        windows = Windows(toxic, ordinary)
        for batch in batches:
            for part in slices(batch, "text"):
                profiles = [windows.profile(t).tolist() for t in part.column("text").to_pylist()]
                yield pa.record_batch({"toxic": part.column("toxic"),
                                       "profile": pa.array(profiles, pa.list_(pa.float64()))})
    return profile


def fit_toxicity(sample: DataFrame, toxic_share: float | None = None) -> ToxicityModel:
    """Make the dictionaries and the curve from the columns ``toxic`` (0 or 1) and
    ``text`` of a bounded sample, whose texts are read whole.

    Only words, counts and one profile for each text reach the driver.
    ``toxic_share`` is the share of toxic texts where the scores will be used, if
    the sample has another.
    """
    sample = stored(sample.select(F.col("toxic").cast("int"), F.coalesce("text", F.lit("")).alias("text")))
    sizes = dict(sample.groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel()
    made = learn_dictionaries(sample, sizes[1], sizes[0])
    rows = sorted(map(tuple, map_texts(sample, _profiler(*made), "toxic int, profile array<double>").collect()))
    x, y = np.array([r[1] for r in rows]), np.array([r[0] for r in rows], float)
    centre, spread = x.mean(0), x.std(0) + 1e-9
    z = np.c_[(x - centre) / spread, np.ones(len(x))]
    w = np.zeros(z.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (p - y) + 0.3 * w
        w -= np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + 0.3 * np.eye(len(w)), slope)
    if toxic_share and toxic_share < 1:
        w[-1] += math.log(toxic_share / (1 - toxic_share)) - math.log(y.mean() / (1 - y.mean()))
    return ToxicityModel(*made, tuple(centre), tuple(spread), tuple(w))


def _scorer(model: ToxicityModel, keep: list[str]):
    def score(batches):
        windows = Windows(model.toxic, model.ordinary)
        centre, spread, weights = map(np.array, (model.centre, model.spread, model.weights))
        for batch in batches:
            for part in slices(batch, "text"):
                if len(weights):
                    x = np.array([windows.profile(t or "") for t in part.column("text").to_pylist()])
                    z = np.c_[(x - centre) / spread, np.ones(len(x))] @ weights
                    scores = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                else:
                    scores = np.zeros(part.num_rows)
                yield pa.record_batch({**{c: part.column(c) for c in keep}, "score": pa.array(scores)})
    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row and its ``score``: 0 to 1, higher when
    likelier toxic.

    The whole text counts.  Null and empty texts get the score of a text
    without words; repeated rows get equal scores; columns not kept are
    ignored.
    """
    rows = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = T.StructType([*docs.select(*keep).schema.fields, T.StructField("score", T.DoubleType())])
    return map_texts(rows, _scorer(model, list(keep)), schema)


def held_out(modulus: int, rest: int):
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == rest, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Fit on up to ``per_label`` toxic and as many ordinary texts."""
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    chosen = labelled_sample(known, "toxic", per_label, "doc_id")
    if not chosen:
        return ToxicityModel()
    picked = spark.createDataFrame([(r["doc_id"], r["toxic"]) for r in chosen], "doc_id long, toxic int")
    share = known.agg(F.avg("toxic")).first()[0]
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), share)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, learned from ``labels.toxic``
    outside one fifth of the documents, which are marked as held out."""
    docs = read_table(spark, root, "documents")
    model = learn_toxicity(docs, read_table(spark, root, "labels").where(~held_out(5, 0)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
