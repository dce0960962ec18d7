"""Compact codes for vectors by exact whole-number product quantisation.

Components become fixed-point integers and every vector is cut into parts; each
part is replaced by the nearest entry of that part's codebook.  Distances must
not depend on rounding, so products are exact: integers are split into limbs so
small that a float64 matrix product stays below 2**53, and the limb products are
put together again as 64-bit integers.  The first of equally near entries wins.

Only sums per codebook entry reach the driver, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.tables import stored
from rookery.sources.lake import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def _limbs(numbers: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """``numbers`` as signed digits of base ``2**bits``, lowest first."""
    while numbers.any():
        above = (numbers + (1 << bits - 1)) >> bits
        yield (numbers - (above << bits)).astype(float)
        numbers = above


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers, exact if the result fits in 64 bits."""
    bits = (53 - a.shape[1].bit_length()) // 2 + 1
    out = np.zeros((len(a), len(b)), np.int64)
    right = list(_limbs(b, bits))
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            if bits * (i + j) < 64:
                out += (x @ y.T).astype(np.int64) << bits * (i + j)
    return out


def nearest_entries(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``book`` for each row of ``x`` and the
    squared distance to it; ties go to the lower index."""
    apart = (x * x).sum(1)[:, None] - 2 * exact_products(x, book) + (book * book).sum(1)
    code = apart.argmin(1)
    return code, np.take_along_axis(apart, code[:, None], 1)[:, 0]


def _parts(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    """The vectors of a batch as ``[row, part, place]``."""
    return batch.column("numbers").flatten().to_numpy().reshape(-1, len(books), books.shape[2])


def _fixed_point(width: int, scale: int):
    """Keep whole vectors of ``width`` and turn them into integers."""
    most = int(np.sqrt(2.0 ** 60 / width))

    def convert(batches):
        for batch in batches:
            fits = pc.fill_null(pc.equal(pc.list_value_length(batch.column("numbers")), width), False)
            batch = batch.filter(fits)
            x = batch.column("numbers").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            x = np.floor(x * scale)
            good = (np.abs(x) <= most).all(1)
            numbers = pa.array(x[good].astype(np.int64).ravel())
            rows = batch.filter(pa.array(good))
            lists = pa.ListArray.from_arrays(np.arange(rows.num_rows + 1, dtype=np.int32) * width, numbers)
            yield pa.record_batch([*rows.columns[:-1], lists], names=rows.schema.names)
    return convert


def fixed_point_vectors(vectors: DataFrame, column: str, keep: list[str], scale: int = SCALE,
                        parts: int = PARTS) -> tuple[DataFrame, int]:
    """The ``keep`` columns of all usable ``vectors`` with ``numbers``, the
    components as ``floor(scale * x)``, stored; and the vectors' length.

    Vectors that are null or hold a null or non-finite component are left out,
    as are those whose length isn't the commonest one and those with components
    so large (about 2**27 / ``scale`` * 4 at 64 components) that squared
    distances would not fit in 64 bits.
    """
    rows = vectors.select(*keep, F.col(column).cast("array<double>").alias("numbers"))
    common = (rows.where(F.size("numbers") > 0).groupBy(F.size("numbers").alias("n")).count()
              .orderBy(F.desc("count"), "n").first())
    width = common["n"] if common else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    schema = rows.select(*keep, F.col("numbers").cast("array<long>")).schema
    return stored(rows.mapInArrow(_fixed_point(width, scale), schema)), width


def _entry_sums(books: np.ndarray):
    """Per codebook entry, the number of parts nearest to it and their sums."""
    parts, entries, width = books.shape

    def add(batches):
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            x = _parts(batch, books)
            for p in range(parts):
                code, _ = nearest_entries(x[:, p], books[p])
                for e in np.unique(code).tolist():
                    mine = x[code == e, p]
                    sums[p, e, :width] += mine.sum(0)
                    sums[p, e, width] += len(mine)
        part, entry, place = (a.ravel() for a in np.indices(sums.shape, np.int32))
        some = np.repeat(sums[:, :, width] > 0, width + 1)
        yield pa.record_batch([pa.array(c[some]) for c in (part, entry, place, sums.ravel())],
                              names=["part", "entry", "place", "total"])
    return add


def learn_codebooks(numbers: DataFrame, order: str, width: int, parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks ``[part, entry, place]`` after ``rounds`` of k-means.

    They start from the ``entries`` rows with the smallest ``order`` (ties by
    vector; fewer rows give fewer entries).  Means are floored; an entry without
    parts stays as it is.
    """
    first = numbers.select(order, "numbers").orderBy(F.col(order).asc_nulls_last(), "numbers").limit(entries).collect()
    books = np.array([r["numbers"] for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        sums = numbers.select("numbers").mapInArrow(_entry_sums(books), "part int, entry int, place int, total long")
        totals = {(r["part"], r["entry"], r["place"]): int(r["total"]) for r in sums.groupBy(
            "part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
        books = books.copy()
        for (p, e, place), total in totals.items():
            if place < width // parts:
                books[p, e, place] = total // totals[p, e, width // parts]
    return books


def _coder(books: np.ndarray):
    def code(batches):
        for batch in batches:
            x = _parts(batch, books)
            found = [nearest_entries(x[:, p], book) for p, book in enumerate(books)]
            codes = np.stack([c for c, _ in found], 1).astype(np.uint8)
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(np.sum([e for _, e in found], 0))],
                names=[*batch.schema.names[:-1], "codes", "error"])
    return code


def encode_vectors(numbers: DataFrame, books: np.ndarray) -> DataFrame:
    """``numbers`` with ``codes``, one byte per part, and ``error``, the squared
    distance between vector and code, instead of the vectors."""
    if books.shape[1] > 256:
        raise ValueError("a code has one byte per part: use at most 256 entries")
    kept = numbers.drop("numbers")
    schema = kept.select("*", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")).schema
    return numbers.mapInArrow(_coder(books), schema)


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes and errors of all ``embeddings``, with each label's summed error
    and a digest of the codebooks.  Repeated rows are coded each on their own."""
    numbers, width = fixed_point_vectors(read_table(spark, root, "embeddings"), "embedding", ["vec_id", "label"])
    books = learn_codebooks(numbers, "vec_id", width)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(encode_vectors(numbers, books))
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
