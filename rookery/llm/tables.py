"""Small helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.session import checkpoint_dir

BROADCAST_ROWS = 500_000
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps survive lost executors without computing it again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def map_texts(rows: DataFrame, function, schema) -> DataFrame:
    """``rows.mapInArrow`` for rows with long texts.

    Batches of thousands of such rows would fill an executor's memory several
    times over: in Spark's buffers, in the worker and on the way back.  So the
    session gets a small limit of bytes for each batch, unless it has its own.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_CONF, None) is None:
        conf.set(BATCH_CONF, BATCH_BYTES)
    return rows.mapInArrow(function, schema)


def small_side(df: DataFrame, rows: int, most: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the counted ``rows`` are at most ``most``; a
    larger table is left to a shuffled join."""
    return F.broadcast(df) if rows <= most else df


def row_hash(*cols: Column | str) -> Column:
    """A repeatable pseudo-random long for a row."""
    return F.xxhash64(*cols)


def labelled_sample(df: DataFrame, label: str, per_label: int, *keys: str) -> list:
    """Up to ``per_label`` rows of each of the 200 most frequent values of
    ``label``, chosen by a hash of ``keys``; repeatable.

    Counts come first, so only about ``2 * per_label`` rows of a value are
    ever sorted, however large the table is.
    """
    counts = dict(df.where(F.col(label).isNotNull()).groupBy(label).count()
                  .orderBy(F.desc("count"), label).limit(200).collect())
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for value, n in counts.items()
                           for x in (value, min(1.0, 2.0 * per_label / n + 50.0 / n))])
    draw = F.pmod(row_hash(F.lit(label), *keys), F.lit(1 << 30)) / float(1 << 30)
    rows = (df.withColumn("_draw", draw)
            .where(F.col("_draw") < F.coalesce(share[F.col(label)], F.lit(0.0)))
            .orderBy("_draw", *keys).collect())
    taken: dict = {}
    out = []
    for row in rows:
        taken[row[label]] = taken.get(row[label], 0) + 1
        if taken[row[label]] <= per_label:
            out.append(row)
    return out


