"""Stored intermediate layers, rebuilt only when their sources change.

Bronze is the expensive step (regex tokenising of every game); reports read
it instead of re-parsing.  A layer is written once under the output folder
in a location named after the fingerprint of its source tables (path,
size and modification time), so a changed source gets a new layer and an
unchanged one is read back as it is.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rookery.session import output_path
from rookery.sources.lake import read_layer, write_layer


# Raise this when a layer's rows change for the same source.
LAYER_VERSION = 3
SCHEMA_FILE = "_schema.json"


def _located(spark: SparkSession, path: str):
    """``path`` for Hadoop and the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    parts = []
    for path in paths:
        hpath, fs = _located(spark, path)
        summary = fs.getContentSummary(hpath)
        parts.append(f"{fs.makeQualified(hpath).toString()}|{summary.getLength()}|"
                     f"{summary.getFileCount()}|{fs.getFileStatus(hpath).getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:20]


def _stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema written beside a finished layer; None if there is no layer."""
    hpath, fs = _located(spark, f"{path}/{SCHEMA_FILE}")
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return StructType.fromJson(json.loads(text))


def _store_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    hpath, fs = _located(spark, f"{path}/{SCHEMA_FILE}")
    stream = fs.create(hpath)
    stream.write(bytearray(schema.json(), "utf-8"))
    stream.close()


def materialized(spark: SparkSession, name: str, sources: Sequence[str],
                 build: Callable[[], DataFrame], partition_by: Sequence[str] = (),
                 spread_by: Sequence[str] = ()) -> DataFrame:
    """Read layer ``name`` built from ``sources``; build and write it first
    (partitioned by ``partition_by``) if no layer exists for the sources'
    current fingerprint.  A stored layer is never rewritten in place, so
    DataFrames reading it stay valid.  Its schema, written last, also keeps the
    order and types of partition columns, so nothing is planned to read it."""
    path = output_path(spark, "layers", f"v{LAYER_VERSION}", name, _fingerprint(spark, sources))
    schema = _stored_schema(spark, path)
    if schema is None:
        df = build()
        schema = df.schema
        write_layer(df, path, partition_by, spread_by)
        _store_schema(spark, path, schema)
    return read_layer(spark, path, schema).select(*schema.names)
