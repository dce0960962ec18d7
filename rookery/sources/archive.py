"""The PGN archive: lines of export files, whole game records, landed text.

The archive arrives as a table of text lines ``(line_id, file_name, line)``.
A game record is the run of lines from an ``[Event `` line up to the next
one in the same file.  Assigning each line to its record is an as-of lookup
(the last record start at or before the line), done here without sending a
whole file to one task: lines are cut into fixed ``line_id`` buckets, the
lookup runs inside each ``(file, bucket)``, and a per-bucket table (one row
per bucket) carries the open record into the next bucket.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.session import checkpoint_dir

RECORD_START = "[Event "
DEFAULT_BUCKET_LINES = 1 << 20
# An archive can hold many small files, and each rename waits for the file system.
RENAMING_THREADS = 16


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return and a leading byte-order mark."""
    text = F.regexp_replace(F.regexp_replace("line", r"\r$", ""), r"^\uFEFF", "")
    return lines.select("file_name", "line_id", text.alias("line"))


def game_records(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Whole game records: ``file_name, first_line_id, line_count, record_text``.

    Lines before a file's first ``[Event `` line belong to no record.  The
    text is the record's lines joined by ``\\n`` without trailing blank
    lines.  The result does not depend on how the input is split.
    """
    clean = (clean_lines(lines)
             .withColumn("_start", F.when(F.col("line").startswith(RECORD_START), F.col("line_id")))
             .withColumn("_bucket", F.floor(F.col("line_id") / F.lit(bucket_lines))))
    in_bucket = (Window.partitionBy("file_name", "_bucket").orderBy("line_id")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = clean.withColumn("_own", F.max("_start").over(in_bucket))

    bucket_last = local.groupBy("file_name", "_bucket").agg(F.max("_start").alias("_last"))
    earlier = (Window.partitionBy("file_name").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = bucket_last.select("file_name", "_bucket",
                                 F.max("_last").over(earlier).alias("_carried"))

    assigned = (local.join(carried, ["file_name", "_bucket"], "inner")
                .select("file_name", "line_id", "line",
                        F.coalesce("_own", "_carried").alias("first_line_id"))
                .filter(F.col("first_line_id").isNotNull()))

    grouped = assigned.groupBy("file_name", "first_line_id").agg(
        F.array_sort(F.collect_list(F.struct("line_id", "line"))).alias("_lines"))
    text = F.array_join(F.transform("_lines", lambda l: l["line"]), "\n")
    return grouped.select(
        "file_name", "first_line_id",
        F.size("_lines").cast("int").alias("line_count"),
        F.regexp_replace(text, r"\n[ \t\n]*\z", "").alias("record_text"),
    )


def land_raw_archive(lines: DataFrame, target: str) -> DataFrame:
    """Write each export file as one text file ``target/<file_name>``: its
    lines unchanged (a trailing carriage return or byte-order mark stays) in
    ``line_id`` order, each ended by a line feed.  The target folder is
    replaced as a whole.  Returns, per file, the lines read back from the
    landed file next to the source line count.  They are read before the file
    gets its final name, since Spark skips names that start with ``_`` or ``.``.

    A text file has one writer, so each export file is written by one task;
    different files are written in parallel.
    """
    spark = lines.sparkSession
    staged = (lines.select(F.col("file_name").alias("_landed"), "line_id", "line")
              .repartition("_landed")
              .sortWithinPartitions("_landed", "line_id"))
    staged.select("_landed", "line").write.mode("overwrite").partitionBy("_landed").text(target)
    checkpoint_dir(spark)
    read_back = (spark.read.schema("value string, _landed string").option("lineSep", "\n").text(target)
                 .groupBy(F.col("_landed").alias("file_name")).agg(F.count("value").alias("lines")).checkpoint())
    _flatten_partition_folders(spark, target, "_landed")

    source = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("source_lines"))
    joined = source.join(read_back, ["file_name"], "left")
    lines_read = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    return joined.select("file_name", lines_read.alias("lines"),
                         F.col("source_lines").cast("bigint"),
                         (lines_read == F.col("source_lines")).alias("matched"))


def _flatten_partition_folders(spark: SparkSession, target: str, column: str) -> None:
    """Move each ``column=<value>/part-*`` file written in this run to
    ``target/<value>`` and remove the emptied folder and Spark's marker."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    marker = f"{column}="

    def flatten(status) -> None:
        path = status.getPath()
        name = path.getName()
        if not status.isDirectory():
            if name == "_SUCCESS":
                fs.delete(path, False)
            return
        if not name.startswith(marker):
            return
        parts = [p for p in (s.getPath() for s in fs.listStatus(path)) if p.getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one landed part for {name}, found {len(parts)}")
        dest = hadoop_path(root, unescape(name[len(marker):]))
        fs.mkdirs(dest.getParent())
        if not fs.rename(parts[0], dest):
            raise RuntimeError(f"could not land {dest}")
        fs.delete(path, True)

    with ThreadPoolExecutor(RENAMING_THREADS) as pool:
        list(pool.map(flatten, fs.listStatus(root)))


# The same records stated in SQL (DuckDB dialect) over the view pgn_lines:
# each line belongs to the latest record start at or before it in its file.
GAME_RECORDS_SQL = r"""
WITH cleaned AS (
  SELECT file_name, line_id,
         regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS line
  FROM pgn_lines
), owned AS (
  SELECT *, max(CASE WHEN starts_with(line, '[Event ') THEN line_id END)
              OVER (PARTITION BY file_name ORDER BY line_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_line_id
  FROM cleaned
)
SELECT file_name, first_line_id, CAST(count(*) AS INTEGER) AS line_count,
       regexp_replace(string_agg(line, chr(10) ORDER BY line_id), '(\n[ \t]*)+$', '') AS record_text
FROM owned
WHERE first_line_id IS NOT NULL
GROUP BY file_name, first_line_id
"""
