"""Raw documents to packed training sequences, one stored stage at a time.

``STAGES`` lists the stages in order.  Each is a function of ``(spark, docs,
root)``; what it returns is written as Parquet and read again as the next
stage's documents.

``doc_id`` may be null or repeated, so from the language stage to the mix each
row is told apart by a stored ``row_key``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import languages, mixing, near_duplicates, packing, toxicity
from rookery.llm.tables import stored
from rookery.session import fresh_path
from rookery.sources.lake import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SURE_LANGUAGE = 0.3


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_key``, stored if it is new, so that it stays
    the same each time the rows are read."""
    if "row_key" in docs.columns:
        return docs
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents scored below the toxicity threshold."""
    model = toxicity.learn_toxicity(docs, read_table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model, COLUMNS).where(
        F.col("score") < toxicity.THRESHOLD).select(COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those in which no language has a
    share of ``SURE_LANGUAGE``; fill in missing languages and number the rows."""
    found = languages.identify_languages(docs, languages.learn_languages(docs), COLUMNS)
    return found.where((F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= SURE_LANGUAGE)).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS, F.monotonically_increasing_id().alias("row_key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first row of each group of near duplicates."""
    docs = with_row_key(docs)
    groups = near_duplicates.near_duplicate_groups(docs.select(F.col("row_key").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key"))
    return docs.join(first, "row_key", "left_semi").select(*COLUMNS, "row_key")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its target asks."""
    keyed = with_row_key(docs).withColumnsRenamed({"doc_id": "own_id", "row_key": "doc_id"})
    mixed = mixing.mixed_texts(keyed, mixing.mix_documents(keyed))
    return mixed.drop("doc_id").withColumnRenamed("own_id", "doc_id").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise and cut the documents into sequences, with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over ``documents``; each result is stored under the
    session's output folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
