"""I-Match fingerprints that survive edits, in Spark's own functions.

Terms that very few or very many documents hold say little about a text, so
only terms within a band of document frequency (the lexicon) count.  A text's
distinct lexicon terms are sorted and hashed once for each of several random
subsets of the lexicon; two texts are as alike as the share of subsets with
equal hashes.

A subset holds the terms whose hashes begin with the same bits as a random
point; each further bit halves it.  A text uses the smallest subset around each
point that still holds one of its terms, so short and long texts alike
are hashed on a term or two per subset, and an edit changes only some hashes.

The lexicon has at most (mean distinct terms per text) / ``RAREST`` terms,
whatever the number of documents.  It is kept as a fixed-size bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.tables import stored
from rookery.sources.lake import read_table

RAREST = 0.0005
COMMONEST = 0.05
SUBSETS = 16
BITMAP_LONGS = 1 << 17
NO_ID = -(1 << 63)

MARKS = r'\t\n\r.,;:!?()[]|"*#$-'
TERMS = ("array_distinct(transform(split(translate(lower({text}), '" + MARKS + "', '" + " " * 19 + "'), ' '),"
         " w -> xxhash64(w)))")
POSITIVE = (1 << 62) - 1


def _bound(value: str, name: str, body: str) -> str:
    """``body`` with ``value`` computed once and called ``name`` in it."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def lexicon(texts: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> DataFrame:
    """One row with ``bits``: an array of longs in which the bit of each term
    is set that occurs in enough, but not too many, of the ``text`` values."""
    total = texts.count()
    terms = texts.select(F.explode(F.expr(TERMS.format(text="text"))).alias("term")).groupBy("term").count()
    chosen = terms.where((F.col("count") >= max(2, rarest * total)) & (F.col("count") <= max(3, commonest * total)))
    spot = F.pmod("term", F.lit(BITMAP_LONGS * 64))
    words = chosen.groupBy((spot / 64).cast("long").alias("id")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(term, {BITMAP_LONGS * 64}) % 64 as int))")).alias("word"))
    every = texts.sparkSession.range(BITMAP_LONGS).join(words, "id", "left")
    return every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word")))).alias(
        "all")).select(F.col("all.word").alias("bits"))


def fingerprint(text: str, bits: str, subsets: int = SUBSETS) -> Column:
    """The subset hashes of the column named ``text``.  A text without lexicon
    terms is hashed on all its terms."""
    known = (f"filter(terms, t -> (shiftright(element_at({bits}, cast(shiftright(pmod(t, {BITMAP_LONGS * 64}), 6)"
             " as int) + 1), cast(t & 63 as int)) & 1) = 1)")
    kept = _bound(TERMS.format(text=text), "terms",
                  _bound(known, "lexical", "sort_array(if(size(lexical) = 0, terms, lexical))"))
    subset = _bound("length(bin(array_min(xs)))", "width", "xxhash64(filter(xs, x -> x < shiftleft(1L, width)), c)")
    distances = f"transform(ts, t -> (t ^ c) & {POSITIVE}L)"
    points = f"transform(sequence(1, {subsets}), j -> xxhash64(j))"
    return F.expr(_bound(kept, "ts", f"transform({points}, c -> {_bound(distances, 'xs', subset)})"))


def likeness(a: str, b: str) -> Column:
    """The share of equal subset hashes."""
    same = f"aggregate(zip_with({a}, {b}, (x, y) -> if(x = y, 1, 0)), 0, (n, x) -> n + x)"
    return F.expr(f"{same} / cast(size({a}) as double)")


def followers(ids: DataFrame) -> DataFrame:
    """``(key, next_key)``: each key's successor in ascending order, and the
    first after the last.  Keys are ranged over partitions and only one row
    per partition is looked at as a whole."""
    ranged = stored(ids.distinct().repartitionByRange("key").withColumn("part", F.spark_partition_id()))
    ends = ranged.groupBy("part").agg(F.min("key").alias("low"))
    after = ends.select("part", F.lead("low").over(Window.orderBy("part")).alias("low"))
    first = ends.agg(F.min("low")).first()[0]
    inside = F.lead("key").over(Window.partitionBy("part").orderBy("key"))
    return ranged.withColumn("next", inside).join(F.broadcast(after), "part").select(
        "key", F.coalesce("next", "low", F.lit(first)).alias("next_key"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited copy and of the next text.

    The edited copy has its last quarter replaced by the beginning of the next
    document's text, in ascending ``doc_id``.  One row for each given row; rows
    that share a ``doc_id`` have the same next document, and of several next
    texts with one ``doc_id`` the smallest counts.  Null texts are empty; a null
    ``doc_id`` comes first; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    bits = lexicon(texts)
    bits = stored(bits)
    links = stored(followers(texts.select("key")).join(
        texts.groupBy("key").agg((F.floor(F.max(F.char_length("text")) / 4)).alias("quarter")), "key"))
    marked = texts.withColumn("bits", bits.scalar()).withColumn("print", fingerprint("text", "bits"))
    heads = (marked.join(links.select(F.col("key").alias("for"), F.col("next_key").alias("key"), "quarter"), "key")
             .select(F.col("for").alias("key"), F.expr("left(text, cast(quarter as int))").alias("head"),
                     F.col("print").alias("next_print"))
             .groupBy("key").agg(F.min(F.struct("head", "next_print")).alias("next")).select("key", "next.*"))
    n_chars = F.char_length("text").cast("long")
    edited = (marked.select("key", "text", "print").join(heads, "key")
              .withColumn("n_chars", n_chars)
              .withColumn("edited", F.concat(F.expr("left(text, cast(n_chars - floor(n_chars / 4) as int))"),
                                              F.expr("left(head, cast(floor(n_chars / 4) as int))")))
              .withColumn("bits", bits.scalar())
              .withColumn("edited_print", fingerprint("edited", "bits")))
    text_of = "array_join(transform({}, x -> lpad(lower(hex(x)), 16, '0')), '')"
    return edited.select(
        F.when(F.col("key") != NO_ID, F.col("key")).alias("doc_id"), "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.expr(text_of.format("print")).alias("fingerprint"),
        F.expr(text_of.format("edited_print")).alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of ``documents`` and how well they survive an edit."""
    return edited_fingerprints(read_table(spark, root, "documents"))
