"""Byte-pair encoding of whole corpora through a compiled word lexicon.

A tokenizer spends most of its time merging the same words again and again.
Here the corpus's most frequent words are encoded once and compiled into a
minimal acyclic transducer: words share prefixes and suffixes, and the numbers
on the arcs of a word's path add up to its place in the table of token ids.  The
automaton is one file, which every worker process maps into memory.  Words that
it doesn't hold are merged by the tokenizer itself, so ids are always exact.

A text is cut only where the tokenizer's own rules part it whatever stands
around: at blanks, between letters, digits and plain marks.  Everything else,
such as apostrophes, other scripts or special tokens, stays in one piece with
its neighbours.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rookery.llm.tables import map_texts, stored
from rookery.llm.textbytes import slices, text_buffers
from rookery.session import fresh_path
from rookery.sources.lake import read_table

LEXICON_WORDS = 100_000
HELD_WORDS = 200_000
MERGED_AT_ONCE = 2000
DECODED_AT_ONCE = 200

_OTHER, _BLANK, _LETTER, _MARK, _DIGIT = range(5)
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t\n\r")] = _BLANK
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[list(b'.,;:!?-()"')] = _MARK
_KIND[list(b"0123456789")] = _DIGIT


def cut_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """``(words, bounds)``: the pieces of text ``i`` are
    ``words[bounds[i]:bounds[i + 1]]``.  Pieces of Latin letters are lower-cased,
    as the tokenizer would do; others stay as they are."""
    offsets, body = text_buffers(texts)
    if not len(body):
        return pa.array([], pa.string()), np.zeros(len(offsets), np.int64)
    kind, low = _KIND[body], body.copy()
    low[(body >= 65) & (body <= 90)] += 32
    accents = np.flatnonzero(body == 0xC3)
    tails = body[accents + 1]
    letters = (tails != 0x97) & (tails != 0xB7)
    kind[accents[letters]] = kind[accents[letters] + 1] = _LETTER
    low[accents[letters & (tails < 0x9F)] + 1] += 32
    before = np.roll(kind, 1)
    before[offsets[:-1][offsets[:-1] < len(body)]] = _BLANK
    part = (kind != before) & (kind != _OTHER) & (before != _OTHER) | (kind == _DIGIT) & (before == _DIGIT)
    inside = kind != _BLANK
    starts = np.flatnonzero(inside & (part | (before == _BLANK)))
    places = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, np.count_nonzero(inside)).astype(np.int32)
    kept = low[inside]
    if len(starts) and (kind == _OTHER).any():
        mixed = np.repeat(np.add.reduceat(kind[inside] == _OTHER, places[:-1]) > 0, np.diff(places))
        kept[mixed] = body[inside][mixed]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(kept))
    return words, np.searchsorted(starts, offsets)


def compile_automaton(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal acyclic automaton of sorted, distinct ``words``.

    ``arcs`` holds ``256 * state + byte`` in order, ``goes_to`` the states they
    lead to and ``adds`` what they add to the word's place among the words;
    ``ends`` tells in which states a word ends.  The last state is the start.
    """
    states: dict[tuple, int] = {}
    path: list[list] = [[False]]
    last = b""
    for word in [*words, b""]:
        same = len(os.path.commonprefix([last, word]))
        while len(path) > same + 1:
            done = tuple(path.pop())
            path[-1].append((last[len(path) - 1], states.setdefault(done, len(states))))
        path += [[False] for _ in word[same:]]
        if word:
            path[-1][0] = True
        last = word
    states[tuple(path[0])] = len(states)
    below = np.zeros(len(states), np.int64)
    arcs = []
    for (end, *steps), state in states.items():
        place = int(end)
        for byte, to in steps:
            arcs.append((256 * state + byte, to, place))
            place += below[to]
        below[state] = place
    table = np.array(arcs, np.int64).reshape(-1, 3)
    return {"arcs": table[:, 0], "goes_to": table[:, 1], "adds": table[:, 2],
            "ends": np.array([end for end, *_ in states])}


class Lexicon:
    """Words with their token ids, read from a memory-mapped file."""

    def __init__(self, path: str):
        table = pa.ipc.open_file(pa.memory_map(path)).read_all()
        column = {name: table.column(name).chunk(0).values for name in table.column_names}
        self.ids = column.pop("ids")
        self._ends = column.pop("ends").to_numpy(zero_copy_only=False)
        self._arcs, self._goes_to, self._adds = (column[k].to_numpy() for k in ("arcs", "goes_to", "adds"))

    @staticmethod
    def packed(words: list[str], ids: pa.ListArray) -> bytes:
        """The file's content for ``words`` in order of their UTF-8 bytes."""
        parts = compile_automaton([w.encode() for w in words])
        columns = {k: pa.array(v) for k, v in parts.items()} | {"ids": ids}
        batch = pa.record_batch([pa.ListArray.from_arrays([0, len(c)], c) for c in columns.values()], list(columns))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as file:
            file.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def find(self, words: pa.StringArray) -> np.ndarray:
        """The place of each word in ``ids``, -1 for unknown words."""
        offsets, body = text_buffers(words)
        place = np.full(len(words), -1)
        left = np.flatnonzero(np.diff(offsets) > 0) if len(self._arcs) else np.zeros(0, np.int64)
        state, total = np.full(len(left), len(self._ends) - 1), np.zeros(len(left), np.int64)
        step = 0
        while len(left):
            arc = 256 * state + body[offsets[left] + step]
            at = np.minimum(np.searchsorted(self._arcs, arc), len(self._arcs) - 1)
            known = self._arcs[at] == arc
            left, at, total = left[known], at[known], total[known]
            state, total = self._goes_to[at], total + self._adds[at]
            step += 1
            over = offsets[left + 1] - offsets[left] == step
            ended = over & self._ends[state]
            place[left[ended]] = total[ended]
            left, state, total = left[~over], state[~over], total[~over]
        return place


def _word_counts(batches):
    """Counts of a task's words, summed in Arrow tables, where a word takes only
    its bytes, and sent on whenever many are held."""
    held, rows, most = [], 0, HELD_WORDS

    def summed() -> pa.Table:
        sums = pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("n", "sum")])
        return sums.select(["word", "n_sum"]).rename_columns(["word", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            words, numbers = cut_words(part.column("text"))[0].value_counts().flatten()
            short = pc.less_equal(pc.binary_length(words), 64)
            held.append(pa.table({"word": words.filter(short), "n": numbers.filter(short)}))
            rows += held[-1].num_rows
            if rows > most:
                held = [summed()]
                rows = held[0].num_rows
                if rows > HELD_WORDS:
                    yield from held[0].to_batches()
                    held, rows = [], 0
                most = rows + HELD_WORDS
    if held:
        yield from summed().to_batches()


def learn_lexicon(docs: DataFrame, tokenizer_file: str, most: int = LEXICON_WORDS) -> str:
    """Count the words of all texts, compile the frequent ones, ``most`` at most,
    into a file in the shared folder, send it to all executors and return its name.

    The lexicon's size only changes how fast texts are encoded, never the ids.
    """
    counts = stored(map_texts(docs.select("text"), _word_counts, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where("n > 1"))
    least, held = 2, 0
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        held += r["words"]
        if held > most:
            least = r["n"] + 1
            break
    frequent = counts.where(F.col("n") >= least).select("word").toArrow().column("word").to_pylist()
    words = sorted(frequent, key=str.encode)
    tokenizer = _load_tokenizer(_read_text(tokenizer_file))
    return _share_file(docs.sparkSession, Lexicon.packed(words, _merged(tokenizer, words)))


def _share_file(spark: SparkSession, content: bytes) -> str:
    name = f"{uuid.uuid4().hex}.arrow"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(os.path.join(fresh_path(spark, "lexicons"), name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(files.makeQualified(path).toString())
    return name


@lru_cache(maxsize=1)
def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer, built once in each process for all steps and tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _merged(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Token ids of each word, merged by the tokenizer in small groups, since its
    results take far more room than the ids."""
    parts = [pa.array([code.ids for code in tokenizer.encode_batch_fast(
        words[start:start + MERGED_AT_ONCE], add_special_tokens=False)], pa.list_(pa.int32()))
        for start in range(0, len(words), MERGED_AT_ONCE)]
    return pa.concat_arrays([*parts, pa.array([], pa.list_(pa.int32()))])


def _encoder(tokenizer_json: str, lexicon_name: str):
    def encode(batches):
        tokenizer, lexicon = _load_tokenizer(tokenizer_json), Lexicon(SparkFiles.get(lexicon_name))
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = cut_words(part.column("text"))
                coded = words.dictionary_encode()
                place = lexicon.find(coded.dictionary)
                new = place < 0
                unseen = _merged(tokenizer, coded.dictionary.filter(pa.array(new)).to_pylist())
                ids = pa.concat_arrays([lexicon.ids.take(pa.array(place[~new])), unseen])
                order = np.empty(len(place), np.int64)
                order[np.flatnonzero(~new)] = np.arange(len(place) - len(unseen))
                order[np.flatnonzero(new)] = np.arange(len(place) - len(unseen), len(place))
                found = ids.take(pa.array(order[coded.indices.to_numpy()]))
                lists = pa.ListArray.from_arrays(found.offsets.take(pa.array(bounds)), found.values)
                yield pa.record_batch([*part.columns[:-1], lists], names=[*part.schema.names[:-1], "ids"])
    return encode


def _decoder(tokenizer_json: str):
    def decode(batches):
        tokenizer = _load_tokenizer(tokenizer_json)
        tokens = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_AT_ONCE):
                part = batch.slice(start, DECODED_AT_ONCE)
                ids = part.column("ids")
                if tokenizer.decoder is None:
                    shown = pa.ListArray.from_arrays(
                        pc.subtract(ids.offsets, ids.offsets[0]), tokens.take(ids.flatten()))
                    texts = pc.binary_join(shown, " ")
                else:
                    texts = pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
                yield pa.record_batch([*part.columns, texts], names=[*batch.schema.names, "decoded"])
    return decode


def _read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_file: str, lexicon_name: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``ids``, the token ids of its
    whole ``text`` without special tokens around it; none for a null or empty
    text.  Repeated rows are encoded each on their own.

    The tokenizer must lower-case, drop white space and part letters, digits and
    other marks, as CLIP-like vocabularies with word ends do.
    """
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    schema = docs.select(*keep, F.array(F.lit(0)).alias("ids")).schema
    return map_texts(rows, _encoder(_read_text(tokenizer_file), lexicon_name), schema)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``ids``, special tokens
    included."""
    schema = encoded.withColumn("decoded", F.lit("")).schema
    return map_texts(encoded, _decoder(_read_text(tokenizer_file)), schema)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, lexicon_name: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """What ``decode_documents`` gives for ``encode_documents``, in one pass of
    the same worker processes."""
    tokenizer_json = _read_text(tokenizer_file)
    encode, decode = _encoder(tokenizer_json, lexicon_name), _decoder(tokenizer_json)
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    schema = docs.select(*keep, F.array(F.lit(0)).alias("ids"), F.lit("").alias("decoded")).schema
    return map_texts(rows, lambda batches: decode(encode(batches)), schema)


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens of every whole text of ``documents``, with digests of
    its ids and of the text decoded from them."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, root, "documents")
    decoded = encode_and_decode(docs, file, learn_lexicon(docs, file))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
