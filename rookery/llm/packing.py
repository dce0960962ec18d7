"""Sequences for training by power-of-two decomposition.

Each document is tokenised once and cut into pieces whose lengths are powers of
two: as many of the longest length as fit, then one for each binary digit of
the rest.  A piece is a sequence of its own, so no sequence crosses documents
and none needs padding.  Sequences of equal length form a bucket, from which a
trainer draws whole batches.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rookery.llm.tables import map_texts
from rookery.llm.textbytes import slices, text_buffers
from rookery.llm.word_automaton import cut_words
from rookery.sources.lake import read_table

LONGEST = 2048
END_ID = 1
CACHED_PIECES = 200_000
WORD_BYTES = 24
NO_RANK = np.int32((1 << 31) - 1)
PIECE_COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long"

PROBES = ("Probe.", "reading", "X", "Unbelievably!", "qzxv", "Übergröße", "garçon", 'A1b23,(c)-"D".', "4.56")
LATIN_WORD = r"^[a-zà-öø-ÿ]+$"
ID_LISTS = pa.list_(pa.uint32())
_BLANK = re.compile(r"[ \t\n\r]+")


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """``tokens`` as a sum of powers of two, none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself if it is printable, else the next unused one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)}


class WordMerger:
    """Byte-pair merges for many words at once, given the ``model`` part of a
    tokenizer's file.

    Words are rows of a matrix of token ids.  Each step merges every word's first
    pair of the lowest rank, until no word has a pair left.
    """

    def __init__(self, model: dict):
        vocabulary, letters = model["vocab"], _byte_letters()
        self._inner, self._last = (np.array([vocabulary[letters[b] + end] for b in range(256)], np.int64)
                                   for end in ("", model["end_of_word_suffix"] or ""))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(vocabulary[a] << 32) + vocabulary[b] for a, b in pairs], np.int64)
        self._made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._ranks]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], NO_RANK)

    def merge(self, words: pa.StringArray) -> pa.ListArray:
        """The token ids of each word; words have at least one letter."""
        offsets, body = text_buffers(words)
        sizes = np.diff(offsets)
        width = int(sizes.max(initial=0)) + 1
        table = np.full((len(words), width), -1, np.int64)
        table[np.arange(width) < sizes[:, None]] = self._inner[body]
        table[np.arange(len(words)), sizes - 1] = self._last[body[offsets[1:] - 1]]
        ids = table.reshape(-1)
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        ranks = np.full(table.shape, NO_RANK, np.int32)
        rank = ranks.reshape(-1)
        pairs = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        rank[pairs] = self._rank(ids[pairs], ids[pairs + 1])
        rows = np.arange(len(words))
        while len(rows):
            at = rows * width + ranks[rows].argmin(1)
            some = rank[at] < NO_RANK
            rows, at = rows[some], at[some]
            gone = after[at]
            ids[at], ids[gone], rank[gone] = self._made[rank[at]], -1, NO_RANK
            after[at] = following = after[gone]
            before[following] = at
            rank[at] = self._rank(ids[at], ids[following])
            rank[before[at]] = self._rank(ids[before[at]], ids[at])
        left = table >= 0
        return pa.ListArray.from_arrays(pa.array(np.append(0, left.sum(1).cumsum()), pa.int32()),
                                        pa.array(table[left].astype(np.uint32)))


class TokenBytes:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    Texts are cut into words, marks and digits; each distinct one is encoded once
    and remembered.  Latin words are merged many at a time by the tokenizer's
    rules.  A tokenizer that joins what is cut there, tells capitals from small
    letters or merges by other rules, which is tried out first, gets whole chunks
    between blanks instead.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._words, self._ids = pa.array([], pa.string()), pa.array([], ID_LISTS)
        model = json.loads(tokenizer_json)["model"]
        try:
            self._merger = WordMerger(model)
        except (KeyError, TypeError):
            self._direct = False
        else:
            self._direct = not model.get("ignore_merges") and all(
                self._merged(cut_words(pa.array([p]))[0]).flatten().equals(self._full([p]).flatten()) for p in PROBES)

    def _full(self, chunks: list[str]) -> pa.ListArray:
        return pa.array([code.ids for code in self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)],
                        ID_LISTS)

    def _merged(self, pieces: pa.StringArray) -> pa.ListArray:
        latin = pc.and_(pc.match_substring_regex(pieces, LATIN_WORD), pc.less_equal(pc.binary_length(pieces), WORD_BYTES))
        others = pieces.filter(pc.invert(latin)).to_pylist()
        order = np.argsort(~latin.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([self._merger.merge(pieces.filter(latin)), self._full(others)]).take(
            pa.array(np.argsort(order)))

    def _codes(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of all pieces.  When too many are remembered, only these stay."""
        place = pc.index_in(pieces, self._words)
        if place.null_count:
            unseen = pieces.filter(place.is_null())
            new = unseen.unique()
            known = len(self._words)
            self._words = pa.concat_arrays([self._words, new])
            self._ids = pa.concat_arrays([self._ids, self._merged(new) if self._direct else self._full(new.to_pylist())])
            place = pc.replace_with_mask(place, place.is_null(), pc.add(pc.index_in(unseen, new), pa.scalar(known, pa.int32())))
        codes = self._ids.take(place)
        if len(self._words) > CACHED_PIECES:
            used = place.unique()
            self._words, self._ids = self._words.take(used), self._ids.take(used)
        return codes

    def encode(self, texts: list[str] | pa.StringArray) -> list[bytes]:
        if isinstance(texts, list):
            texts = pa.array(texts, pa.string())
        if self._direct:
            pieces, bounds = cut_words(texts)
        else:
            chunks = [_BLANK.split(t or "") for t in texts.to_pylist()]
            pieces = pa.array([c for own in chunks for c in own], pa.string())
            bounds = np.cumsum([0, *map(len, chunks)])
        codes = self._codes(pieces)
        cuts = codes.offsets.to_numpy()[bounds].tolist()
        body = codes.values.to_numpy().astype("<u4", copy=False)
        return [body[a:b].tobytes() for a, b in itertools.pairwise(cuts)]


@functools.lru_cache(maxsize=1)
def token_bytes(tokenizer_json: str) -> TokenBytes:
    """The encoder of this process, which keeps its words from task to task."""
    return TokenBytes(tokenizer_json)


def _packer(tokenizer_json: str, end_id: int, longest: int):
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        tokens = token_bytes(tokenizer_json)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                codes = tokens.encode(part.column("text"))
                for doc_id, code in zip(part.column("doc_id").to_pylist(), codes, strict=True):
                    code += end
                    total, start = len(code) // 4, 0
                    for n in piece_lengths(total, longest):
                        rows.append((doc_id, start, n, code[4 * start:4 * (start + n)], total))
                        start += n
                columns = list(zip(*rows, strict=True))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.record_batch(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"])
    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID,
                   longest: int = LONGEST) -> DataFrame:
    """One row per sequence: its document, where it starts there, its length,
    its token ids (``ids``, little-endian unsigned 32-bit), the document's
    length in tokens with the closing ``end_id``, and ``sequence_id``.

    ``longest`` is a power of two.  A null or empty text gives one sequence
    with only ``end_id``.  Repeated rows are packed each on their own, and a
    null ``doc_id`` stays null.  Other columns are ignored.  The work is one
    pass over the texts without a shuffle.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return (map_texts(rows, _packer(tokenizer_json, end_id, longest), PIECE_COLUMNS)
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store the sequences as Parquet with a folder for each length."""
    pieces.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def packed_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every token of ``documents`` lies in the packed sequences."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.lit(0).cast("long").alias("offset"))
