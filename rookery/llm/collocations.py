"""Phrases whose words occur together far more often than apart.

Exact counts of all short phrases of a corpus need far more room than the few
phrases that repeat, so the texts are read three times.  Two passes sum 32-bit
hashes: first of words and of pairs of neighbours, then of those triples whose
pairs are frequent.  Hashes that reach the least frequency become bit maps of
bounded size.  The last pass counts the phrases found there, word for word, in a
trie of word ids: under the first word lies a hash container for the rest, which
bursts into one container for each second word when it grows large.  When a trie
holds too many phrases, its largest subtrees are set aside as arrays, which the
task merges before it sends them on.

Most frequent phrases occur in most tasks, so each pass sends its counts in sorted
blocks, one for each part of the hashes, instead of a row for each phrase.  Spark
brings the blocks of a part together, opens them and sums there.

A clash of hashes or a full bit map only lets more phrases into the trie; counts
stay exact.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.tables import map_texts, small_side, stored
from rookery.llm.textbytes import mix, slices, text_buffers, word_hashes
from rookery.sources.lake import read_table

LEAST = 10
KEPT_SHARE = 50
TOP = 2000
BURST = 20_000
HELD_PHRASES = 400_000
HELD_ASIDE = 1_500_000
HELD_HASHES = 2_000_000
PARTS_PER_PARTITION = 4
MOST_BITS = 1 << 28
UNKNOWN = "und"

_WORD, _BLANK, _BREAK = range(3)
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOW = (1 << 32) - 1


def cut_phrases(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of ``texts``, A-Z lower-cased; the text each one is in; and
    whether the next word follows it in the same piece."""
    offsets, body = text_buffers(texts)
    kind = _KIND[body]
    inside = kind == _WORD
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(body)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    count = np.cumsum(inside, dtype=np.int32)
    places = np.append(count[starts] - 1, count[-1:]).astype(np.int32)
    body = body[inside]
    body[(body >= 65) & (body <= 90)] += 32
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(body)) if len(
        starts) else pa.array([], pa.string())
    text = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(kind == _BREAK, dtype=np.int32)[starts] if len(starts) else starts
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    return words.dictionary_encode(), text, joined


class _Words:
    """The words of some texts with the hashes of the phrases they begin.

    ``one``, ``two`` and ``three`` tell where a phrase of that many words begins
    that can be frequent, as far as the bit maps found so far show.
    """

    def __init__(self, part: pa.RecordBatch, maps: list[np.ndarray]):
        words, text, joined = cut_phrases(part.column("text"))
        groups = part.column("group").dictionary_encode()
        self.words, self.codes = words.dictionary, words.indices.to_numpy()
        self.groups, self.group = groups.dictionary, groups.indices.to_numpy()[text]
        single = mix(_word_codes(self.words)[self.codes] + _word_codes(self.groups)[self.group])
        pair = mix(single * np.uint64(3) + _next(single))
        self.hashes = [(h >> np.uint64(32)).astype(np.uint32) for h in (
            single, pair, mix(pair * np.uint64(5) + _next(_next(single))))]
        self.one, self.two = np.ones(len(joined), bool), joined
        if maps:
            self.one = _is_set(maps[0], self.hashes[0])
            self.two = joined & self.one & _next(self.one) & _is_set(maps[0], self.hashes[1])
        self.three = self.two & _next(self.two)
        if maps[1:]:
            self.three &= _is_set(maps[1], self.hashes[2])


def _next(values: np.ndarray) -> np.ndarray:
    """Each place's following value, 0 at the end."""
    return np.append(values[1:], np.zeros(min(1, len(values)), values.dtype))


def _word_codes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash for each word, the same in every task."""
    hashes, bounds = word_hashes(words)
    out = np.zeros(len(words), np.uint64)
    some = np.diff(bounds) > 0
    out[some] = np.add.reduceat(hashes, bounds[:-1][some]) if some.any() else 0
    return out


def _blocks(part: np.ndarray, values: pa.Array, n: np.ndarray) -> list[pa.Array]:
    """The distinct values of ``part``, and for each the lists of its ``values`` and
    of their counts ``n``.  Equal counts lie together, which compresses well."""
    by = np.lexsort((n, part))
    part = part[by]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    bounds = pa.array(np.append(starts, len(part)), pa.int32())
    return [pa.array(part[starts], pa.int32()), *[
        pa.ListArray.from_arrays(bounds, column) for column in (values.take(pa.array(by)), pa.array(n[by]))]]


def _hash_counts(maps: list[np.ndarray], parts: int):
    """Counts of the hashes that the next bit map is made of."""
    def summed(held):
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch(_blocks((keys.astype(np.int64) * parts) >> 32, pa.array(keys.view(np.int32)),
                                       n.astype(np.int32)), ["part", "keys", "n"])

    def count(batches):
        held = []
        for batch in batches:
            for part in slices(batch, "text"):
                found = _Words(part, maps)
                held += [found.hashes[2][found.three]] if maps else [found.hashes[0], found.hashes[1][found.two]]
                if sum(map(len, held)) > HELD_HASHES:
                    yield summed(held)
                    held = []
        if held:
            yield summed(held)
    return count


def _parts(rows: DataFrame) -> int:
    return PARTS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _frequent_bits(rows: DataFrame, maps: list[np.ndarray], least: int) -> np.ndarray:
    """A bit map of the hashes that occur at least ``least`` times: about 16
    bits for each, ``MOST_BITS`` at most."""
    blocks = map_texts(rows, _hash_counts(maps, _parts(rows)), "part int, keys array<int>, n array<int>")
    counts = blocks.repartition("part").selectExpr("part", "inline(arrays_zip(keys, n)) as (key, n)").groupBy(
        "part", "key").agg(F.sum("n").alias("n"))
    frequent = stored(counts.where(F.col("n") >= least).select("key"))
    size = min(MOST_BITS, 1 << max(10, (16 * frequent.count()).bit_length()))
    filled = (frequent.groupBy(F.shiftright(F.col("key").bitwiseAND(size - 1), 6).alias("place"))
              .agg(F.bit_or(F.expr("shiftleft(1L, key & 63)")).alias("bits")).toArrow())
    bits = np.zeros(size // 64, np.int64)
    bits[filled["place"].to_numpy()] = filled["bits"].to_numpy()
    return bits.view(np.uint64)


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint32(64 * len(bits) - 1)
    return (bits[at >> np.uint32(6)] >> (at & np.uint32(63)).astype(np.uint64) & np.uint64(1)).astype(bool)


class PhraseTrie:
    """Counts of phrases, given as a first id and a number for the rest."""

    def __init__(self):
        self.boxes: dict[int, Counter | PhraseTrie] = {}
        self.size = 0

    def add(self, first: np.ndarray, rest: np.ndarray) -> None:
        if not len(first):
            return
        order = np.argsort(first, kind="stable")
        first, tails = first[order], rest[order].tolist()
        cuts = np.flatnonzero(np.diff(first, prepend=-1)).tolist()
        for head, a, b in zip(first[cuts].tolist(), cuts, [*cuts[1:], len(first)], strict=True):
            box = self.boxes.setdefault(head, Counter())
            self.size -= _size(box)
            if isinstance(box, PhraseTrie):
                part = rest[order[a:b]]
                box.add(part >> 32, part & _LOW)
            else:
                box.update(tails[a:b])
                if len(box) > BURST:
                    self.boxes[head] = box = _burst(box)
            self.size += _size(box)

    def take(self, most: int):
        """Remove the largest subtrees until ``most`` phrases are left, and give
        each as ``(first, rests, counts)``."""
        for head in sorted(self.boxes, key=lambda h: -_size(self.boxes[h])):
            if self.size <= most:
                break
            box = self.boxes.pop(head)
            self.size -= _size(box)
            yield head, *_flat(box)


def _size(box) -> int:
    return box.size if isinstance(box, PhraseTrie) else len(box)


def _burst(box: Counter) -> PhraseTrie:
    node = PhraseTrie()
    for rest, n in box.items():
        node.boxes.setdefault(rest >> 32, Counter())[rest & _LOW] = n
    node.size = len(box)
    return node


def _flat(box) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(box, Counter):
        return np.fromiter(box.keys(), np.int64, len(box)), np.fromiter(box.values(), np.int64, len(box))
    parts = [((head << 32) + rests, counts) for head, inner in box.boxes.items() for rests, counts in [_flat(inner)]]
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


class _PhraseCounter:
    """One task's tries, one for each group, the ids of the words in them, and the
    phrases set aside."""

    def __init__(self):
        self.ids: dict[str, int] = {}
        self.tries: dict[str, PhraseTrie] = {}
        self.totals: Counter = Counter()
        self.aside: dict[str, list] = {}
        self.held = 0

    def add(self, found: _Words) -> None:
        seen = np.unique(found.codes[found.one])
        own = np.zeros(len(found.words), np.int64)
        own[seen] = [self.ids.setdefault(w, len(self.ids) + 1) for w in found.words.take(pa.array(seen)).to_pylist()]
        ids = np.append(own[found.codes], [0, 0])
        for g, name in enumerate(found.groups.to_pylist()):
            mine = found.group == g
            self.totals[name] += int(mine.sum())
            one, two, three = (np.flatnonzero(begins & mine) for begins in (found.one, found.two, found.three))
            self.tries.setdefault(name, PhraseTrie()).add(
                np.concatenate([ids[one], ids[two], ids[three]]),
                np.concatenate([one * 0, ids[two + 1] << 32, (ids[three + 1] << 32) + ids[three + 2]]))

    def size(self) -> int:
        return sum(t.size for t in self.tries.values())

    def set_aside(self, most: int) -> None:
        """Take whole subtrees out of the tries, until each holds ``most``."""
        for name, trie in self.tries.items():
            found = list(trie.take(most))
            if found:
                first = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                self.aside.setdefault(name, []).append((first, *(np.concatenate([f[k] for f in found]) for k in (1, 2))))
                self.held += len(first)

    def blocks(self, parts: int):
        """The phrases set aside, summed and in order, as one text for each part."""
        words = pa.array(["", *self.ids], pa.string())
        order = pc.sort_indices(words)
        place = np.empty(len(words), np.int64)
        place[order.to_numpy()] = np.arange(len(words))
        words = words.take(order)
        codes = _word_codes(words)
        for name, runs in self.aside.items():
            first, rest, n = (np.concatenate([r[k] for r in runs]) for k in range(3))
            first, second = place[first], place[rest >> 32]
            part = (mix(codes[first] * np.uint64(3) + codes[second]) >> np.uint64(32)).astype(np.int64) * parts >> 32
            head, tail = (part << 32) + first, (second << 32) + place[rest & _LOW]
            by = np.lexsort((tail, head))
            head, tail = head[by], tail[by]
            new = np.flatnonzero((np.diff(head, prepend=-1) != 0) | (np.diff(tail, prepend=-1) != 0))
            n, head, tail = np.add.reduceat(n[by], new), head[new], tail[new]
            phrases = pc.binary_join_element_wise(
                *[words.take(pa.array(k)) for k in (head & _LOW, tail >> 32, tail & _LOW)], " ")
            part, phrases, n = _blocks(head >> 32, phrases, n)
            yield pa.record_batch([part, pa.repeat(pa.scalar(name, pa.string()), len(part)), pc.binary_join(phrases, "\n"), n],
                                  ["part", "group", "phrases", "n"])
        self.aside, self.held = {}, 0


def _phrase_counts(maps: list[np.ndarray], parts: int):
    def count(batches):
        counter = _PhraseCounter()
        for batch in batches:
            for part in slices(batch, "text"):
                counter.add(_Words(part, maps))
                if counter.size() > HELD_PHRASES:
                    counter.set_aside(HELD_PHRASES // 4 // len(counter.tries))
                if counter.held > HELD_ASIDE:
                    yield from counter.blocks(parts)
        counter.set_aside(0)
        yield from counter.blocks(parts)
        names = list(counter.totals)
        yield pa.record_batch([pa.array([0] * len(names), pa.int32()), pa.array(names, pa.string()),
                               pa.array(["  "] * len(names), pa.string()),
                               pa.array([[counter.totals[k]] for k in names], pa.list_(pa.int64()))],
                              ["part", "group", "phrases", "n"])
    return count


def count_phrases(docs: DataFrame, group: str, least: int = LEAST) -> DataFrame:
    """``group, a, b, c, n``: how often each phrase of one to three words occurs
    within a piece of text, if at least ``least`` times.  Missing words are
    empty; the row without words holds the number of all words of the group.

    Pieces end at sentence marks and line ends.  Null texts count as empty, and
    rows without a group form one of their own, ``UNKNOWN``.
    """
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(group).cast("string"), F.lit(UNKNOWN)).alias("group"))
    maps = [_frequent_bits(rows, [], least)]
    maps.append(_frequent_bits(rows, maps, least))
    blocks = map_texts(rows, _phrase_counts(maps, _parts(rows)), "part int, group string, phrases string, n array<long>")
    counts = blocks.repartition("part").selectExpr(
        "part", "group", "inline(arrays_zip(split(phrases, '\n'), n)) as (phrase, n)").groupBy(
        "part", "group", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "  "))
    words = F.split("phrase", " ")
    return stored(counts.select("group", *[words[k].alias(name) for k, name in enumerate("abc")], "n"))


def score_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two and three words with ``score``, a million times ``n * n /
    (l * r)`` at the cut where this is lowest, and ``l`` and ``r``, the
    frequencies of the parts there; the earlier cut wins a tie.  Products are
    decimals of 38 digits, so they stay exact beyond 64 bits.
    """
    size = counts.count()
    parts = counts.select(*[F.col(k).alias(f"_{k}") for k in ("group", "a", "b", "c", "n")])
    cuts = counts.where("b <> ''").withColumn("k", F.explode(F.expr("if(c = '', array(1), array(1, 2))")))
    for side, first, second in (("l", "a", "if(k = 1, '', b)"), ("r", "if(k = 1, b, c)", "if(k = 1, c, '')")):
        cuts = cuts.join(small_side(parts, size), (F.col("group") == F.col("_group")) & (
            F.expr(first) == F.col("_a")) & (F.expr(second) == F.col("_b")) & (F.col("_c") == "")).withColumn(
            side, F.col("_n")).drop("_group", "_a", "_b", "_c", "_n")
    exact = "cast({} as decimal(19,0))".format
    score = F.expr(f"cast(cast(1000000 * {exact('n')} * {exact('n')} as decimal(38,0)) div "
                   f"cast({exact('l')} * {exact('r')} as decimal(38,0)) as long)")
    return (cuts.groupBy("group", "a", "b", "c", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("group", "a", "b", "c", "n", "cut.l", "cut.r", "cut.score"))


def drop_parts(phrases: DataFrame, share: int = KEPT_SHARE) -> DataFrame:
    """Leave out pairs that lie in a phrase of three words at least ``share``
    percent as frequent."""
    longer = (phrases.where("c <> ''").select("group", "n", F.explode(F.expr(
        "array(struct(a, b), struct(b as a, c as b))")).alias("pair"))
        .groupBy(F.col("group").alias("_group"), F.col("pair.a").alias("_a"), F.col("pair.b").alias("_b"))
        .agg(F.max("n").alias("_n")))
    return phrases.join(longer, (F.col("group") == F.col("_group")) & (F.col("a") == F.col("_a")) & (
        F.col("b") == F.col("_b")) & (F.col("c") == "") & (100 * F.col("_n") >= share * F.col("n")), "left_anti")


def top_phrases(docs: DataFrame, group: str, least: int = LEAST, top: int = TOP) -> DataFrame:
    """Each group's ``top`` collocations: ``group, rank, phrase``, its frequency
    ``a``, those of its parts ``l`` and ``r``, the group's number of words
    ``n``, and ``score``.  Ties go to the more frequent phrase, then to the
    first in byte order.  Groups without such phrases have no rows.
    """
    counts = count_phrases(docs, group, least)
    words = counts.where("a = ''").select(F.col("group").alias("_group"), F.col("n").alias("words"))
    phrases = drop_parts(stored(score_phrases(counts))).select("group", F.rtrim(F.concat_ws(" ", "a", "b", "c")).alias(
        "phrase"), F.col("n").alias("a"), "l", "r", "score")
    best = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(words), (F.col("group") == F.col("_group"))).select(
        "group", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language of ``documents``."""
    return top_phrases(read_table(spark, root, "documents"), "lang").withColumnRenamed("group", "lang")
