"""Language identification with a linear-chain conditional random field.

Every word of a text is labelled.  A word's features are its byte trigrams, its
first and last letters (affixes) and the word itself (a learned lexicon); the
transitions between labels are learned too, from training sequences that switch
language in the middle.  Forward-backward gives each word's label
probabilities, also in texts that mix languages.  A document's language is the
one with the largest expected share of its letters.

The chain of a whole batch is worked through at once: it is cut into blocks,
the blocks' transfer matrices are multiplied, and exact messages are then
passed on inside all blocks together.  With more than ``FEW_LABELS`` languages
these matrices would fill the memory, so the words are taken one after another.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.llm.tables import labelled_sample, map_texts
from rookery.llm.textbytes import mix, slices, text_buffers
from rookery.llm.toxicity import held_out
from rookery.sources.lake import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 16
BLOCK = 64
TEXTS_PER_LANGUAGE = 400
RUNS_PER_TEXT = 8
RUN_WORDS = 60
FEW_LABELS = 32
SEQUENCES = 6_000
PASSES = 6
BATCH_SEQUENCES = 300
SLICE_BYTES = 1 << 19

_FOLD = np.zeros(256, np.uint64)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Labels, feature weights ``(BUCKETS, labels)``, and log potentials of
    the first label and of each transition."""

    labels: tuple[str, ...]
    weights: np.ndarray
    first: np.ndarray
    moves: np.ndarray


def _bucket(*codes: np.ndarray, kind: int) -> np.ndarray:
    x = np.full(len(codes[0]), kind, np.uint64)
    for c in codes:
        x = (x << np.uint64(8)) + c
    return (mix(x) % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class Words:
    """The words of several texts: their features and lengths."""

    grams: np.ndarray
    starts: np.ndarray
    whole: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray


def find_words(texts: pa.Array) -> Words:
    """Words are runs of ASCII letters and non-ASCII bytes."""
    offsets, body = text_buffers(texts)
    spots = offsets + np.arange(len(offsets))
    codes = np.zeros(len(body) + len(offsets) + 3, np.uint64)
    places = np.arange(len(body)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + 1
    codes[places] = _FOLD[body]
    inside = codes > 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    at = np.flatnonzero(inside)
    grams = _bucket(codes[at - 1], codes[at], codes[at + 1], kind=1)
    firsts = np.searchsorted(at, starts)
    if len(starts):
        factor = mix(np.arange(1, int((ends - starts).max()) + 1, dtype=np.uint64)) | np.uint64(1)
        inner = at - np.repeat(starts, ends - starts)
        lexicon = (mix(np.add.reduceat(codes[at] * factor[inner], firsts)) % np.uint64(BUCKETS)).astype(np.int32)
    else:
        lexicon = np.zeros(0, np.int32)
    prefix = _bucket(codes[starts], codes[starts + 1], codes[starts + 2] * inside[starts + 1], kind=2)
    before = np.maximum(ends - 3, starts)
    suffix = _bucket(codes[before], codes[np.maximum(ends - 2, starts)], codes[ends - 1], kind=3)
    return Words(grams, firsts, np.stack([lexicon, prefix, suffix], 1) if len(starts) else
                 np.zeros((0, 3), np.int32), ends - starts, np.searchsorted(starts, spots + 1))


def _potentials(words: Words, weights: np.ndarray) -> np.ndarray:
    if not len(words.starts):
        return np.zeros((0, weights.shape[1]))
    score = np.add.reduceat(weights[words.grams], words.starts, axis=0) + weights[words.whole].sum(1)
    score = score.astype(np.float64)
    return np.exp(np.clip(score - score.max(1, keepdims=True), -60, 0)) + 1e-30


def _messages(local: np.ndarray, opens: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward messages ``m[t] ~ local[t] * (m[t-1] @ moves)``, each of sum 1;
    where ``opens``, ``m[t] ~ local[t] * first``."""
    count, labels = local.shape
    size = BLOCK if labels <= FEW_LABELS else count
    blocks = -(-count // size)
    padded = np.ones((blocks * size, labels))
    padded[:count] = local
    fresh = np.zeros(blocks * size, bool)
    fresh[:count] = opens
    padded, fresh = padded.reshape(blocks, size, labels), fresh.reshape(blocks, size)
    transfer = np.broadcast_to(np.eye(labels), (blocks, labels, labels))
    restart = np.broadcast_to(first, (blocks, labels, labels))
    for k in range(size if blocks > 1 else 0):
        step = np.where(fresh[:, k, None, None], restart, transfer @ moves) * padded[:, None, k]
        transfer = step / step.sum((1, 2), keepdims=True)
    entry = np.empty((blocks, labels))
    state = np.full(labels, 1 / labels)
    for b in range(blocks):
        entry[b] = state
        state = state @ transfer[b]
        state = state / state.sum()
    out = np.empty_like(padded)
    for k in range(size):
        entry = np.where(fresh[:, k, None], first, entry @ moves) * padded[:, k]
        entry /= entry.sum(1, keepdims=True)
        out[:, k] = entry
    return out.reshape(-1, labels)[:count]


def word_labels(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(probabilities, forward, backward)`` for every word."""
    local = _potentials(words, model.weights)
    if not len(local):
        return local, local, local
    opens = np.zeros(len(local), bool)
    opens[words.bounds[:-1][words.bounds[:-1] < words.bounds[1:]]] = True
    closes = np.zeros(len(local), bool)
    closes[words.bounds[1:][words.bounds[:-1] < words.bounds[1:]] - 1] = True
    moves = np.exp(model.moves)
    ahead = _messages(local, opens, np.exp(model.first), moves)
    back = _messages(local[::-1], closes[::-1], np.ones(local.shape[1]), moves.T)[::-1]
    both = ahead * back / local
    return both / both.sum(1, keepdims=True), ahead, back


def _switching_sequences(texts: list[str], labels: list[int], rng: np.random.Generator):
    """Texts joined from runs of one to three sources, with a label per run."""
    split = [(t.split(), k) for t, k in zip(texts, labels, strict=True) if t.split()]
    by_label: dict[int, list] = {}
    for words, k in split:
        by_label.setdefault(k, []).append(words)
    kinds = sorted(by_label)
    for _ in range(SEQUENCES):
        runs = []
        for _ in range(int(rng.integers(1, 4))):
            k = kinds[int(rng.integers(len(kinds)))]
            words = by_label[k][int(rng.integers(len(by_label[k])))]
            start = int(rng.integers(max(1, len(words) - 10)))
            runs.append((" ".join(words[start:start + int(rng.integers(2, 30))]), k))
        yield runs


def fit_languages(texts: list[str], languages: list[str], seed: int = 7) -> LanguageModel:
    """Maximise the likelihood of the labels of switching sequences by
    gradient steps with a step size for each weight."""
    names = tuple(sorted(set(languages)))
    size = len(names)
    model = LanguageModel(names, np.zeros((BUCKETS, size), np.float32), np.zeros(size), np.zeros((size, size)))
    if size < 2:
        return model
    rng = np.random.default_rng(seed)
    sequences = list(_switching_sequences(texts, [names.index(x) for x in languages], rng))
    squares = [np.full(x.shape, 1e-2) for x in (model.weights, model.first, model.moves)]
    for turn in range(PASSES * (SEQUENCES // BATCH_SEQUENCES)):
        at = turn * BATCH_SEQUENCES % SEQUENCES
        runs = [r for seq in sequences[at:at + BATCH_SEQUENCES] for r in seq]
        lengths = [len(seq) for seq in sequences[at:at + BATCH_SEQUENCES]]
        words = find_words(pa.array([r[0] for r in runs]))
        truth = np.repeat([r[1] for r in runs], np.diff(words.bounds))
        words.bounds = words.bounds[np.r_[0, np.cumsum(lengths)]]
        if not len(truth):
            continue
        chance, ahead, back = word_labels(words, model)
        gap = -chance
        gap[np.arange(len(truth)), truth] += 1
        counts = np.diff(np.append(words.starts, len(words.grams)))
        features = np.concatenate([words.grams, words.whole.T.ravel()])
        owners = np.concatenate([np.repeat(np.arange(len(truth)), counts), np.tile(np.arange(len(truth)), 3)])
        slope = np.stack([np.bincount(features, gap[owners, k], BUCKETS) for k in range(size)], 1)
        heads = np.zeros(len(truth), bool)
        heads[words.bounds[:-1][words.bounds[:-1] < words.bounds[1:]]] = True
        later = np.flatnonzero(~heads)
        pair = ahead[later - 1][:, :, None] * np.exp(model.moves) * back[later][:, None, :]
        pair /= pair.sum((1, 2), keepdims=True)
        steps = -pair.sum(0)
        np.add.at(steps, (truth[later - 1], truth[later]), 1)
        for value, change, square in zip((model.weights, model.first, model.moves),
                                         (slope, gap[heads].sum(0), steps), squares, strict=True):
            change = change / len(lengths)
            square += change ** 2
            value += (0.3 * change / np.sqrt(square)).astype(value.dtype)
    return model


def _labeller(model: LanguageModel, keep: list[str]):
    def label(batches):
        names = np.array([*model.labels, UNDETERMINED], object)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = find_words(part.column("text"))
                chance, _, _ = word_labels(words, model)
                total = np.zeros((len(words.letters) + 1, len(model.labels)))
                np.cumsum(chance * words.letters[:, None], axis=0, out=total[1:])
                share = total[words.bounds[1:]] - total[words.bounds[:-1]]
                weight = share.sum(1)
                best = np.where(weight > 0, share.argmax(1), len(model.labels))
                score = np.where(weight > 0, share.max(1) / np.maximum(weight, 1e-9), 0.0).clip(0, 1)
                known = np.array(part.column("_has_letter").to_pylist(), bool)
                yield pa.record_batch({
                    **{c: part.column(c) for c in keep},
                    "lang_pred": pa.array(names[np.where(known, best, len(model.labels))], pa.string()),
                    "score": pa.array(np.where(known, score, 0.0))})
    return label


def identify_languages(docs: DataFrame, model: LanguageModel | None,
                       keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row with ``lang_pred`` and ``score``, from
    its whole text.

    ``score`` is the expected share of the text's letters in that language.
    Null texts and texts without a letter are ``und`` with score 0, as is every
    text when there was nothing to learn from.  Repeated rows get equal
    results; columns not kept are ignored.
    """
    if model is None:
        return docs.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(*dict.fromkeys([*keep, "text"]),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_has_letter"))
    schema = T.StructType([*docs.select(*keep).schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return map_texts(rows, _labeller(model, list(keep)), schema)


def text_runs(text: str, key: str) -> Column:
    """``RUNS_PER_TEXT`` runs of up to ``RUN_WORDS`` words from places all over the
    column ``text``, drawn by a hash of the column ``key``."""
    place = f"cast(pmod(xxhash64({key}, j), greatest(size(words) - {RUN_WORDS} + 1, 1)) as int) + 1"
    runs = f"transform(sequence(1, {RUNS_PER_TEXT}), j -> array_join(slice(words, {place}, {RUN_WORDS}), ' '))"
    return F.expr(f"element_at(transform(array(split(trim({text}), '[ \\t\\n\\r]+')), words -> {runs}), 1)")


def learn_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on runs of words drawn from the whole of up to ``per_language`` texts of
    each language in ``lang``."""
    rows = labelled_sample(docs.where("text is not null and lang is not null").select(
        "doc_id", "lang", text_runs("text", "doc_id").alias("runs")), "lang", per_language, "doc_id")
    pairs = [(run, r["lang"]) for r in rows for run in r["runs"]]
    return fit_languages([run for run, _ in pairs], [lang for _, lang in pairs]) if pairs else None


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; the
    other third is marked as held out."""
    docs = read_table(spark, root, "documents")
    model = learn_languages(docs.where(~held_out(3, 1)))
    return identify_languages(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
