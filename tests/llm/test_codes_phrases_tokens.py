"""Vector codes, collocations and automaton encoding against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rookery.llm import collocations, vector_codes, word_automaton


def _codes(rows):
    """Codes, errors and codebooks in plain whole-number Python."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    wide = len(kept[0][1]) // 8
    parts = [[v[p * wide:(p + 1) * wide] for _, v, _ in kept] for p in range(8)]
    books = [part[:16] for part in parts]

    def assign(p):
        return [min((sum((a - b) ** 2 for a, b in zip(x, entry)), e) for e, entry in enumerate(books[p])) for x in parts[p]]

    for _ in range(6):
        for p in range(8):
            groups = defaultdict(list)
            for x, (_, e) in zip(parts[p], assign(p)):
                groups[e].append(x)
            books[p] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else entry
                        for e, entry in enumerate(books[p])]
    found = [assign(p) for p in range(8)]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    errors = [sum(f[k][0] for f in found) for k in range(len(kept))]
    labels = Counter()
    for (_, _, label), error in zip(kept, errors):
        labels[label] += error
    return {i: ("".join(f"{f[k][1]:02x}" for f in found), errors[k], labels[label], digest)
            for k, (i, _, label) in enumerate(kept)}


@pytest.mark.parametrize("count", [0, 5, 300])
def test_vector_codes(spark, tmp_path, count):
    rng = np.random.default_rng(3)
    # Few distinct values give ties between entries; some rows are unusable.
    rows = [(i, (rng.integers(-3, 4, 16) / 8).tolist(), None if i % 7 == 0 else i % 3) for i in range(count)]
    rows += [(1000, None, 1), (1001, [math.nan] * 16, 1), (1002, [None] + [0.5] * 15, 1),
             (1003, [math.inf] * 16, 1), (1004, [], 1)] if count else []
    spark.createDataFrame([(*r, 9, 9) for r in rows], "vec_id long, embedding array<double>, label int, error int, part int"
                          ).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes.embedding_codes(spark, str(tmp_path)).collect()}
    assert got == (_codes(rows) if count else {})


def test_products_are_exact():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-2 ** 28, 2 ** 28, (40, 8)), rng.integers(-2 ** 28, 2 ** 28, (9, 8))
    assert (vector_codes.exact_products(a, b) == a.astype(object) @ b.T.astype(object)).all()


def _phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = {}
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * found[q]}
        ranked = []
        for p, a in found.items():
            score, _, left, right = min((10 ** 6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]])
                                        for k in range(1, len(p)))
            ranked += [(-score, -a, " ".join(p).encode(), left, right)] if p not in inside else []
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, total[lang], -score)
    return out


def test_collocations(spark, monkeypatch):
    # Small limits make the containers burst and the runs spill.
    monkeypatch.setattr(collocations, "BURST", 5)
    monkeypatch.setattr(collocations, "HELD_PHRASES", 200)
    rng = random.Random(5)
    words = ["New", "york", "CITY", "é", "É", "a'b", "x y", "the", "of"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\r\n", ","])
                     for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(300)]
    rows += [(None, "en"), ("", "fr"), ("one two three", "fr"), ("same same " * 3000, "en")]
    docs = spark.createDataFrame([(t, lang, 1, "g") for t, lang in rows], "text string, lang string, n int, group string")
    got = collocations.top_phrases(docs, "lang", 10, 40).collect()
    assert {(r["group"], r["rank"]): tuple(r)[2:] for r in got} == _phrases(rows, 10, 40)
    assert collocations.top_phrases(docs.limit(0), "lang").count() == 0


def test_trie_keeps_counts_when_it_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 3)
    rng = np.random.default_rng(6)
    trie, want = collocations.PhraseTrie(), Counter()
    got = Counter()
    for _ in range(20):
        first, rest = rng.integers(1, 5, 50), (rng.integers(0, 4, 50) << 32) + rng.integers(0, 3, 50)
        want.update(zip(first.tolist(), rest.tolist(), strict=True))
        trie.add(first, rest)
        for head, rests, counts in trie.take(10):
            for r, n in zip(rests.tolist(), counts.tolist(), strict=True):
                got[head, r] += n
    for head, rests, counts in trie.take(0):
        got.update({(head, r): n for r, n in zip(rests.tolist(), counts.tolist(), strict=True)})
    assert got == want and trie.size == 0


PIECES = ["don't", "'s", "'S", "D'", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "É", "H̱", "ß", "İ", "Σ", "×", "=",
          "̸", ".", "...", "(", '"', "-", "5", "12", "a", "Hello", "World", " ", " ", "\x0b", "\x85", " ", "\n",
          "\r\n", "中文", "한", "²", "_", "|", ">", "`", "😀", "​", "À", "Þ", "K", "\x00", "l’été"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_tokenizer(spark, tokenizer_file):
    rng = random.Random(7)
    rows = [(i, "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25)))) for i in range(3000)]
    rows += [(None, "no id"), (1, "twice"), (-1, None), (-2, ""), (-3, "x" * 100_000)]
    docs = spark.createDataFrame([(*r, "i", "w") for r in rows], "doc_id long, text string, ids string, word string")
    lexicon = word_automaton.learn_lexicon(docs, tokenizer_file, 500)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    apart = word_automaton.decode_documents(
        word_automaton.encode_documents(docs, tokenizer_file, lexicon), tokenizer_file)
    for found in (apart, word_automaton.encode_and_decode(docs, tokenizer_file, lexicon)):
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    none = docs.limit(0)
    assert word_automaton.encode_and_decode(
        none, tokenizer_file, word_automaton.learn_lexicon(none, tokenizer_file)).count() == 0


def test_long_texts_are_encoded_in_small_batches(spark, tokenizer_file, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"ids": pa.array([[batch.nbytes]], pa.list_(pa.int32()))})

    monkeypatch.setattr(word_automaton, "_encoder", lambda *_: sizes)
    docs = spark.newSession().range(0, 300, 1, 1).selectExpr("repeat('word ', 20000) as text")
    found = [r["ids"][0] for r in word_automaton.encode_documents(docs, tokenizer_file, "", ()).collect()]
    assert sum(found) >= 300 * 100_000 and max(found) < 6_000_000


@pytest.mark.parametrize("held", [3, 40, 10_000])
def test_word_counts_add_up_however_few_are_held(monkeypatch, held):
    rng = random.Random(held)
    texts = [" ".join(f"{rng.choice('abcdefgh')}{rng.choice('xyz')}" for _ in range(30)) for _ in range(200)]
    monkeypatch.setattr(word_automaton, "HELD_WORDS", held)
    got = Counter()
    for counts in word_automaton._word_counts(
            pa.record_batch({"text": [*texts[k:k + 10], None, "w" * 65]}) for k in range(0, 200, 10)):
        for word, n in zip(*counts.to_pydict().values(), strict=True):
            got[word] += n
    assert got == Counter(" ".join(texts).split())
    assert not list(word_automaton._word_counts([]))


def test_automaton_is_minimal_and_finds_its_words(tmp_path):
    words = sorted({a + b for a in ("", "un", "re") for b in ("do", "doing", "tie", "tied", "ties")}, key=str.encode)
    parts = word_automaton.compile_automaton([w.encode() for w in words])
    starts = {w[:k] for w in words for k in range(len(w) + 1)}
    assert len(parts["ends"]) == len({frozenset(w[len(s):] for w in words if w.startswith(s)) for s in starts})
    path = tmp_path / "lexicon.arrow"
    path.write_bytes(word_automaton.Lexicon.packed(words, pa.array([[k] for k in range(len(words))], pa.list_(pa.int32()))))
    found = word_automaton.Lexicon(str(path)).find(pa.array([*words, "", "u", "undone", "zz"]))
    assert found.tolist() == [*range(len(words)), -1, -1, -1, -1]
