"""Corpus operators against brute force, round trips and held-out texts.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rookery.llm import (
    fingerprints,
    languages,
    main_text,
    mixing,
    near_duplicates,
    nearest,
    packing,
    sharding,
    toxicity,
)
from rookery.llm.tables import map_texts

SCHEMA = "doc_id long, text string, lang string, source string, score int, key int"


def _docs(spark, rows):
    """Rows of (doc_id, text, source), with two columns whose names clash with
    names that the operators use."""
    return spark.createDataFrame([(i, t, "en", s, 1, 2) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = np.random.default_rng(1)
    words = [f"w{k}" for k in range(400)]
    base = rng.choice(words, 120).tolist()
    rows = [(1, None, "b"), (2, "", None), (3, "one two", "a"), (4, "One  two", "a"), (None, "no id", "a"),
            (5, " ".join(base), "b"), (6, " ".join(base), "b"), (7, "x " * 30000, "c")]
    for k in range(40):
        near = list(base)
        for at in rng.integers(0, 120, k % 5):
            near[at] = f"new{k}"
        rows.append((10 + k, " ".join(near), "b"))
        rows.append((100 + k, " ".join(rng.choice(words, 30 + k)), "é"))
    return _docs(spark, rows)


def _groups(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    name = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {k: new if v == old else v for k, v in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}


def test_groups_equal_all_pairs(odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect() if r["doc_id"] is not None]
    got = near_duplicates.near_duplicate_groups(odd_docs.where("doc_id is not null")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _groups(rows)


def test_repeated_and_no_rows_in_groups(odd_docs):
    twice = odd_docs.unionByName(odd_docs)
    assert near_duplicates.near_duplicate_groups(twice).count() == twice.count()
    assert near_duplicates.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_pieces_rebuild_the_tokens(odd_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    found: dict = {}
    for r in packing.pack_documents(odd_docs, file).orderBy("start").collect():
        assert r["length"] & (r["length"] - 1) == 0 and r["length"] <= 2048
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + bytes(r["ids"])
    for r in odd_docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(found[r["doc_id"]], "<u4").tolist() == ids


def test_token_bytes_of_awkward_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't STOP!? it's 3,14.", "Ünïcode ΣΑΣ straße…", "<|endoftext|> a.b,c", " x y\x1cz", "é ."]
    with open(file, encoding="utf-8") as f:
        got = packing.TokenBytes(f.read()).encode(texts)
    tokenizer = Tokenizer.from_file(file)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_merged_together_get_the_tokenizers_ids():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        merger = packing.WordMerger(json.load(f)["model"])
    letters = np.random.default_rng(3).choice(list("aaeeinorstthzéß"), (3000, 12))
    words = ["a", "aaaa", *("".join(row[:1 + k % 12]) for k, row in enumerate(letters))]
    tokenizer = Tokenizer.from_file(file)
    assert merger.merge(pa.array(words)).to_pylist() == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert merger.merge(pa.array([], pa.string())).to_pylist() == []


def test_long_texts_reach_workers_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    rows = spark.range(0, 300, 1, 1).selectExpr("repeat('word ', 20000) as text")
    found = [r["size"] for r in map_texts(rows, sizes, "size long").collect()]
    assert sum(found) >= 300 * 100_000 and max(found) < 6_000_000


def test_targets_stop_at_three_times_the_size():
    got = mixing.source_targets({"a": 100, "b": 1, "c": 10, None: 9})
    assert got["b"] == 3 and got["c"] == 30
    assert sum(got.values()) == pytest.approx(120) and got["a"] == pytest.approx(got[None] and 87 - got[None])


def test_mix_meets_its_targets(odd_docs):
    rows = mixing.mix_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(c["words"] for r in own for c in r["copies"]) - own[0]["target"]) < 1
        assert all(sum(c["words"] for c in r["copies"]) <= 3 * r["size"] for r in own)
    assert mixing.mix_documents(odd_docs.limit(0)).count() == 0


def test_quotas_add_up():
    quotas = np.array([1000, 30, 7])
    got = mixing.split_quotas(quotas, 8, np.random.default_rng(0))
    assert (got.sum(0) == quotas).all() and np.ptp(got.sum(1)) <= 3


def test_shards_are_gapless_and_even(odd_docs):
    rows = sharding.shard_documents(odd_docs.where("doc_id <> 7"), 4).collect()
    for shard in range(4):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    sizes = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(4)]
    assert max(sizes) < 1.15 * min(sizes)
    assert sharding.shard_documents(odd_docs.limit(0)).count() == 0


def test_equal_texts_share_a_shard_unless_they_fill_it(spark):
    rows = [(k, f"text {k} " * 20) for k in range(900)] + [(1000 + k, "copied words " * 15) for k in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.shard_documents(table, 4).collect()
    assert len({r["shard"] for r in found if r["doc_id"] >= 1000}) == 1
    sizes = [sum(r["size"] for r in found if r["shard"] == k) for k in range(4)]
    assert max(sizes) < 1.15 * min(sizes)


def test_edited_copies_are_joined_through_their_original(spark):
    rng = np.random.default_rng(8)
    words = [f"w{k}" for k in range(150)]
    rows = [(0, " ".join(words))]
    for k in range(1, 300):
        own = list(words)
        for place in rng.choice(150, 3, replace=False):
            own[place] = f"edit{rng.integers(40)}"
        rows.append((k, " ".join(own)))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(146)} for _, t in rows]
    parent = list(range(300))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(300):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert got == {k: root(k) for k in range(300)}


def test_languages_of_switching_text(spark):
    rng = np.random.default_rng(2)
    make = {"aa": ["kato", "kemi", "kolu", "kira"], "bb": ["zunder", "zilken", "zaft", "zoben"]}
    texts = [(" ".join(rng.choice(make[k], 40)), k) for k in ("aa", "bb") for _ in range(40)]
    model = languages.fit_languages([t for t, _ in texts], [k for _, k in texts])
    docs = _docs(spark, [(1, "kato kemi kolu", "s"), (2, "Zunder zaft. zoben!", "s"), (3, None, "s"), (4, "12 ?", "s"),
                         (5, "kato kemi kolu kira kato kemi zunder zilken", "s")])
    got = {r["doc_id"]: r for r in languages.identify_languages(docs, model).collect()}
    assert [got[k]["lang_pred"] for k in range(1, 6)] == ["aa", "bb", "und", "und", "aa"]
    assert got[1]["score"] > 0.9 and 0.4 < got[5]["score"] < 0.9


def test_toxic_words_raise_the_score(spark):
    rng = np.random.default_rng(3)
    plain = [f"wort{a}{b}" for a in "abcdef" for b in "ghijk"]
    def text(bad):
        return " ".join([*rng.choice(plain, 40), *["grobulous"] * bad, *rng.choice(plain, 10)])
    labels = [k % 2 for k in range(120)]
    model = toxicity.fit_toxicity(spark.createDataFrame([(y, text(2 * y)) for y in labels], "toxic int, text string"))
    docs = _docs(spark, [(1, text(2), "s"), (2, text(0), "s"), (3, None, "s")])
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert got[1] > 0.5 > got[2] and 0 <= got[3] <= 1
    assert toxicity.fit_toxicity(spark.createDataFrame([(0, "a")], "toxic int, text string")) == toxicity.ToxicityModel()


def test_toxic_words_at_the_end_of_long_texts_are_learned(spark):
    rows = [(k, "plain words go on here " * 1500 + ("grobulous grobulous" if k % 2 else "pleasant"), k % 2)
            for k in range(60)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert b" grobulous " in model.toxic and b" plain " in model.ordinary
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[k] > 0.5) == bool(y) for k, _, y in rows)


def test_language_runs_come_from_the_whole_text(spark):
    docs = spark.createDataFrame([(k, " ".join(map(str, range(5000)))) for k in range(20)], "doc_id long, text string")
    runs = [r.split() for row in docs.select(languages.text_runs("text", "doc_id")).collect() for r in row[0]]
    assert all(len(r) == languages.RUN_WORDS for r in runs)
    starts = [int(r[0]) for r in runs]
    assert min(starts) < 500 and max(starts) > 4400


def test_messages_of_many_languages_equal_those_in_blocks(monkeypatch):
    rng = np.random.default_rng(9)
    local, moves, first = rng.random((300, 5)) + 0.01, rng.random((5, 5)) + 0.01, rng.random(5) + 0.01
    opens = np.arange(300) % 70 == 0
    blocks = languages._messages(local, opens, first, moves)
    monkeypatch.setattr(languages, "FEW_LABELS", 1)
    assert np.allclose(blocks, languages._messages(local, opens, first, moves))


def test_fingerprints_of_equal_and_edited_texts(odd_docs):
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(odd_docs).collect()}
    assert len(got) == odd_docs.count()
    assert got[5]["fingerprint"] == got[6]["fingerprint"] and got[5]["near_next"] == 1.0
    assert got[6]["near_edited"] > 0 and got[1]["n_chars"] == 0


def test_every_row_has_a_fingerprint(spark):
    rows = [(1, "a b c d e f g h"), (1, "other words"), (None, "x"), (None, "y z"), (2, "the next text")]
    got = fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    edited = {t: hashlib.sha256(e.encode()).hexdigest() for t, e in (
        ("a b c d e f g h", "a b c d e f " + "the"), ("other words", "other wor" + "th"))}
    assert len(got) == 5 and {r["edited_sha256"] for r in got if r["doc_id"] == 1} == set(edited.values())


def test_page_text_without_boilerplate():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use the cookies of this site.</div>
      <article><h1>A &amp; B</h1><script>var a="</p>";</script><p>The cat   sat on
      the <b>mat</b>.<br>It was warm.</p><p>End.</p><div class="comments"><p>I like it and it is good.</p></div></article>
      <form><p>Send us your name</p></form><footer>&copy; the owner of the site</footer></body>"""
    assert main_text.main_text(page) == "A & B\nThe cat sat on the mat. It was warm.\nEnd."
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_page_text_inside_wrappers_with_boilerplate_names():
    text = "The cat sat on the mat and it was warm, so she stayed there for all of the day."
    comments = f'<div class="comments"><article><p>{"I like it and it is good. " * 9}</p></article></div>'
    for name in ("layout has-sidebar", "no-comments"):
        for inner in (f"<article><p>{text}</p></article>", f"<div><p>{text}</p></div>"):
            page = f'<nav><a href=x>Home</a></nav><div class="{name}">{inner}<div class="sidebar">Of the day</div></div>'
            assert main_text.main_text(page) == text
    assert main_text.main_text(f"<article><p>{text}</p></article>{comments}") == text
    assert main_text.main_text(f'<div class="has-sidebar"><article><p>{text}</p></article>{comments}</div>') == text


def test_page_text_without_known_stop_words():
    line = "Kissa istui matolla koko päivän, koska siellä oli lämmintä. "
    for text in (line * 3, line):
        page = f"<nav><a href=x>Koti</a></nav><div><h1>Kissa</h1><p>{text}</p></div><footer>Tekijä</footer>"
        assert main_text.main_text(page) == "Kissa\n" + text.strip()


def test_mixed_documents_stay_whole(spark):
    rows = [(k, f"line {k}\nand  more\n" * (k % 7 + 1), "ab"[k % 2]) for k in range(60)]
    docs = _docs(spark, rows)
    texts = {t for _, t, _ in rows}
    mixed = [r["text"] for r in mixing.mixed_texts(docs, mixing.mix_documents(docs)).collect()]
    words = sum(len(t.split()) for _, t, _ in rows)
    assert set(mixed) <= texts and abs(sum(len(t.split()) for t in mixed) - words) <= 2 * 28


def test_neighbours_equal_all_products(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(2600, 8))
    x[100:160] = x[100]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(9000, None), (9020, [0.0] * 8), (9040, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest.nearest_neighbours(table, table.where(F.col("vec_id") % 20 == 0)).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 2600, 20):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(got[q]) & set(np.lexsort((np.arange(2600), -score))[:20].tolist()))
        assert len(got[q]) == 20 and q not in got[q]
    assert hits >= 0.9 * 20 * 130 and set(got) == set(range(0, 2600, 20))


def test_tied_neighbours_are_ordered_by_id(spark):
    x = np.random.default_rng(6).integers(-1, 2, (900, 6)).astype(float)
    x[:, 0] += 2
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest.nearest_neighbours(table, table.where(F.col("vec_id") % 20 == 0)).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 900, 20):
        score = x @ x[q]
        best = [k for k in np.lexsort((np.arange(900), -score)).tolist() if k != q][:20]
        assert got[q] == [(k, score[k]) for k in best]


def test_lists_read_for_evenly_spread_vectors():
    x = np.random.default_rng(5).normal(size=(20000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    centroids = nearest.balanced_centroids(np.c_[x, np.zeros(len(x))], 200)
    home = np.argmin((centroids ** 2).sum(1) - 2 * x @ centroids[:, :-1].T, axis=1)
    lists = nearest.lists_to_read(x[:50], centroids, np.bincount(home, minlength=200))
    hits = sum(np.isin(home[np.argsort(-(x @ x[q]))[:21]], lists[q]).sum() for q in range(50))
    assert hits >= 0.98 * 21 * 50


def test_held_out_fold_is_a_checksum(spark):
    rows = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", toxicity.held_out(5, 0).alias("x")).collect()
    assert all(r["x"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)


@pytest.mark.parametrize("page", [
    '<p>x</p><a title="' + " ".join(f'"w{k}"' for k in range(5000)), "<a href=x " * 20_000,
    "<article>" + "<p>short</p><p>" + "the text of a page is in the article " * 3 + "</p>" * 20_000,
    "<article>" + ("<p>short</p><p>" + "the text of a page is in the article " * 3 + "</p>") * 10_000])
def test_broken_and_long_pages_finish(page):
    started = time.monotonic()
    main_text.main_text(page)
    assert time.monotonic() - started < 10
