"""Operators on texts against brute force, on small odd corpora made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from quarry.llm import byte_pair, contamination, passages, quality, simhash, suffixes, toxicity

SCHEMA = "doc_id long, text string, key string, n long"


@pytest.fixture(scope="module")
def corpus():
    """Copies, shared passages, repeats, null and empty texts, and a null id."""
    dice = random.Random(3)
    word = lambda: "".join(dice.choice("abcdeé") for _ in range(dice.randint(1, 6)))
    passage = " ".join(word() for _ in range(70))
    texts = [" ".join(word() for _ in range(dice.randint(1, 160))) for _ in range(30)]
    texts += [f"{word()} {passage}\n{word()}" for _ in range(6)] + [texts[3], texts[3] + " x"]
    texts += [None, "", " \n", "a " * 130, "a" * 250, "ab" * 150, passage]
    return list(enumerate(texts)) + [(None, passage + " end")]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    # The extra columns have names that the operators use within.
    return spark.createDataFrame([(i, t, "k", 1) for i, t in corpus], SCHEMA)


def _order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))


def test_repeated_passages(corpus, docs):
    first, want = {}, {}
    for i, text in corpus:
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) != i:
                gone[k:k + 50] = True
        want[i] = (len(words), int(gone.sum()),
                   b" ".join(w for w, g in zip(words, gone) if not g).decode())
    got = passages.remove_repeats(docs, own_spacing=False).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert len(got) == len(corpus)
    spaced = passages.remove_repeats(docs, carry=("key",)).where("n_removed = 0").collect()
    texts = dict(corpus)
    assert all(r.text == (texts[r.doc_id] or "") and r.key == "k" for r in spaced)


def test_repeated_strings(corpus, docs):
    seen, want = set(), {}
    for i, text in corpus:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0
        want[i] = (len(data), int(gone.sum()), spans, np.frombuffer(data, "u1")[~gone].tobytes())
    got = suffixes.remove_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_suffix_order():
    texts = [b"ab", b"a", b"", b"b", b"ab", b"aab"]
    assert [texts[i] for i in suffixes.suffix_order(texts)] == sorted(texts)


def test_near_duplicates(corpus, docs):
    got = simhash.near_duplicates(docs).collect()
    prints = np.array([r.fingerprint for r in got]).astype(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= simhash.MAX_BITS
    last = 1 << 62
    label = np.array([last if r.id is None else r.id for r in got])
    while (lower := np.where(near, label, last).min(1)).tolist() != label.tolist():
        label = lower
    assert [last if r.component is None else r.component for r in got] == label.tolist()
    assert len(got) == len(corpus)


def test_masks_cover_every_small_difference():
    masks, dice = simhash.covering_masks(4), random.Random(5)
    for _ in range(2000):
        difference = sum(1 << i for i in dice.sample(range(64), 4))
        assert any(m & difference == 0 for m in masks)


def test_encoding_joins_and_round_trip(corpus, docs):
    ranks = byte_pair.vocabulary()
    encoder, dice = byte_pair.PairEncoder(ranks), random.Random(7)
    for letters in ("a", "ab", "the rinatg", "=-", "éèàß"):
        for size in (1, 9, 40, 300):
            data = "".join(dice.choice(letters) for _ in range(size)).encode()
            assert encoder.encode(data) == encoder.merge(data)
    rows = byte_pair.decode(byte_pair.encode(docs, ranks), ranks).collect()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)


def test_contained_items(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame([
        (1, f"{'x y z ' * 400}({item.upper()}) {'v w ' * 300}", "", 1), (2, item[:40], "", 1),
        (3, "so hello there", "", 1), (4, None, "", 1), (None, item, "", 1), (1, item, "", 1)],
        SCHEMA)
    items = spark.createDataFrame([(7, item), (8, "Hello there"), (9, None), (10, "!")],
                                  "item_id long, text string")
    got = contamination.contained_items(docs, items).collect()
    assert sorted((r.id, r.item, r.contained) for r in got) == [(1, 7, 1.0), (3, 8, 1.0)]
    assert contamination.contained_items(docs, items.where("item_id > 8")).count() == 0


def test_quality_and_toxicity(spark, docs):
    """Made-up texts: shouting is junk, and an invented insult marks the toxic ones."""
    dice = random.Random(11)
    language = ["".join(dice.choice("aeioutnrs") for _ in range(5)) for _ in range(200)]
    rows, labels = [], []
    for i in range(600):
        words = dice.choices(language, k=40)
        grade = i % 3
        if grade == 0:
            words = [w.upper() + "!!" for w in words]
        if grade == 1:
            words[dice.randrange(40)] = "blorkhead"
        rows.append((i, " ".join(words), "", 1))
        labels.append((i, grade, int(grade == 1)))
    texts = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, grade int, toxic int")
    learn, held = known.where("doc_id < 400"), 400
    rated = quality.rate(texts, quality.fit(texts, learn)).where(f"doc_id >= {held}").collect()
    assert np.mean([(r.tail[0] >= 0.5) == (r.doc_id % 3 > 0) for r in rated]) > 0.97
    assert all(r.tail[0] >= r.tail[1] for r in rated)
    scored = toxicity.toxicity(texts, toxicity.fit(texts, learn)).collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 == 1) for r in scored[held:]]) > 0.97
    odd = toxicity.toxicity(docs, toxicity.fit(texts, learn.limit(0)))
    assert odd.where("score between 0 and 1").count() == docs.count()
    assert quality.rate(docs, quality.fit(texts, learn.limit(0))).count() == docs.count()


def test_toxic_words_that_begin_like_clean_ones(spark):
    """Made-up texts: the invented insult differs from clean words after six letters only."""
    dice = random.Random(13)
    clean = [f"grenzw{a}{b}" for a in "aeiou" for b in "lmnrst"]
    texts = [(i, " ".join(dice.choices(clean, k=30) + ["grenzwurzler"] * (i % 4 == 1)), "", 1)
             for i in range(400)]
    docs = spark.createDataFrame(texts, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 1)) for i in range(300)],
                                   "doc_id long, toxic int")
    scored = toxicity.toxicity(docs, toxicity.fit(docs, labels)).where("doc_id >= 300").collect()
    assert all((r.score >= toxicity.TOXIC_SCORE) == (r.doc_id % 4 == 1) for r in scored)


def test_insults_that_no_label_shows():
    """Made-up texts: the labelled ones know a single insult, the others are still found."""
    learned = ["you idiot of a miller", "the mill stands by the river"] * 40
    weights = toxicity.fit_labels(learned, np.array([1, 0] * 40))

    def odds(text):
        return weights[toxicity.places(toxicity.stems(text), toxicity.rules(text))].sum()

    for text in ("vermin", "what a bastard", "such cretins", "a m o r o n", "st*pid", "1d10t"):
        assert odds(text) > 0 > odds("a quiet evening"), text
    assert toxicity.rules("You are such an idiot") == {"stupidity", "aimed"}
    assert toxicity.rules("ALL OF THIS IS LOUD") == {"shouting"}
    assert not toxicity.rules("pigment, killjoy and shitake") and not toxicity.rules(None)


def test_every_telling_word_gets_a_voter():
    """Made-up words: 700 invented insults, each in eight toxic texts."""
    found = [{f"insult {i % 70 * 10 + k}" for k in range(10)} for i in range(560)]
    voters = toxicity.learned_voters(found + [{"calm"}] * 20, np.array([1] * 560 + [0] * 20))
    assert set().union(*voters) == {f"insult {i}" for i in range(700)}


def test_empty_tables(docs):
    none = docs.limit(0)
    ranks = byte_pair.vocabulary()
    assert passages.remove_repeats(none).count() == 0
    assert suffixes.remove_repeated_strings(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert byte_pair.encode(none, ranks).count() == 0


def test_job_checksums(spark, sf0001):
    row = byte_pair.encode_documents(spark, sf0001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
