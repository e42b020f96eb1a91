"""Whole jobs against plain versions of what they compute, on given and made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import regex
import tiktoken
import xxhash

from quarry.llm import byte_pair, contamination, simhash, url_rules


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", "text").collect()}


def test_token_ids_equal_those_of_tiktoken(spark, sf0001):
    ranks = byte_pair.vocabulary(os.environ["TOKENIZER_DIR"])
    known = tiktoken.Encoding("multi", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    texts = texts_of(spark, sf0001)
    rows = byte_pair.encode_documents(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = known.encode_ordinary(texts[r.doc_id])
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())


def test_fingerprints_bit_by_bit(spark, sf0001):
    texts = texts_of(spark, sf0001)
    for r in simhash.group_near_duplicates(spark, sf0001).collect():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{want:016x}"


def test_contained_items_by_comparing_everything(spark):
    """Made-up items; some documents hold them whole, cut short or with changed words."""
    dice = random.Random(8)
    speak = lambda n: [dice.choice("one two red blue sun moon tree stone".split()) + dice.choice("abc")
                       for _ in range(n)]
    items = [speak(dice.choice([1, 3, 5, 12, 40])) for _ in range(40)] + [[]]
    docs = []
    for i in range(150):
        piece = list(dice.choice(items))
        for _ in range(dice.choice([0, 0, 1, 2])):
            if piece:
                piece[dice.randrange(len(piece))] = "changed"
        docs.append(speak(dice.choice([0, 2, 300])) + piece[dice.choice([0, 0, 3]):] + speak(5))

    def shingles(words, size):
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    want = {}
    for i, doc in enumerate(docs):
        for j, item in enumerate(items):
            size = min(len(item), 5)
            if item:
                own = shingles(item, size)
                share = len(own & shingles(doc, size)) / len(own)
                if share >= 0.8 - 1e-9:
                    want[i, j] = share
    table = lambda rows, key: spark.createDataFrame(
        [(i, ", ".join(words).upper()) for i, words in enumerate(rows)], f"{key} long, text string")
    found = contamination.contained_items(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert len(found) == len(want) and len(want) > 50
    assert all(abs(want[r.id, r.item] - r.contained) < 1e-9 for r in found)


def test_many_url_rules_by_trying_each(spark):
    """Made-up addresses and 400 rules, many for the same hosts."""
    dice = random.Random(5)
    name = lambda: dice.choice(["a", "shop", "news", "x-y", "blog", "1st"])
    end = lambda: dice.choice(["com", "org", "net"])
    path = lambda: "/" + "".join(f"{name()}/" for _ in range(dice.randint(0, 2)))
    rules = {(f"{name()}.{end()}", path()): dice.choice(["allow", "block"]) for _ in range(1500)}
    rules = dict(list(rules.items())[:400])
    urls = {f"http://{name()}.{name()}.{end()}{path()}{dice.choice(['', 'new', '?q=/a/', '#/a/'])}"
            for _ in range(600)} | {"http://com", "no address", "https://SHOP.com/Shop/", "://a.com/"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    judged = url_rules.judge(pages, [url_rules.host_rule(v, *k) for k, v in rules.items()]).collect()
    assert {r.url for r in judged} == urls and len(judged) == len(urls)
    hits = 0
    for r in judged:
        m = regex.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url)
        host, place = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items()
                if f".{host}".endswith(f".{h}") and place.startswith(p)]
        size, _, verdict = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.verdict, len(r.rule or "")) == (host, place, verdict, size)
        hits += bool(fits)
    assert hits > 100
