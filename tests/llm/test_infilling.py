"""Fill-in-middle rearrangement against a text-by-text version, and back."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from quarry.llm import infilling


def one_by_one(key, text, rate, spm, seed):
    """(n, form, prefix_chars, middle_chars, output) with plain string operations."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < spm:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def texts():
    dice = random.Random(4)
    odd = [None, "", "\n", "\n\n\n", "a", "a\n", "<P>", "x\n<S>y", "<P\n>", "<", "<M", ">", "é\n✨\n",
           "\r\n \x00\n", "<<P", ">x\ny\n", "line\n" * 120_000, "long " * 80_000]
    made = ["".join(dice.choice("ab\n\n<>PSMé✨ ") for _ in range(dice.randrange(60)))
            for _ in range(600)]
    return odd + made + odd


@pytest.mark.parametrize("rate, spm", [(100, 50), (40, 0), (0, 100)])
def test_fill_in_middle_and_back(spark, rate, spm):
    rows = [(i if i % 50 else None, t, "kept", "kept") for i, t in enumerate(texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string, output string, tail string")
    got = infilling.restore(infilling.fill_in_middle(table, rate=rate, spm=spm, seed=3)).collect()
    assert len(got) == len(rows)
    made = {(r.doc_id, r.text): r for r in got}
    for key, text, _, _ in rows:
        r = made[key, text]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == \
            one_by_one(key, text, rate, spm, 3)
        assert r.restored == (text or "") and r.tail == "kept"


def test_fill_in_middle_of_an_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.restore(infilling.fill_in_middle(table)).count() == 0


def test_restore_wants_the_markers(spark):
    """An output made up to lack a marker."""
    table = spark.createDataFrame([("<P>a<S>b", "psm")], "output string, form string")
    with pytest.raises(Exception, match="three markers"):
        infilling.restore(table).collect()


def test_rearranged_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    got = {r.doc_id: r for r in infilling.rearrange_documents(spark, sf0001).collect()}
    assert len(got) == len(docs)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for d in docs:
        *facts, output = one_by_one(d.doc_id, d.text, 100, 50, 7)
        r = got[d.doc_id]
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == facts
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(d.text or ""))
