"""Vector search, URL rules and archives against brute force."""

from __future__ import annotations

import numpy as np

from quarry.llm import inner_product, url_rules, web_archive
from quarry.session import fresh_work_path


def test_largest_products(spark):
    dice = np.random.default_rng(1)
    vectors = (dice.normal(size=(700, 6)) * dice.exponential(200, (700, 1))).astype(int)
    vectors[5] = vectors[6] = vectors[7]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(None, [1] * 6), (900, None), (901, [1, None, 1, 1, 1, 1]), (902, [1, 2]), rows[9]]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    got = inner_product.largest_products(table, table.where("id % 7 = 0"), 4).collect()
    want = []
    for q in range(0, 700, 7):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort([np.arange(700), -score]) if i != q][:4]
        want += [(q, n + 1, int(i), int(score[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    none = table.limit(0)
    assert inner_product.largest_products(none, none).count() == 0


def test_largest_products_of_repeated_ids(spark):
    """Copies of the best ids, equal and different ones, leave room for the other neighbours."""
    dice = np.random.default_rng(2)
    vectors = dice.integers(-90, 90, (900, 4))
    ids = np.where(np.arange(900) < 600, np.arange(900) % 5, np.arange(900))
    vectors[:600] *= 3
    rows = [(int(i), v) for i, v in zip(ids, vectors.tolist())]
    table = spark.createDataFrame(rows + rows[:5] * 20, "id long, vector array<long>")
    asked = table.where("id >= 880")
    got = inner_product.largest_products(table, asked, 9).collect()
    want = []
    for q in range(880, 900):
        best = {}
        for i, score in zip(ids.tolist(), (vectors @ vectors[q]).tolist()):
            if i != q:
                best[i] = max(score, best.get(i, score))
        ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:9]
        want += [(q, n + 1, i, score) for n, (i, score) in enumerate(ranked)]
    assert sorted(map(tuple, got)) == want


def test_products_beyond_exact_floats(spark):
    dice = np.random.default_rng(5)
    near = [[(1 << 30) + int(x), (1 << 30) - int(x)] for x in dice.integers(0, 9, 40)]
    rows = [(i, [a, b + i % 3]) for i, (a, b) in enumerate(near)] + [(99, [1 << 30, 1])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = inner_product.largest_products(table, table.where("id >= 38"), 12).collect()
    want = []
    for q, x in rows[38:]:
        ranked = sorted((-(x[0] * v[0] + x[1] * v[1]), i) for i, v in rows if i != q)[:12]
        want += [(q, n + 1, i, -score) for n, (score, i) in enumerate(ranked)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_short_vectors_are_passed_over(spark):
    """Lengths fall by half from lane to lane, so few lanes can hold one of the best."""
    dice = np.random.default_rng(6)
    way = dice.normal(size=(800, 4)) + 2
    rows = [(i, (v * 2.0 ** (20 - i // 50)).astype(int).tolist()) for i, v in enumerate(way)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    lanes, tops = inner_product.by_length(table, 16)
    assert len(tops) == 16 and tops == sorted(tops, reverse=True)
    best = inner_product.largest_products(table, table, 10).groupBy("query_id") \
        .agg({"score": "min"}).toDF("id", "least")
    open_ones = inner_product.open_lanes(lanes.drop("lane").join(best, "id"), tops, 1).count()
    assert open_ones < 800 * 15 / 4


def test_url_rules(spark):
    urls = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "http://x.example.net/en/1?q": ("x.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://internet?x=/fr/": ("internet", "", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://b.com/spam/1": ("b.com", "/spam/1", None, "block"),
        "http://b.com/spams": ("b.com", "/spams", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in [*urls, None, "http://net"]],
                                  "url string, host int")
    rules = url_rules.HOST_RULES + url_rules.UNWANTED
    got = url_rules.judge(pages, rules).collect()
    assert {r.url: tuple(r)[1:] for r in got} == urls and len(got) == len(urls)
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_archives(spark):
    """Made-up captures: both versions, a blank in a URL, line breaks in payloads, equal ones."""
    def record(url, date, body, more=""):
        return f"{url} 1.1.1.1 {date} text/html{more} {len(body)}\n".encode() + body + b"\n"

    def archive(version, *records):
        about = f"{version} 0 x\nnames\n".encode()
        return b"filedesc://x 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about \
            + b"\n" + b"".join(records)

    tricky = b"\r\n\r\nWARC/1.1\r\n\r\nhttp://x 1.1.1.1 20200101000000 text/html 5\n"
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    files = [archive(1, record("http://a/b c", "20200102030405", http + tricky),
                     record("http://e", "20200102030406", http)),
             archive(2, record("http://d", "20210102030405", tricky, " 200 - - 0 f")), b"", None]
    captures = web_archive.read_arc(spark.createDataFrame([(f,) for f in files], "content binary"))
    path = web_archive.write_warc(captures, fresh_work_path(spark, "warc-test"))
    got = {r.url: r for r in web_archive.read_warc(spark, path).collect()}
    assert len(got) == 3
    late, early = got["http://d"], got["http://a/b c"]
    assert (late.type, bytes(late.payload), late.date) == ("response", tricky,
                                                           "2021-01-02T03:04:05Z")
    assert (early.type, early.bytes, early.refers_to) == ("revisit", len(tricky), late.id)
    assert early.digest == late.digest == web_archive.payload_digest(tricky)
    assert (got["http://e"].type, got["http://e"].bytes) == ("response", 0)


def test_captures_with_nulls_and_many_copies(spark):
    """Made-up captures; one payload fills most of the table."""
    rows = [(f"http://x/{i}", None, "20200101000000", None, b"same", web_archive.payload_digest(b"same"), i)
            for i in range(300)]
    rows += [(None, None, None, None, None, None, 900)]
    table = spark.createDataFrame(rows, "url string, ip string, date string, headers binary, "
                                        "payload binary, digest string, number long")
    path = web_archive.write_warc(table, fresh_work_path(spark, "warc-test"), latest=("number",))
    got = {r.url: r for r in web_archive.read_warc(spark, path).collect()}
    assert len(got) == 301
    assert {u for u, r in got.items() if r.type == "response"} == {"http://x/299", "unknown:"}
    assert {r.refers_to_url for u, r in got.items() if r.type == "revisit"} == {"http://x/299"}
    assert (got["unknown:"].bytes, got["unknown:"].digest) == (0, web_archive.payload_digest(b""))
    nothing = web_archive.write_warc(table.limit(0), fresh_work_path(spark, "warc-test"),
                                     latest=("number",))
    assert web_archive.read_warc(spark, nothing).collect() == []
