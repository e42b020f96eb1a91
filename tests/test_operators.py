"""Small hand-built cases for the operators, including nulls, ties, repeats and empty input."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import parse_money, parse_percent, ratio_round
from quarry.functions.distributions import f_upper_tail, t_quantile, t_two_sided_p
from quarry.operators.aggregate import describe, share_of_total, top_k, top_k_per_group
from quarry.operators.ml import exact_match, label_metrics
from quarry.operators.profile import (
    constant_flags,
    drop_constant_columns,
    drop_sparse_columns,
    duplicate_count,
    missing_profile,
)
from quarry.operators.projection import one_hot, rename_strict
from quarry.operators.sequences import date_runs, single_valued_days, value_changes
from quarry.operators.stats import (
    correlation_pairs,
    gaussian_kde,
    ols_coefficients,
    ols_summary,
    ttest_ind,
)
from quarry.operators.text import (
    clean_tokens,
    documents,
    length_tokens,
    ngram_counts,
    term_counts,
    terms,
    tfidf,
)
from quarry.plans.listings.days import clean_days, listing_day_counts, popularity, priced
from quarry.plans.messages.etl import etl_frame, join_messages, label_names


def test_money_percent_and_rounding(spark):
    df = spark.createDataFrame([("$1,250.00", "96%", 1, 8)], "m string, p string, a int, b int")
    row = df.select(parse_money("m").alias("m"), parse_percent("p").alias("p"),
                    ratio_round(F.col("a"), F.col("b"), 1.0, 2).alias("r")).first()
    assert row["m"] == 1250.0
    assert abs(row["p"] - 0.96) < 1e-12
    assert row["r"] == 0.12


def test_sparse_and_constant_columns(spark):
    df = spark.createDataFrame(
        [("x", None, 1, None, "a"), ("x", None, None, None, "b"),
         ("x", "N/A", 2, "q", "c"), ("x", "k", None, None, "d")],
        "same string, sparse string, half int, three_null string, varied string")
    kept = drop_sparse_columns(df, 50.0)
    assert "half" in kept.columns and "three_null" not in kept.columns
    assert "sparse" not in kept.columns
    flags = {r[0] for r in constant_flags(df).collect()}
    assert flags == {"same"}
    empty = spark.createDataFrame([], "a string")
    assert constant_flags(empty).count() == 0
    both_null = spark.createDataFrame([(None, "x"), (None, None)], "a string, b string")
    assert {r[0] for r in constant_flags(both_null).collect()} == {"a"}
    assert drop_constant_columns(both_null).columns == ["b"]


def test_missing_profile_counts_na_text(spark):
    df = spark.createDataFrame([("N/A", 1.0), (None, float("nan")), ("a", 2.0), ("b", None)],
                               "t string, d double")
    prof = {r["column_name"]: r["missing_pct"] for r in missing_profile(df).collect()}
    assert prof == {"t": 50.0, "d": 50.0}


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "a"), (2, "a"), (3, "b")],
                               "k int, v string")
    assert duplicate_count(df).first().asDict() == {"rows": 6, "duplicate_rows": 3}


def test_rename_strict_fails_on_absent(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(KeyError):
        rename_strict(df, {"b": "c"})


def test_one_hot_levels(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "c string")
    out = one_hot(df, ["c"]).collect()
    assert [(r["c_a"], r["c_b"]) for r in out] == [(0, 1), (0, 0), (1, 0)]


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    row = describe(df, "v").first()
    assert row["mean"] == 4.25
    assert abs(row["std"] - 4.031129) < 1e-6
    assert (row["q25"], row["median"], row["q75"]) == (1.75, 3.0, 5.5)


def test_share_and_top_k_ties(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 3), ("d", None)], "k string, n int")
    shares = {r["k"]: r["pct"] for r in share_of_total(df, "n").collect()}
    assert shares["b"] == pytest.approx(300 / 7)
    assert [r["k"] for r in top_k(df, "n", 2, ["k"]).collect()] == ["b", "c"]
    grouped = spark.createDataFrame([("x", "t1", 5), ("x", "t2", 5), ("x", "t3", 1),
                                     ("y", "t1", 2)], "g string, t string, d int")
    ranked = top_k_per_group(grouped, "g", [F.desc("d"), F.asc("t")], 2).collect()
    assert sorted((r["g"], r["rank"], r["t"]) for r in ranked) == [
        ("x", 1, "t1"), ("x", 2, "t2"), ("y", 1, "t1")]


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, None, 5.0), (3.0, 2.0, 5.0),
                                (4.0, 9.0, 5.0)], "a double, b double, c double")
    r = {(x["var_1"], x["var_2"]): x["r"] for x in correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert r[("b", "a")] == pytest.approx(0.826033, abs=1e-6)
    assert r[("c", "a")] is None and r[("c", "b")] is None


def test_correlation_of_summed_up_rows(spark):
    """Rows that differ in ``a`` only, summed up, correlate as the single rows do."""
    rows = [(a, b, None if b == 3 else -b * b) for b in (1.0, 2.0, 3.0, 5.0) for a in (b, 7.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    summed = df.groupBy("b", "c").agg(F.count("*").alias("n"), F.avg("a").alias("a"),
                                      (F.var_pop("a") * F.count("*")).alias("spread"))
    names = ["a", "b", "c"]
    want = {r[:2]: r.r for r in correlation_pairs(df, names).collect()}
    got = {r[:2]: r.r for r in correlation_pairs(summed, names, "n", {"a": "spread"}).collect()}
    assert got == pytest.approx(want) and len(got) == 3


def test_least_squares(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 5.0), (4.0, 6.0)], "x double, y double")
    with_const = {r["term"]: r for r in ols_coefficients(df, "y", ["x"]).collect()}
    assert with_const["x"]["coef"] == pytest.approx(1.4)
    assert with_const["const"]["coef"] == pytest.approx(0.5)
    assert with_const["x"]["r2"] == pytest.approx(0.98)
    origin = ols_coefficients(df, "y", ["x"], intercept=False).first()
    assert origin["coef"] == pytest.approx(1.566667, abs=1e-6)
    assert origin["r2"] == pytest.approx(0.995045, abs=1e-6)


def test_least_squares_with_an_empty_indicator(spark):
    df = spark.createDataFrame([(1.0, 0, 2.0), (2.0, 0, 4.1), (3.0, 0, 5.9)],
                               "x double, z int, y double")
    out = {r["term"]: r["coef"] for r in
           ols_coefficients(df, "y", ["x", "z"], intercept=False).collect()}
    assert out["z"] == 0.0
    assert out["x"] == pytest.approx(np.dot([1, 2, 3], [2.0, 4.1, 5.9]) / 14.0)


def test_ols_summary_against_numpy(spark):
    rng = np.random.default_rng(3)
    x1 = rng.integers(1, 10, 200).astype(float)
    x2 = rng.integers(0, 4, 200).astype(float)
    y = 20 + 10 * x1 - 3 * x2 + rng.normal(0, 5, 200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)],
                               "x1 double, x2 double, y double")
    out = {r["term"]: r for r in ols_summary(df, "y", ["x1", "x2"]).collect()}
    X = np.column_stack([x1, x2, np.ones_like(x1)])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    s2 = resid @ resid / (200 - 3)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    for i, term in enumerate(["x1", "x2", "const"]):
        assert out[term]["coef"] == pytest.approx(beta[i], rel=1e-8)
        assert out[term]["std_err"] == pytest.approx(se[i], rel=1e-6)
    assert out["x1"]["df_resid"] == 197


def test_distributions():
    assert t_two_sided_p(2.766417, 5) == pytest.approx(0.039533, abs=1e-6)
    assert t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-6)
    # With 2 numerator degrees of freedom the tail is (1 + 2f/d2)^(-d2/2).
    assert f_upper_tail(3.0, 2, 20) == pytest.approx(1.3 ** -10, rel=1e-9)


def test_ttest(spark):
    df = spark.createDataFrame([("a", 4.0), ("a", 5.0), ("a", 6.0), ("b", 1.0), ("b", 2.0),
                                ("b", 3.0), ("b", 4.0)], "g string, v double")
    row = ttest_ind(df, "v", "g", "a", "b").first()
    assert row["t"] == pytest.approx(2.766417, abs=1e-6)
    assert row["df"] == 5
    assert row["p_value"] == pytest.approx(0.039533, abs=1e-6)


def test_kde_integrates_to_one(spark):
    rng = np.random.default_rng(5)
    vals = [("s", float(v)) for v in rng.normal(100, 15, 300)] + [("one", 1.0)]
    df = spark.createDataFrame(vals, "g string, v double")
    pts = gaussian_kde(df, "v", "g", ["s", "one"], 200).orderBy("point_index").collect()
    assert {r["g"] for r in pts} == {"s"}
    xs = np.array([r["x"] for r in pts])
    ys = np.array([r["density"] for r in pts])
    assert float(np.sum((ys[1:] + ys[:-1]) / 2 * np.diff(xs))) == pytest.approx(1.0, abs=0.01)


def test_text_features(spark):
    df = spark.createDataFrame([("Café a_b I don't 42",), ("Tents, food!",), ("   ",)], "m string")
    rows = df.select(terms("m").alias("t"), length_tokens("m").alias("n")).collect()
    assert rows[0]["t"] == ["café", "a_b", "don", "42"]
    assert rows[1]["n"] == 4 and rows[2]["n"] == 0
    docs = spark.createDataFrame([("aa bb aa",), ("aa cc",), ("aa",)], "message string")
    w = {(r["message"], r["term"]): r["weight"] for r in tfidf(docs).collect()}
    assert w[("aa bb aa", "aa")] == pytest.approx(0.763228, abs=1e-6)
    assert w[("aa bb aa", "bb")] == pytest.approx(0.646129, abs=1e-6)
    # A document without terms still counts as a document: idf is ln(5 / 4) + 1 and ln(5 / 2) + 1.
    docs = docs.union(spark.createDataFrame([("?",)], "message string"))
    w = {(r["message"], r["term"]): r["weight"] for r in tfidf(docs).collect()}
    aa, bb = 2 * (math.log(5 / 4) + 1), math.log(5 / 2) + 1
    assert w[("aa bb aa", "bb")] == pytest.approx(bb / math.hypot(aa, bb), abs=1e-9)


def test_clean_tokens(spark):
    rows = spark.createDataFrame([(1, "The tents are in Camp-2!")], "id long, message string")
    stop = spark.createDataFrame([("the",), ("are",), ("in",)], "word string")
    lemmas = spark.createDataFrame([("tents", "tent")], "form string, lemma string")
    out = clean_tokens(rows, stop, lemmas, ["id", "message"]).first()
    assert out["tokens"] == ["the", "tent", "camp", "2"]
    # Word lists may be long, and a row may keep nothing.
    many = spark.range(12_000).select(F.concat(F.lit("w"), "id").alias("word"))
    forms = many.select(F.concat(F.lit("x"), "word").alias("form"), F.col("word").alias("lemma"))
    rows = spark.createDataFrame([(1, "w11999 xw11998 b b"), (2, "w0"), (3, "")],
                                 "id long, message string")
    out = clean_tokens(rows, many, forms, ["id", "message"])
    assert {r["id"]: r["tokens"] for r in out.collect()} == {1: ["w11998", "b", "b"], 2: [], 3: []}


def test_term_counts_per_document(spark):
    docs = spark.createDataFrame([("bb aa bb",), ("?",), ("",)], "message string")
    assert {tuple(r) for r in term_counts(docs).collect()} == {("bb aa bb", "aa", 1),
                                                               ("bb aa bb", "bb", 2)}
    assert {tuple(r)[1:] for r in ngram_counts(docs).collect()} == {
        ("aa", 1, 1), ("bb", 1, 2), ("bb aa", 2, 1), ("aa bb", 2, 1)}


def test_label_metrics(spark):
    df = spark.createDataFrame([(1, 1, 0, 0), (1, 0, 0, 0), (0, 0, 0, 0), (0, 1, 0, 0),
                                (1, 1, 0, 0)], "a int, pred_a int, z int, pred_z int")
    m = {r["label"]: r for r in label_metrics(df, ["a", "z"]).collect()}
    assert m["a"]["accuracy"] == pytest.approx(0.6)
    assert m["a"]["precision"] == pytest.approx(2 / 3) and m["a"]["f1"] == pytest.approx(2 / 3)
    assert (m["z"]["accuracy"], m["z"]["precision"], m["z"]["recall"], m["z"]["f1"]) == \
        (1.0, 0.0, 0.0, 0.0)
    assert exact_match(df, ["a", "z"]) == pytest.approx(0.6)


def test_small_calendar(spark):
    calendar = spark.createDataFrame(
        [(1, "2016-01-04", "t", "$85.00"), (1, "2016-01-05", "f", None),
         (1, "2016-02-01", "t", "$1,250.00"), (2, "2016-01-04", "f", None),
         (2, "2016-01-05", "f", None), (2, "2017-01-02", "t", "$100.00"),
         (9, "2016-01-04", "t", "$50.00")],
        "listing_id long, date string, available string, price string"
    ).withColumn("date", F.to_date("date"))
    listings = spark.createDataFrame(
        [(i, "t" if i == 1 else "f", "N/A", "90%", f"$1{i}.00", "House", "x") for i in (1, 2, 3)],
        "id long, host_is_superhost string, host_response_time string, "
        "host_response_rate string, price string, property_type string, listing_url string")
    days = clean_days(calendar, listings, columns=None)
    assert "listing_url" not in days.columns
    got = priced(days).collect()
    assert len(got) == 3
    assert {r["price"] for r in got} == {85.0, 1250.0, 100.0}
    assert {r["host_is_superhost"] for r in got} == {"superhost", "regular"}
    pop = {r["id"]: r["booked_ratio"] for r in popularity(calendar, listings).collect()}
    assert pop[1] == pytest.approx(1 / 3) and pop[2] == pytest.approx(2 / 3) and pop[3] is None
    counts = {r["listing_id"]: (r["booked"], r["free"]) for r in listing_day_counts(calendar).collect()}
    assert counts[9] == (0, 1)


def test_runs_and_changes(spark):
    d = spark.createDataFrame(
        [(1, "2026-01-01"), (1, "2026-01-02"), (1, "2026-01-04"), (2, "2026-01-01")],
        "listing_id long, date string").withColumn("date", F.to_date("date"))
    runs = sorted((r["listing_id"], str(r["start_date"]), r["days"]) for r in date_runs(d).collect())
    assert runs == [(1, "2026-01-01", 2), (1, "2026-01-04", 1), (2, "2026-01-01", 1)]
    p = spark.createDataFrame(
        [(1, "2026-01-01", 10.0), (1, "2026-01-02", 10.0), (1, "2026-01-02", 12.0),
         (1, "2026-01-03", 12.0), (1, "2026-01-04", 12.0), (1, "2026-01-05", 9.0)],
        "listing_id long, date string, price double").withColumn("date", F.to_date("date"))
    ch = value_changes(single_valued_days(p, "price"), "price").orderBy("date").collect()
    assert [(str(r["date"]), r["previous_price"], r["price"]) for r in ch] == [
        ("2026-01-03", 10.0, 12.0), ("2026-01-05", 12.0, 9.0)]


def test_small_messages(spark):
    # Made-up messages and packed labels for the test.
    messages = spark.createDataFrame([(1, "help", None, "direct"), (2, "water", None, "news"),
                                      (3, "food", None, "social")],
                                     "id long, message string, original string, genre string")
    categories = spark.createDataFrame(
        [(1, "related-1;request-1;offer-0"), (1, "related-1;request-1;offer-0"),
         (2, "related-2;request-0;offer-0"), (4, "related-0;request-0;offer-1")],
        "id long, categories string")
    assert join_messages(messages, categories).count() == 5
    assert label_names(categories) == ["related", "request", "offer"]
    out = {r["id"]: r for r in etl_frame(messages, categories).collect()}
    assert len(out) == 4
    assert out[2]["related"] == 2
    assert out[3]["related"] is None
    assert out[4]["message"] is None and out[4]["offer"] == 1
