"""Statistics as distributed aggregations.

Each statistic is reduced by Spark to a summary whose size depends only on
the number of variables (moments, counts); the small linear algebra that
follows runs on the driver with numpy, and the result comes back as a
DataFrame.  Densities stay entirely in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quarry.functions.distributions import f_upper_tail, t_quantile, t_two_sided_p
from quarry.operators.profile import quote


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def correlation_pairs(df: DataFrame, variables: Sequence[str], weight: str | None = None,
                      spreads: Mapping[str, str] | None = None) -> DataFrame:
    """(var_1, var_2, r) for every pair with var_1 after var_2 in ``variables``.

    r is Pearson's correlation over the rows where both are non-null; null
    when fewer than two such rows exist or either variable is constant on
    them.

    Rows are grouped by their pattern of present variables, of which there
    are few (one per combination of missing variables).  A first
    aggregation gives each pattern's count, means and ranges; a second sums
    the products of deviations from the pattern's own means, which keeps
    full precision with plain sums.  The per-pattern moments are merged per
    pair on the driver with the exact pooled formula.  Cost: two scans with
    narrow aggregations, for any number of rows.

    A row may sum up several: ``weight`` names the column with their number.
    One variable may differ among them if its column holds their mean, and
    ``spreads`` names the column with the sum of squared deviations from it.
    """
    spreads = spreads or {}
    if len(spreads) > 1:
        raise ValueError("only one variable may differ among the rows that a row sums up")
    names = list(variables)
    pairs = [(i, j) for i in range(len(names)) for j in range(i)]
    spark = df.sparkSession
    schema = "var_1 string, var_2 string, r double"
    if not pairs:
        return spark.createDataFrame([], schema)
    q = [quote(c) for c in names]
    v = [f"CAST({c} AS DOUBLE)" for c in q]
    bits = " + ".join(f"IF({c} IS NULL, 0, {1 << i})" for i, c in enumerate(q))
    keyed = df.select(F.expr(bits).alias("pattern"),
                      (F.col(weight) if weight else F.lit(1)).alias("w"),
                      *[F.expr(x).alias(f"v{i}") for i, x in enumerate(v)],
                      *[F.col(spreads[c]).alias(f"s{i}") for i, c in enumerate(names)
                        if c in spreads])
    first = [F.sum("w").alias("n")]
    for i, name in enumerate(names):
        first += [(F.sum(F.col("w") * F.col(f"v{i}")) / F.sum("w")).alias(f"m{i}"),
                  F.min(f"v{i}").alias(f"lo{i}"), F.max(f"v{i}").alias(f"hi{i}"),
                  (F.sum(f"s{i}") if name in spreads else F.lit(0.0)).alias(f"within{i}")]
    patterns = {p["pattern"]: p.asDict() for p in keyed.groupBy("pattern").agg(*first).collect()}
    if not patterns:
        return spark.createDataFrame([(names[i], names[j], None) for i, j in pairs], schema)

    def mean_of(i: int) -> str:
        arms = " ".join(f"WHEN {k} THEN {p[f'm{i}']!r}D" for k, p in patterns.items()
                        if p[f"m{i}"] is not None)
        return f"(CASE pattern {arms} ELSE 0D END)" if arms else "0D"

    centred = keyed.selectExpr("pattern", "w", *[
        f"coalesce(v{i} - {mean_of(i)}, 0D) AS d{i}" for i in range(len(names))])
    second = [F.expr(f"sum(w * d{i} * d{j}) AS c{i}_{j}")
              for i, j in [*((i, i) for i in range(len(names))), *pairs]]
    for p in centred.groupBy("pattern").agg(*second).collect():
        patterns[p["pattern"]].update(p.asDict())
    rows = []
    for i, j in pairs:
        mask = (1 << i) | (1 << j)
        parts = [p for k, p in patterns.items() if (k & mask) == mask]
        n = sum(p["n"] for p in parts)
        r = None
        if n >= 2:
            def varies(k: int) -> bool:
                return (min(p[f"lo{k}"] for p in parts) < max(p[f"hi{k}"] for p in parts)
                        or any(p[f"within{k}"] > 0 for p in parts))

            if varies(i) and varies(j):
                mi = sum(p["n"] * p[f"m{i}"] for p in parts) / n
                mj = sum(p["n"] * p[f"m{j}"] for p in parts) / n
                sxy = sum(p[f"c{i}_{j}"] + p["n"] * (p[f"m{i}"] - mi) * (p[f"m{j}"] - mj)
                          for p in parts)
                sxx = sum(p[f"c{i}_{i}"] + p[f"within{i}"] + p["n"] * (p[f"m{i}"] - mi) ** 2
                          for p in parts)
                syy = sum(p[f"c{j}_{j}"] + p[f"within{j}"] + p["n"] * (p[f"m{j}"] - mj) ** 2
                          for p in parts)
                if sxx > 0 and syy > 0:
                    r = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
        rows.append((names[i], names[j], r))
    return spark.createDataFrame(rows, schema)


def _moments(df: DataFrame, y: str, xs: Sequence[str], intercept: bool) -> dict[str, float]:
    """n, means and second moments in one pass.

    With an intercept, population covariances (Spark's numerically stable
    co-moments); without one, raw second moments (averages of products).
    """
    names = [*xs, y]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(_d(c)).alias(f"m_{i}") for i, c in enumerate(names)]
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            if intercept:
                aggs.append(F.covar_pop(_d(a), _d(b)).alias(f"c_{i}_{j}"))
            else:
                aggs.append(F.avg(_d(a) * _d(b)).alias(f"r_{i}_{j}"))
    return df.agg(*aggs).first().asDict()


class _Fit:
    """Least-squares fit computed from moments."""

    def __init__(self, df: DataFrame, y: str, xs: Sequence[str], intercept: bool):
        self.y, self.xs, self.intercept = y, list(xs), intercept
        m = _moments(df, y, xs, intercept)
        p = len(xs)
        self.n = int(m["n"])
        if self.n == 0:
            raise ValueError("no complete observations")
        mean = np.array([m[f"m_{i}"] for i in range(p + 1)], dtype=float)
        cov = np.zeros((p + 1, p + 1))
        raw = np.zeros((p + 1, p + 1))
        for i in range(p + 1):
            for j in range(i + 1):
                if intercept:
                    cov[i, j] = cov[j, i] = m[f"c_{i}_{j}"]
                else:
                    raw[i, j] = raw[j, i] = m[f"r_{i}_{j}"]
        n = float(self.n)
        if intercept:
            sxx, sxy = n * cov[:p, :p], n * cov[:p, p]
            self.tss = n * cov[p, p]
            # Gram matrix of the design with the constant column last.
            gram = np.zeros((p + 1, p + 1))
            gram[:p, :p] = n * (cov[:p, :p] + np.outer(mean[:p], mean[:p]))
            gram[:p, p] = gram[p, :p] = n * mean[:p]
            gram[p, p] = n
        else:
            sxx, sxy = n * raw[:p, :p], n * raw[:p, p]
            self.tss = n * raw[p, p]
            gram = sxx
        # Minimum-norm solution of the normal equations: the ordinary
        # solution when the predictors are independent, and coefficient 0 for
        # a predictor that is identically zero (e.g. a level absent from the rows).
        self.rank = int(np.linalg.matrix_rank(sxx))
        slopes = np.linalg.pinv(sxx) @ sxy
        self.rss = max(float(self.tss - slopes @ sxy), 0.0)
        if intercept:
            const = float(mean[p] - slopes @ mean[:p])
            self.coef = np.append(slopes, const)
            self.terms = [*self.xs, "const"]
        else:
            self.coef = slopes
            self.terms = list(self.xs)
        self.gram = gram
        self.k = len(self.coef)
        self.r2 = 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    def fitted(self) -> Column:
        expr = F.lit(0.0)
        for name, b in zip(self.xs, self.coef):
            expr = expr + F.lit(float(b)) * _d(name)
        if self.intercept:
            expr = expr + F.lit(float(self.coef[-1]))
        return expr


_COEF_SCHEMA = StructType([
    StructField("term", StringType()), StructField("coef", DoubleType()),
    StructField("n", LongType()), StructField("r2", DoubleType())])


def ols_coefficients(df: DataFrame, y: str, xs: Sequence[str], intercept: bool = True
                     ) -> DataFrame:
    """(term, coef, n, r2) of the least-squares fit of ``y`` on ``xs``.

    With an intercept (term ``const``, last) r2 is centred; without one it
    is uncentred, 1 - RSS / sum(y^2).  ``df`` must hold complete rows.
    """
    fit = _Fit(df, y, xs, intercept)
    rows = [(t, float(b), fit.n, float(fit.r2)) for t, b in zip(fit.terms, fit.coef)]
    return df.sparkSession.createDataFrame(rows, _COEF_SCHEMA)


_SUMMARY_SCHEMA = StructType([
    StructField("term", StringType()), StructField("coef", DoubleType()),
    StructField("std_err", DoubleType()), StructField("t_value", DoubleType()),
    StructField("p_value", DoubleType()), StructField("ci_low", DoubleType()),
    StructField("ci_high", DoubleType()), StructField("r2", DoubleType()),
    StructField("adj_r2", DoubleType()), StructField("f_value", DoubleType()),
    StructField("f_p_value", DoubleType()), StructField("log_likelihood", DoubleType()),
    StructField("aic", DoubleType()), StructField("bic", DoubleType()),
    StructField("df_resid", LongType())])


def ols_summary(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Inference table of the least-squares fit with an intercept."""
    fit = _Fit(df, y, xs, True)
    n, k = fit.n, fit.k
    dof = n - k
    if dof <= 0:
        raise ValueError("not enough observations for inference")
    s2 = fit.rss / dof
    se = np.sqrt(np.maximum(np.diag(s2 * np.linalg.pinv(fit.gram)), 0.0))
    tq = t_quantile(0.975, dof)
    r2 = fit.r2
    adj = 1.0 - (1.0 - r2) * (n - 1) / dof
    f_value = (r2 / (k - 1)) / ((1.0 - r2) / dof) if k > 1 and r2 < 1 else float("nan")
    f_p = f_upper_tail(f_value, k - 1, dof)
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit.rss / n) + 1.0)
    aic = 2 * k - 2 * llf
    bic = k * math.log(n) - 2 * llf
    rows = []
    for term, b, s in zip(fit.terms, fit.coef, se):
        t = float(b / s) if s > 0 else float("nan")
        rows.append((term, float(b), float(s), t, float(t_two_sided_p(t, dof)),
                     float(b - tq * s), float(b + tq * s), float(r2), float(adj),
                     float(f_value), float(f_p), float(llf), float(aic), float(bic),
                     int(dof)))
    return df.sparkSession.createDataFrame(rows, _SUMMARY_SCHEMA)


_DIAG_SCHEMA = StructType([
    StructField("n", LongType()), StructField("skew", DoubleType()),
    StructField("kurtosis", DoubleType()), StructField("jarque_bera", DoubleType()),
    StructField("jb_p_value", DoubleType()), StructField("cond_no", DoubleType())])


def ols_diagnostics(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Residual skew, kurtosis, Jarque-Bera test and design condition number.

    A second pass over the rows computes the residual moments once the
    coefficients are known.
    """
    fit = _Fit(df, y, xs, True)
    e = _d(y) - fit.fitted()
    mom = df.agg(F.avg(e * e).alias("m2"), F.avg(e * e * e).alias("m3"),
                 F.avg(e * e * e * e).alias("m4")).first()
    m2, m3, m4 = float(mom["m2"]), float(mom["m3"]), float(mom["m4"])
    skew = m3 / m2 ** 1.5 if m2 > 0 else float("nan")
    kurt = m4 / m2 ** 2 if m2 > 0 else float("nan")
    jb = fit.n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    eig = np.linalg.eigvalsh(fit.gram)
    cond = float(math.sqrt(eig.max() / eig.min())) if eig.min() > 0 else float("inf")
    rows = [(fit.n, float(skew), float(kurt), float(jb), float(math.exp(-jb / 2.0)), cond)]
    return df.sparkSession.createDataFrame(rows, _DIAG_SCHEMA)


_TTEST_SCHEMA = StructType([
    StructField("n1", LongType()), StructField("n2", LongType()),
    StructField("mean1", DoubleType()), StructField("mean2", DoubleType()),
    StructField("t", DoubleType()), StructField("df", DoubleType()),
    StructField("p_value", DoubleType())])


def ttest_moments(df: DataFrame, value: str, group: str, first: str, second: str
                  ) -> DataFrame:
    """Per-sample size, mean and sample variance in one conditional aggregation."""
    v = _d(value)
    out = []
    for tag, level in (("1", first), ("2", second)):
        x = F.when(F.col(group) == F.lit(level), v)
        out += [F.count(x).alias(f"n{tag}"), F.avg(x).alias(f"mean{tag}"),
                F.var_samp(x).alias(f"var{tag}")]
    return df.agg(*out)


def ttest_ind(df: DataFrame, value: str, group: str, first: str, second: str) -> DataFrame:
    """Two-sided pooled-variance t-test of ``value``: ``first`` against ``second``."""
    m = ttest_moments(df, value, group, first, second).first()
    n1, n2 = int(m["n1"]), int(m["n2"])
    dof = float(n1 + n2 - 2)
    t = p = float("nan")
    if n1 > 0 and n2 > 0 and dof > 0:
        v1 = float(m["var1"]) if m["var1"] is not None else 0.0
        v2 = float(m["var2"]) if m["var2"] is not None else 0.0
        s2 = ((n1 - 1) * v1 + (n2 - 1) * v2) / dof
        denom = math.sqrt(s2 * (1.0 / n1 + 1.0 / n2))
        if denom > 0:
            t = (float(m["mean1"]) - float(m["mean2"])) / denom
            p = t_two_sided_p(t, dof)
    rows = [(n1, n2, m["mean1"], m["mean2"], t, dof, p)]
    return df.sparkSession.createDataFrame(rows, _TTEST_SCHEMA)


def gaussian_kde(df: DataFrame, value: str, group: str, levels: Sequence[str],
                 points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) (s the sample deviation); the grid runs from
    min - 3h to max + 3h.  Values are first counted per distinct value, so
    the kernel sum costs ``points`` terms per distinct value, not per row;
    the grid (``points`` rows per group) is the broadcast side of the join.
    Groups with fewer than two values or no spread give no rows.
    """
    v = _d(value)
    base = df.filter(F.col(group).isin(list(levels)) & v.isNotNull()).select(
        F.col(group).alias("g"), v.alias("v"))
    counts = base.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    stats = base.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("sd") > 0)).withColumn(
        "h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = stats.select(
        "g", "n", "h",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index", "_i"),
        "lo", "hi").select(
        "g", "n", "h", F.col("point_index").cast("int").alias("point_index"),
        (F.col("lo") - 3 * F.col("h") + F.col("point_index")
         * ((F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(points - 1))).alias("x"))
    z = (F.col("x") - F.col("v")) / F.col("h")
    dens = (counts.join(F.broadcast(grid), "g")
            .groupBy("g", "point_index", "x", "n", "h")
            .agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("k")))
    return dens.select(
        F.col("g").alias(group), "point_index", "x",
        (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))))
        .alias("density"))
