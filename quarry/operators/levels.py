"""Logistic regression of a share on categorical traits, as distributed sums."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "trait string, value string, rows bigint, odds_ratio double"


def level_odds(df: DataFrame, share: str, traits: Sequence[str], ridge: float = 1.0,
               rounds: int = 100) -> DataFrame:
    """(trait, value, rows, odds_ratio) of every distinct value of each trait, null too.

    A row's expected share has the log odds of a constant plus one effect per
    trait.  The effects minimise the log loss plus half ``ridge`` times their
    squares, so per trait they sum to 0 and their odds ratios multiply to 1.
    Rows with a null share are left out.  If all shares are 0 or all are 1,
    every odds ratio is 1.

    Equal rows are merged first.  Each Newton step is one aggregation over the
    pairs of levels that occur together; the driver holds one row and column
    per level, whatever the number of rows.
    """
    spark, names = df.sparkSession, [f"t{i}" for i in range(len(traits))]
    # A prefix tells the text of a value from null.
    text = [F.coalesce(F.concat(F.lit(f"{i}="), F.col(t).cast("string")), F.lit(f"{i}")).alias(n)
            for i, (t, n) in enumerate(zip(traits, names))]
    merged = df.where(F.col(share).isNotNull()).select(F.col(share).alias("share"), *text) \
        .groupBy(*names).agg(F.count("*").alias("n"), F.sum("share").alias("hits"))
    levels = merged.select(F.explode(F.array(*names)).alias("level"), "n", "hits").groupBy("level") \
        .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).orderBy("level").collect()
    place = {r["level"]: i for i, r in enumerate(levels)}
    effects = np.zeros(len(levels) + 1)  # the constant comes last
    if any(r["hits"] > 0 for r in levels) and any(r["hits"] < r["n"] for r in levels):
        numbers = spark.createDataFrame(list(place.items()), "level string, place int")
        for n in names:
            merged = merged.join(numbers.withColumnRenamed("level", n), n).drop(n) \
                .withColumnRenamed("place", f"p{n}")
        rows = merged.select("n", "hits", F.array(*[f"p{n}" for n in names], F.lit(len(levels)))
                             .alias("places")).persist()
        try:
            effects = _newton(rows, len(levels), ridge, rounds)
        finally:
            rows.unpersist()
    out = []
    for row, effect in zip(levels, effects):
        trait, known, value = row["level"].partition("=")
        out.append((traits[int(trait)], value if known else None, row["n"], math.exp(effect)))
    return spark.createDataFrame(out, SCHEMA)


def _newton(rows: DataFrame, levels: int, ridge: float, rounds: int) -> np.ndarray:
    """Effects and constant with the least loss; a step that raises the loss is halved."""
    shrink = np.append(np.full(levels, ridge), 0.0)
    at, step, least = np.zeros(levels + 1), np.zeros(levels + 1), math.inf
    for _ in range(rounds):
        slope, curve, loss = _sums(rows, at + step)
        loss += float(shrink @ (at + step) ** 2) / 2
        if loss > least + 1e-12 * abs(least) and np.abs(step).max() > 1e-9:
            step = step / 2
            continue
        at, least = at + step, loss
        step = np.linalg.solve(curve + np.diag(shrink), slope - shrink * at)
        if np.abs(step).max() < 1e-9:
            return at + step
    raise RuntimeError(f"the fit has not settled after {rounds} steps")


def _sums(rows: DataFrame, effects: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Slope and curvature of the log likelihood, and the log loss, at these effects."""
    table = F.lit(effects)
    odds = F.aggregate("places", F.lit(0.0), lambda total, i: total + F.get(table, i))
    chance = 1 / (1 + F.exp(-F.col("odds")))
    # ln(1 + e^odds), without overflow.
    soft = F.greatest("odds", F.lit(0.0)) + F.log1p(F.exp(-F.abs("odds")))
    scored = rows.withColumn("odds", odds).select(
        "places", (F.col("hits") - F.col("n") * chance).alias("slope"),
        (F.col("n") * chance * (1 - chance)).alias("curve"),
        (F.col("n") * soft - F.col("hits") * F.col("odds")).alias("loss"))
    found = scored.withColumn("i", F.explode("places")).withColumn("j", F.explode("places")) \
        .where("i <= j").groupBy("i", "j").agg(
            F.sum("slope").alias("slope"), F.sum("curve").alias("curve"),
            F.sum("loss").alias("loss")).collect()
    slope, curve, loss = np.zeros(len(effects)), np.zeros((len(effects),) * 2), 0.0
    for r in found:
        curve[r["i"], r["j"]] = curve[r["j"], r["i"]] = r["curve"]
        if r["i"] == r["j"]:
            # Every row holds the constant, so its place has the sum over all rows.
            slope[r["i"]], loss = r["slope"], r["loss"] if r["i"] == len(effects) - 1 else loss
    return slope, curve, loss
