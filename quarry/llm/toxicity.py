"""Toxicity by weak supervision.

Many simple voters look at a text.  Some need no labels: one for each group of a
lexicon of insults, and one for each pattern, such as an insult aimed at a person
or spelled with gaps.  Others look for words and word parts that labelled texts
show to go with toxicity.  A given label is one more vote.  A generative model of the votes, with
the true label unseen, estimates how often each voter fires on toxic and on
clean texts, and how the votes still correlate once the label is known;
correlated voters share their weight.  A linear classifier is then trained on
the label probabilities that this model gives.  It sees all words of a text and
their beginnings, hashed into a fixed number of features, so it also learns
from words that no voter knows, in any language.  The voters that need no labels
are features too, with a weight to begin with, so an insult counts even if no
labelled text has it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Labelled texts that a fit uses at most, chosen by a hash of the id.
SAMPLE_ROWS = 12_000
TOXIC_SCORE = 0.3
STEM_LETTERS = (4, 6, 8)
#: Places for hashed words and word parts; the rules' and the constant's follow.
FEATURES = 1 << 19
LEXICON = {
    "stupidity": ("clown", "cretin", "dumb", "fool", "idiot", "imbecile", "moron", "stupid"),
    "contempt": ("garbage", "loser", "pathetic", "scum", "trash", "vermin", "worthless"),
    "disgust": ("disgusting", "filth", "pig", "ugly"),
    "swearing": ("asshole", "bastard", "bitch", "damn", "shit"),
    "hostility": ("hate", "kill"),
}
#: Log odds that each rule adds before any label is seen.  Labels move them.
RULES = {"stupidity": 4.0, "contempt": 4.0, "disgust": 4.0, "swearing": 4.0, "hostility": 1.0,
         "aimed": 1.0, "disguised": 4.0, "shouting": 0.0}
LEARNED_VOTERS = 6
#: Texts in which a stem is seen, and the toxic share among them, for it to become a voter.
STEM_TEXTS, STEM_PRECISION = 8, 0.85
#: Share of given labels taken to be wrong.
LABEL_ERROR = 0.005

_WORD = re.compile(r"[^\W\d_]+")
_GROUP = {w: group for group, words in LEXICON.items() for w in words}
_STARTS = {w[:3] for w in _GROUP}
# Short insults begin many harmless words, so only these endings may follow them.
_INSULT = re.compile("(" + "|".join(w if len(w) > 4 else f"{w}(?=(?:s|d|ed|r|rs|er|ers)?$)"
                                    for w in _GROUP) + ")")
_PERSON = r"(?<!\w)(?:you|your|youre|du|ihr|tu|vous|eres|usted)(?:\W+\w+){0,3}?\W+"
_SPACED = re.compile(r"(?<!\w)(?:[^\W\d_][ .*_-]{1,2}){2,}[^\W\d_](?!\w)")
_MASKED = re.compile(r"(?<!\w)(?:[@$\d]?[^\W\d_]+(?:[*@$!\d]+[^\W\d_]+)+|[@$\d][^\W\d_]+)(?!\w)")
_PLAIN = str.maketrans("013457@$!", "oieastasi")


def stems(text: str | None) -> set[str]:
    """The different lower-cased words of a text, each whole, with a blank, and its beginnings."""
    words = set(_WORD.findall((text or "").lower()))
    return {w + " " for w in words} | {w[:n] for n in STEM_LETTERS for w in words if len(w) >= n}


def _disguised(text: str) -> bool:
    """Whether a lower-cased text spells an insult with gaps, signs or digits."""
    spaced = ["".join(_WORD.findall(m[0])) for m in _SPACED.finditer(text)]
    if any(w in s for s in spaced for w in _GROUP):
        return True
    masked = {m[0].translate(_PLAIN) for m in _MASKED.finditer(text)}
    return any(len(w) == len(m) and all(a in (b, "*") for a, b in zip(m, w))
               for m in masked for w in _GROUP)


def rules(text: str | None) -> set[str]:
    """The names of the rules that a text meets."""
    text = text or ""
    words, low = _WORD.findall(text), text.lower()
    insults = {w: m[1] for w in set(_WORD.findall(low)) if w[:3] in _STARTS
               and (m := _INSULT.match(w))}
    met = {_GROUP[w] for w in insults.values()}
    if insults and re.search(f"{_PERSON}(?:{'|'.join(insults)})(?!\\w)", low):
        met.add("aimed")
    if _disguised(low):
        met.add("disguised")
    if sum(len(w) > 1 and w.isupper() for w in words) > len(words) / 2:
        met.add("shouting")
    return met


def places(found: set[str], met: set[str]) -> np.ndarray:
    """The different features of a text with these stems and rules, the constant included."""
    return np.array([*{zlib.crc32(s.encode("utf-8", "replace")) % FEATURES for s in found},
                     *(FEATURES + i for i, rule in enumerate(RULES) if rule in met),
                     FEATURES + len(RULES)])


def first_weights(share: float) -> np.ndarray:
    """The rules' own weights, and a constant that gives other texts the probability ``share``."""
    return np.array([0.0] * FEATURES + [*RULES.values(), np.log(share / (1 - share))])


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Probability of label 1 per row of 0/1 votes, by expectation-maximisation.

    The first vote is the given label.  The search starts from it, it keeps its
    whole weight however much the voters agree with it, and its share of errors
    is fixed, so that the others can't drift away from it together.  A label of 0 speaks
    for a clean text; the silence of any other voter says nothing, as it may not
    know the language.
    """
    chance = np.clip(votes[:, 0], 0.02, 0.98)
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        weight = np.stack([1 - chance, chance])
        fires = (weight @ votes + 0.5 * votes.mean(0)) / (weight.sum(1, keepdims=True) + 0.5)
        fires = np.clip(fires, 1e-4, 1 - 1e-4)
        fires[:, 0] = LABEL_ERROR, 1 - LABEL_ERROR
        # What correlation is left within the labels tells how far voters repeat each other.
        left = votes - chance[:, None] * fires[1] - (1 - chance[:, None]) * fires[0]
        spread = np.sqrt((left ** 2).mean(0)) + 1e-6
        tied = np.abs(left.T @ left / len(votes) / np.outer(spread, spread))
        share = 1 / np.maximum(1, np.clip(tied, 0, 1).sum(1) - np.diag(tied) + 1)
        share[0] = 1
        evidence = votes * np.log(fires[1] / fires[0])
        evidence[:, 0] += (1 - votes[:, 0]) * np.log((1 - fires[1, 0]) / (1 - fires[0, 0]))
        odds = np.log(prior / (1 - prior)) + evidence @ share
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def linear_classifier(rows: list[np.ndarray], target: np.ndarray, first: np.ndarray,
                      ridge: float = 10.0) -> np.ndarray:
    """Logistic weight per feature, for targets between 0 and 1 and rows of present features.

    Weights are cheap where a feature goes with the target beyond chance, so a
    word seen once explains little.  What the rows don't tell stays as in
    ``first``.  Newton steps, each solved by conjugate
    gradients.
    """
    sizes = np.array([len(r) for r in rows])
    present, starts = np.concatenate(rows), np.cumsum(sizes) - sizes
    # Only features that occur take part; all others keep their first weight.
    known, present = np.unique(present, return_inverse=True)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(present, np.repeat(values, sizes), minlength=len(known))

    def loss(odds: np.ndarray, weights: np.ndarray) -> float:
        return (np.logaddexp(0, odds) - target * odds).sum() + ridge / 2 * (weights @ weights)

    seen, mean = total(np.ones(len(rows))), target.mean()
    scale = np.abs(total(target) - seen * mean) / np.sqrt(seen * mean * (1 - mean) + 1)
    scale[-1] = 10  # the constant
    start, weights = np.add.reduceat(first[known][present], starts), np.zeros(len(known))
    odds = start
    for _ in range(8):
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        left = scale * total(target - p) - ridge * weights
        step, way, size = np.zeros(len(known)), left.copy(), left @ left
        enough = 1e-4 * size
        for _ in range(12):
            if size <= enough:
                break
            along = np.add.reduceat((scale * way)[present], starts)
            curve = scale * total((p * (1 - p) + 1e-6) * along) + ridge * way
            far = size / (way @ curve)
            step += far * way
            left -= far * curve
            size, before = left @ left, size
            way = left + size / before * way
        along = np.add.reduceat((scale * step)[present], starts)
        before = loss(odds, weights)
        # A whole step can lead too far, and then the fit would never settle.
        while loss(odds + along, weights + step) > before and np.abs(step).max() > 1e-6:
            step, along = step / 2, along / 2
        weights, odds = weights + step, odds + along
        if np.abs(step).max() < 1e-3:
            break
    made = first.copy()
    made[known] += scale * weights
    return made


def learned_voters(found: list[set[str]], toxic: np.ndarray) -> list[set[str]]:
    """All stems that go with toxicity in the labelled texts, dealt out to the voters."""
    seen = Counter(s for f in found for s in f)
    bad = Counter(s for f, label in zip(found, toxic) if label for s in f)
    learned = [s for s, n in seen.items()
               if n >= STEM_TEXTS and bad[s] >= STEM_PRECISION * n]
    learned.sort(key=lambda s: (-bad[s], s))
    return [set(learned[i::LEARNED_VOTERS]) for i in range(LEARNED_VOTERS)]


def fit_labels(texts: list[str | None], toxic: np.ndarray) -> np.ndarray:
    """Weight per feature."""
    names: dict[str, str] = {}  # holds each stem once in memory, however many texts have it
    found = [{names.setdefault(s, s) for s in stems(t)} for t in texts]
    met = [rules(t) for t in texts]
    voters = learned_voters(found, toxic)
    votes = np.array([[label > 0, *(r in m for r in RULES), *(not f.isdisjoint(v) for v in voters)]
                      for f, m, label in zip(found, met, toxic)], float)
    prior = float(np.clip(toxic.mean(), 0.01, 0.99))
    if not votes.any():
        return first_weights(prior)
    return linear_classifier([places(f, m) for f, m in zip(found, met)],
                             label_model(votes, prior), first_weights(prior))


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
        label: str = "toxic", sample: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit on at most ``sample`` labelled texts, in one task.

    Rows with a null id or label teach nothing.  Without labelled texts the
    rules alone decide, and a text that meets none is toxic with a tenth's chance.
    """
    chosen = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("toxic")) \
        .where("id is not null and toxic is not null") \
        .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")) \
        .join(F.broadcast(chosen), "id").select(F.lit(0).alias("all"), "toxic", "text")

    def run(table: pa.Table) -> pa.Table:
        weights = fit_labels(table.column("text").to_pylist(), table.column("toxic").to_numpy())
        return pa.table({"weights": [weights.astype(np.float32).tobytes()]})

    found = rows.groupBy("all").applyInArrow(run, "weights binary").first()
    return np.frombuffer(found.weights, np.float32) if found else first_weights(0.1)


def toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text",
             score: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic.

    Null and empty texts hold no word and get the probability that the
    constant alone gives.  All rows stay; a column ``score`` is replaced.
    """
    kept = [c for c in docs.columns if c != score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.array([weights[places(stems(x.as_py()), rules(x.as_py()))].sum()
                             for x in batch.column(text)], float)
            made = pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), made],
                                             [*kept, score])

    schema = docs.select(*(F.col(f"`{c}`") for c in kept), F.lit(0.0).alias(score)).schema
    return docs.mapInArrow(run, schema)


def held_out(id: str = "doc_id") -> Column:
    """A fixed quarter of the ids, which labels are never learned from."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, with whether its label was held out from the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    weights = fit(docs, read_table(spark, folder, "labels").where(~held_out()))
    return toxicity(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
