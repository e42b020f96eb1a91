"""Text features as Spark expressions.

Tokenizing, counting and weighting are array and regex expressions in the
JVM; per-document work is an ``explode`` followed by a grouped count, and
corpus statistics (document frequencies, the document count) are grouped
aggregates or scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import stored

# Terms for counting and weighting: maximal runs of two or more Unicode
# letters, digits or underscores, taken from the lower-cased text.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Tokens of the length feature: runs of letters, digits and underscores,
# plus every other single character that is not white space.
LENGTH_TOKEN_PATTERN = r"(?U)[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]"
# Cleaned word tokens are built from ASCII letters and digits only.
NON_ASCII_WORD = r"[^a-zA-Z0-9]"


def terms(text: Column | str) -> Column:
    """Array of terms of the lower-cased text, in order, repeats kept."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(TERM_PATTERN), F.lit(0))


def bigrams(term_array: Column) -> Column:
    """Consecutive term pairs joined by one blank; empty for fewer than two terms."""
    pairs = F.transform(F.sequence(F.lit(1), F.size(term_array) - 1),
                        lambda i: F.concat(F.get(term_array, i - 1), F.lit(" "),
                                           F.get(term_array, i)))
    return F.when(F.size(term_array) >= 2, pairs).otherwise(F.array().cast("array<string>"))


def length_tokens(text: Column | str) -> Column:
    """Number of length tokens in the raw text (0 for empty or blank text)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_count(c, F.lit(LENGTH_TOKEN_PATTERN)).cast("bigint")


def ascii_words(text: Column | str) -> Column:
    """Pieces of ASCII letters and digits, in order; everything else separates."""
    c = F.col(text) if isinstance(text, str) else text
    pieces = F.split(F.regexp_replace(c, NON_ASCII_WORD, " "), " ")
    return F.filter(pieces, lambda x: x != F.lit(""))


def documents(messages: DataFrame, text: str = "message") -> DataFrame:
    """Distinct non-null texts, compared exactly, as column ``message``."""
    return (messages.filter(F.col(text).isNotNull())
            .select(F.col(text).alias("message")).distinct())


def _occurrences(rows: DataFrame, keep: str) -> DataFrame:
    """``keep``, ``item`` and ``count`` for each different item of the array ``items``.

    Items are sorted within their row and counted as runs, so nothing is
    shuffled.  The outer generator keeps Spark from moving a filter below the
    array, which would then be built twice.
    """
    ordered = rows.select(keep, F.array_sort("items").alias("items"))
    starts = F.filter(F.transform("items", lambda x, i: F.when(
        ~x.eqNullSafe(F.get("items", i - 1)), i)), lambda i: i.isNotNull())
    runs = ordered.select(keep, "items", starts.alias("starts"))
    return runs.select(keep, F.inline_outer(F.transform("starts", lambda start, j: F.struct(
        F.get("items", start).alias("item"),
        (F.coalesce(F.get("starts", j + 1), F.size("items")) - start).cast("bigint")
        .alias("count"))))).where("item is not null")


def term_counts(docs: DataFrame, keep: str = "message") -> DataFrame:
    """(``keep``, term, count) for every document and term occurring in it."""
    rows = docs.select(keep, terms("message").alias("items"))
    return _occurrences(rows, keep).withColumnRenamed("item", "term")


def ngram_counts(docs: DataFrame) -> DataFrame:
    """(message, term, n, count) for unigrams (n = 1) and bigrams (n = 2)."""
    t = docs.select("message", terms("message").alias("t"))
    rows = t.select("message", F.concat(
        F.transform("t", lambda x: F.struct(x.alias("term"), F.lit(1).alias("n"))),
        F.transform(bigrams(F.col("t")), lambda x: F.struct(x.alias("term"),
                                                              F.lit(2).alias("n"))),
    ).alias("items"))
    return _occurrences(rows, "message").select("message", "item.term", "item.n", "count")


def document_frequencies(counts: DataFrame) -> DataFrame:
    """(term, total_count, doc_freq) over (message, term, count) rows."""
    return counts.groupBy("term").agg(F.sum("count").alias("total_count"),
                                      F.count(F.lit(1)).alias("doc_freq"))


def vocabulary(counts: DataFrame, size: int = 10000) -> DataFrame:
    """(term, rank, total_count, doc_freq): the ``size`` terms of highest total count.

    Ties are broken by term.  The cut is a distributed top-k (each task
    keeps its best ``size``), so only ``size`` rows meet in the final
    ranking window.
    """
    if size <= 0:
        raise ValueError("size must be positive")
    freq = document_frequencies(counts)
    top = freq.orderBy(F.desc("total_count"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return top.select("term", F.row_number().over(w).cast("int").alias("rank"),
                      F.col("total_count").cast("bigint"), F.col("doc_freq").cast("bigint"))


def tfidf(docs: DataFrame, use_idf: bool = True) -> DataFrame:
    """(message, term, weight): count times smoothed idf, unit length per document.

    idf(t) = ln((1 + n) / (1 + df(t))) + 1 with n the rows of ``docs``,
    those without terms included.  The document count is a scalar subquery;
    the per-document norm is a window over the document's own terms.  The idf
    table is stored, so that the join on a very frequent term can be split.  Until
    the last join a digest stands for the text, which is shuffled only once.
    """
    keyed = docs.select(F.unhex(F.md5("message")).alias("doc"), "message")
    counts = term_counts(keyed, "doc")
    if use_idf:
        n_docs = docs.select(F.count(F.lit(1))).scalar()
        freq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        idf = stored(freq.select("term", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df")))
                                          + F.lit(1.0)).alias("idf")), "idf")
        raw = counts.join(idf, "term").select(
            "doc", "term", (F.col("count") * F.col("idf")).alias("raw"))
    else:
        raw = counts.select("doc", "term", F.col("count").cast("double").alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("doc")))
    weights = raw.select("doc", "term", (F.col("raw") / norm).alias("weight"))
    return weights.join(keyed, "doc").select("message", "term", "weight")


def clean_tokens(rows: DataFrame, stop_words: DataFrame, lemmas: DataFrame,
                 key: list[str], text: str = "message", out: str = "tokens") -> DataFrame:
    """Add ``out``: ASCII word tokens without stop words, lemmatized, lower-cased.

    Stop words are removed and lemmas replaced case-sensitively, before
    lower-casing.  Both word lists are joined to the tokens, so they may have
    any size; of a form listed twice the first lemma in order counts.  ``key``
    names the columns that tell rows apart; a digest of them travels with the
    tokens.  A row without tokens gets an empty array.
    """
    rows = rows.withColumn("__row", F.unhex(F.md5(F.to_json(F.struct(*key)))))
    tokens = rows.select("__row", F.posexplode_outer(ascii_words(text)).alias("__pos", "__token")) \
        .where("__token is not null")
    stop = stop_words.select(F.col("word").alias("__token"))
    base = lemmas.groupBy(F.col("form").alias("__token")).agg(F.min("lemma").alias("__lemma"))
    cleaned = tokens.join(stop, "__token", "left_anti").join(base, "__token", "left") \
        .groupBy("__row").agg(F.array_sort(F.collect_list(F.struct(
            "__pos", F.lower(F.coalesce("__lemma", "__token")).alias("w")))).alias("__words"))
    return rows.join(cleaned, "__row", "left").drop("__row").withColumn(
        out, F.coalesce(F.col("__words.w"), F.array().cast("array<string>"))).drop("__words")
