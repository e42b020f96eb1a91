"""Finds short test items inside long documents by size-partitioned MinHash containment.

Items are partitioned by their number of word shingles.  An item's sketch is
its shingles of smallest hash, and its class decides how many: one more than
may be missing from a document that still contains the item to the wanted
degree.  So every such document holds a sketch shingle, however long it is,
which fixed-length signatures of whole documents can't promise.  Documents
are probed only with hashes below the largest in any sketch, and those too
short for an item are passed over.  Candidate pairs are then verified on the
exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Sketches of at most this many rows are sent to every task; more are joined by shuffling.
BROADCAST_ROWS = 100_000


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(size: int) -> Column:
    """Hashes of the word sequences of length ``size`` in ``tokens``, repeats included."""
    token = F.col("tokens")
    return F.transform(F.slice(token, 1, F.greatest(F.size(token) - (size - 1), F.lit(0))),
                       lambda word, i: F.xxhash64(word, *(F.get(token, i + k)
                                                          for k in range(1, size))))


def _shingled(sizes: list[int]) -> Column:
    """One array of shingle hashes of all ``sizes``."""
    parts = [_shingles(s) for s in sizes]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def contained_items(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text",
                    size: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """(id, item, shingles, contained) for each item that a document contains.

    ``contained`` is the share of the item's different shingles that the
    document has, at least ``containment``.  An item of fewer words than a
    shingle is one shingle of its own length; one without words, or null, is
    found nowhere.  Null and empty documents contain nothing, and neither do
    rows with a null id or item id appear.  Repeated rows are found once.
    """
    texts = items.select(F.col(item_id).alias("item"), words(F.col(item_text)).alias("tokens")) \
        .where("item is not null and size(tokens) > 0")
    sizes = sorted(r[0] for r in texts.select(F.least(F.size("tokens"), F.lit(size)))
                   .distinct().collect())
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null")
    if not sizes:
        return docs.select("id", F.lit(None).cast(items.schema[item_id].dataType).alias("item"),
                           F.lit(0).alias("shingles"), F.lit(0.0).alias("contained")).limit(0)
    by_size = F.coalesce(*(F.when(F.least(F.size("tokens"), F.lit(size)) == s,
                                  _shingles(s)) for s in sizes))
    texts = texts.select("item", F.array_sort(F.array_distinct(by_size)).alias("hashes")) \
        .dropDuplicates(["item"])
    missing = F.floor(F.size("hashes") * F.lit(1 - containment) + F.lit(1e-9)).cast("int")
    sketch = texts.select("item", F.size("hashes").alias("shingles"), F.explode(
        F.slice("hashes", F.lit(1), missing + 1)).alias("hash")).checkpoint()
    rows, highest = sketch.agg(F.count("*"), F.max("hash")).first()
    if rows <= BROADCAST_ROWS:
        sketch = F.broadcast(sketch)

    tokens = docs.select("id", words(F.coalesce("text", F.lit(""))).alias("tokens"))
    probes = tokens.select("id", F.coalesce(F.size("tokens"), F.lit(0)).alias("n"), F.filter(
        _shingled(sizes), lambda h: h <= F.lit(highest)).alias("hashes")) \
        .select("id", "n", F.explode_outer("hashes").alias("hash"))
    # An outer explode: Spark would move the filter that a plain one implies below the split
    # into words, and then split the text again for each word.
    fits = F.col("n") >= F.ceil(F.col("shingles") * F.lit(containment) - F.lit(1e-9))
    # Read back from a table, the pairs have a known size, and Spark moves the texts only if
    # the pairs are too many to send around.
    pairs = stored(probes.join(sketch, "hash").where(fits).select("id", "item").distinct(),
                   "candidates")

    found = pairs.join(docs, "id").withColumn("tokens", words(F.col("text"))) \
        .select("id", "item", _shingled(sizes).alias("present")) \
        .join(texts, "item").select("id", "item", F.size("hashes").alias("shingles"),
                                    F.size(F.array_intersect("hashes", "present")).alias("shared"))
    return found.select("id", "item", "shingles", (F.col("shared") / F.col("shingles"))
                        .alias("contained")).where(F.col("contained") >= containment - 1e-9) \
        .dropDuplicates(["id", "item"])


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the share of it found."""
    found = contained_items(read_table(spark, folder, "documents"),
                            read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"),
                        "shingles", "contained")
