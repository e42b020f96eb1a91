"""From raw documents to token ids: select, deduplicate, decontaminate, encode.

``run(spark, folder)`` applies the stages in order to the documents table of
a folder.  Each stage takes (spark, docs, folder) and works on all that the
stage before it kept; what it returns is written and read back.  All but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_pair, contamination, passages, quality, simhash
from quarry.llm.storage import stored
from quarry.sources.tables import read_table


KEYS = ("doc_id", "text")


def packed(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in one, so that no name clashes with a stage's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in KEYS]
    return docs.select(*KEYS, F.struct(*others or [F.lit(0)]).alias("others"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the columns that :func:`packed` put together."""
    return docs.select([F.col(c) if c in KEYS else F.col("others")[c].alias(c) for c in columns])


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier doesn't take for junk."""
    rated = quality.rated_documents(spark, packed(docs), folder)
    return unpacked(rated.where(quality.kept()), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates.

    Of rows that repeat this id, one stays.  Rows without an id all stay, as
    nothing tells which of them a group means.
    """
    groups = simhash.near_duplicates(docs).where("id is not null") \
        .groupBy(F.col("id").alias("doc_id")) \
        .agg(F.min("component").alias("component"), F.count("*").alias("rows"))
    groups = stored(groups.where("component < doc_id or rows > 1"), "copies")
    repeated = docs.join(groups.where("component = doc_id").select("doc_id"), "doc_id") \
        .dropDuplicates(["doc_id"])
    return docs.join(groups.select("doc_id"), "doc_id", "left_anti").select(docs.columns) \
        .union(repeated.select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    cut = passages.remove_repeats(packed(docs), carry=("others",))
    return unpacked(cut.where("n_removed = 0 or n_removed < n_words"), docs.columns) \
        .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item.

    Texts are searched by their digest, so documents without an id are judged too.
    """
    keyed = packed(docs).withColumn("digest", F.sha2("text", 256))
    found = contamination.contained_items(keyed, read_table(spark, folder, "benchmark"), "digest")
    clean = keyed.join(found.select(F.col("id").alias("digest")).distinct(), "digest", "left_anti")
    return unpacked(clean, docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids, packed as little-endian unsigned 32-bit integers."""
    coded = byte_pair.encode(docs, byte_pair.vocabulary()).drop("text")
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", select_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus made from the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
