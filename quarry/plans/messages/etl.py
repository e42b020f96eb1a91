"""Message ETL: join messages to their packed category strings and unpack the labels.

The category string packs ``name-digit`` items joined by ``;``.  Label
names come from the string of the lowest id (one small job); each label's
value is then read by name from every row, so rows whose items come in
another order still get the right values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import outer_join
from quarry.operators.profile import duplicate_count
from quarry.session import fresh_work_path
from quarry.sources.tables import read_table, table_scan, table_sink

MESSAGE_COLUMNS = ["id", "message", "original", "genre"]


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "messages")


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "categories")


def join_messages(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Full outer join on id: (id, message, original, genre, categories)."""
    joined = outer_join(messages.select(*MESSAGE_COLUMNS),
                        categories.select("id", "categories"), "id")
    return joined.select(*MESSAGE_COLUMNS, "categories")


def label_names_frame(categories: DataFrame) -> DataFrame:
    """(position, label) from the category string of the lowest id."""
    first = (categories.filter(F.col("categories").isNotNull() & F.col("id").isNotNull())
             .agg(F.min_by("categories", "id").alias("c")))
    items = first.select(F.posexplode(F.split("c", ";")).alias("pos", "item"))
    return items.select((F.col("pos") + 1).cast("int").alias("position"),
                        F.expr("left(item, length(item) - 2)").alias("label"))


def label_names(categories: DataFrame) -> list[str]:
    """The label names in order (one small job)."""
    rows = label_names_frame(categories).orderBy("position").collect()
    return [r["label"] for r in rows]


# One packed item: a name (which may itself contain `-`), `-`, and one character.
ITEM_PATTERN = r"(?:^|;)([^;]*)-([^;])(?=;|$)"


def packed_items(packed: Column | str) -> tuple[Column, Column]:
    """Names and values of the well-formed items of a packed string, in order."""
    c = F.col(packed) if isinstance(packed, str) else packed
    return (F.regexp_extract_all(c, F.lit(ITEM_PATTERN), F.lit(1)),
            F.regexp_extract_all(c, F.lit(ITEM_PATTERN), F.lit(2)))


def item_value(names: Column, values: Column, label: str) -> Column:
    """The character of the first item whose name is ``label``; null when there is none."""
    pos = F.array_position(names, F.lit(label))
    return F.when(pos > 0, F.element_at(values, pos.cast("int")))


def with_items(df: DataFrame, packed: str = "categories") -> DataFrame:
    """Add ``__names`` and ``__values``: two regular-expression passes per row."""
    names, values = packed_items(packed)
    return df.withColumns({"__names": names, "__values": values})


def expand_labels(joined: DataFrame, labels: list[str], packed: str = "categories"
                  ) -> DataFrame:
    """Replace the packed string by one integer column per label.

    Each item is matched by name; the value is its last character as an
    integer (null if it is not a digit, or if the row lacks the label).
    """
    others = [c for c in joined.columns if c != packed]
    staged = with_items(joined, packed)
    names, values = F.col("__names"), F.col("__values")
    return staged.select(*others, *[item_value(names, values, lb).try_cast("int").alias(lb)
                                    for lb in labels])


def etl_frame(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Joined, unpacked and de-duplicated messages: the stored messages table."""
    labels = label_names(categories)
    return expand_labels(join_messages(messages, categories), labels).dropDuplicates()


def messages_categories_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of messages and categories on id."""
    return join_messages(read_messages(spark, folder), read_categories(spark, folder))


def message_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the join and how many repeat an earlier row."""
    return duplicate_count(messages_categories_join(spark, folder))


def category_label_names(spark: SparkSession, folder: str) -> DataFrame:
    """The label names packed in the category strings, in order."""
    return label_names_frame(read_categories(spark, folder))


def label_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: rows whose item ends in 0, in 1, in anything else, or lack it.

    Each raw categories row (repeats counting) gives one row per item that it
    holds, the first if a label comes twice.  They are counted per label, and
    the rows that lack a label are the rest.
    """
    cats = read_categories(spark, folder)
    names, values = F.col("__names"), F.col("__values")
    items = with_items(cats).select(F.explode(F.filter(
        F.arrays_zip(names.alias("label"), values.alias("v"), F.transform(
            names, lambda name, i: F.array_position(names, name) == i + 1).alias("first")),
        lambda x: x["first"])).alias("item")).select("item.label", "item.v")
    v = F.col("v")
    counts = items.groupBy("label").agg(
        F.count_if(v == "0").alias("zeros"), F.count_if(v == "1").alias("ones"),
        F.count_if(~v.isin("0", "1")).alias("others"), F.count("*").alias("there"))
    rows = cats.select(F.count("*")).scalar()
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("zeros", "ones", "others")]
    return label_names_frame(cats).join(counts, "label", "left").orderBy("position").select(
        "label", *filled, (rows - F.coalesce("there", F.lit(0))).alias("missing"))


def messages_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated messages with one integer column per category label."""
    return etl_frame(read_messages(spark, folder), read_categories(spark, folder))


def store_messages(spark: SparkSession, folder: str, path: str | None = None) -> str:
    """Run the ETL and replace the stored messages table; returns its path."""
    target = path or fresh_work_path(spark, "messages-table")
    table_sink(messages_etl(spark, folder), target)
    return target


def load_messages_table(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """The stored messages table and its label names (every column after the fourth)."""
    df = table_scan(spark, path)
    return df, df.columns[len(MESSAGE_COLUMNS):]
