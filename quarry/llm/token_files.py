"""Binary files of token ids, stored as compressed bit or byte planes.

A file holds the ids of whole documents one after the other.  Blocks of a
fixed number of ids are transposed, so that all lowest bytes (or bits) come
first, then all second ones, and so on; each such plane is compressed by
itself.  High planes of small ids are nearly empty, so this is smaller than
compressing ids as they are.  An index of the compressed sizes leads to any
id without unpacking the blocks before it.

Layout, all numbers little-endian::

    header   magic, bits in a plane, ids in a block, ids, documents, size of the document table
    table    compressed: one byte if the key is known, keys (int64), ids per document (uint64)
    index    compressed size (uint32) of every plane of every block
    planes   lowest first, block by block

Bytes after the last plane don't matter; the text writer adds a line break.

A corpus is a folder with ``files/file=<order>/tokens=<ids in it>/`` and
``index``, a table of each file's first position in the whole corpus.
"""

from __future__ import annotations

import math
import os
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import fresh_work_path
from quarry.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
MAGIC = b"IDPLANES"
HEADER = struct.Struct("<8sIIQQQ")
BLOCK_IDS = 1 << 16
#: Bytes of text that go to one task and its file.
TEXT_BYTES = 1 << 24
#: A task starts another file beyond so many ids.
FILE_IDS = 1 << 23
CACHED_PIECES = 1_200_000
ROWS_AT_ONCE = 256
# The white space of the vocabulary's split pattern.
BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECES = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")


class Encoder:
    """Encodes texts word by word and remembers a bounded number of words.

    The split pattern never takes a visible character and white space after it
    into one token, so words with the blanks before them can be encoded alone.
    """

    def __init__(self, vocabulary: str):
        self.vocabulary, self.tokenizer, self.known = vocabulary, None, {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
            from tokenizers import Tokenizer
            self.tokenizer = Tokenizer.from_str(self.vocabulary)
            self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        split = [PIECES.findall(text or "") for text in texts]
        pieces = list(chain.from_iterable(split))
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        made = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(made) if ids is None]
        new = list({pieces[i] for i in missing})
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(
                new, add_special_tokens=False)):
            self.known[piece] = array("I", found.ids).tobytes()
        for i in missing:
            made[i] = self.known[pieces[i]]
        ends = np.cumsum([0, *map(len, split)]).tolist()
        return [b"".join(made[a:b]) for a, b in pairwise(ends)]


def to_planes(ids: np.ndarray, bits: int) -> np.ndarray:
    """One row of bytes for each plane of ``bits`` (1 or 8) of the ids."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 8:
        return np.ascontiguousarray(octets.T)
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1)


def from_planes(planes: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`to_planes` took apart."""
    if bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=1, count=count).T, axis=1,
                             bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack(ids: np.ndarray, keys: list[int | None], counts: list[int], bits: int = 8,
         block: int = BLOCK_IDS) -> bytes:
    """A file of the documents with these keys and numbers of ids."""
    squeeze = zstandard.ZstdCompressor().compress
    table = squeeze(np.array([k is not None for k in keys], np.uint8).tobytes()
                    + np.array([k or 0 for k in keys], "<i8").tobytes()
                    + np.array(counts, "<u8").tobytes())
    planes = [squeeze(plane.tobytes()) for start in range(0, len(ids), block)
              for plane in to_planes(ids[start:start + block], bits)]
    return b"".join([HEADER.pack(MAGIC, bits, block, len(ids), len(keys), len(table)), table,
                     np.array([len(p) for p in planes], "<u4").tobytes(), *planes])


class TokenFile:
    """A packed file; ``keys`` and ``counts`` list its documents."""

    def __init__(self, data: bytes):
        magic, self.bits, self.block, self.size, documents, table = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        self.data, at = data, HEADER.size + table
        rows = zstandard.ZstdDecompressor().decompress(data[HEADER.size:at]) if documents else b""
        known = np.frombuffer(rows, np.uint8, documents)
        keys = np.frombuffer(rows, "<i8", documents, documents)
        self.counts = np.frombuffer(rows, "<u8", documents, 9 * documents).astype(np.int64)
        self.keys = pa.array(keys, pa.int64(), mask=known == 0)
        planes = math.ceil(self.size / self.block) * (32 // self.bits)
        sizes = np.frombuffer(data, "<u4", planes, at).astype(np.int64)
        self.places = np.concatenate([[0], np.cumsum(sizes)]) + at + 4 * planes

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids from position ``first`` up to ``last``; unpacks only their blocks."""
        unpack, each, found = zstandard.ZstdDecompressor().decompress, 32 // self.bits, []
        for b in range(first // self.block, math.ceil(last / self.block)):
            count = min(self.block, self.size - b * self.block)
            planes = [unpack(self.data[self.places[i]:self.places[i + 1]])
                      for i in range(b * each, (b + 1) * each)]
            found.append(from_planes(np.frombuffer(b"".join(planes), np.uint8).reshape(each, -1),
                                     self.bits, count))
        start = first // self.block * self.block
        return np.concatenate(found or [np.zeros(0, "<u4")])[first - start:last - start]


def write_tokens(df: DataFrame, path: str, vocabulary: str, key: str = "doc_id",
                 text: str = "text", end: int = 0, bits: int = 8) -> str:
    """Encode each whole text and write all ids, in ascending order of ``key``, below ``path``.

    ``vocabulary`` is the content of a tokenizers JSON file with byte-level
    pairs and no normaliser.  Each document ends with the id ``end``; null and
    empty texts are that id alone.  Documents without a key come first.  Rows
    that repeat a key all stay, in an order that follows their texts.  An
    empty table gives a corpus without files.
    """
    docs = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    spark, order = df.sparkSession, ["key", F.xxhash64("text")]
    if not rows:
        spark.createDataFrame([], "file long, start long, tokens long").write.parquet(
            f"{path}/index")
        return path
    shared = spark.sparkContext.broadcast(Encoder(vocabulary))
    stop, limit = np.array([end], "<u4").tobytes(), 4 * FILE_IDS

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24
        keys, packed, held = [], [], 0

        def file() -> pa.RecordBatch:
            counts = [len(p) // 4 for p in packed]
            ids = np.frombuffer(b"".join(packed), "<u4")
            return pa.RecordBatch.from_pydict({
                "content": pa.array([pack(ids, keys, counts, bits)], pa.binary()),
                "file": [number], "tokens": [len(ids)]})

        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = [ids + stop for ids in shared.value(part.column(1).to_pylist())]
                for k, ids in zip(part.column(0).to_pylist(), made):
                    if packed and held + len(ids) > limit:
                        yield file()
                        number, keys, packed, held = number + 1, [], [], 0
                    keys.append(k)
                    packed.append(ids)
                    held += len(ids)
        if packed:
            yield file()

    # The text writer puts the bytes of each value in the file as they are.
    docs.repartitionByRange(math.ceil((size or 1) / TEXT_BYTES), *order) \
        .sortWithinPartitions(*order) \
        .mapInArrow(files, "content binary, file long, tokens long") \
        .withColumn("content", F.col("content").cast("string")) \
        .write.partitionBy("file", "tokens").text(f"{path}/files")
    # Folder names tell all that the index needs, so no file is opened for it.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    _files(spark, path).select(
        "file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens") \
        .write.parquet(f"{path}/index")
    return path


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/files").select(
        F.col("file").cast("long").alias("file"), F.col("tokens").cast("long").alias("tokens"),
        "content")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids) of each document in a corpus written by :func:`write_tokens`.

    ``start`` is the number of ids of all documents before it; ``ids`` are
    packed as little-endian unsigned 32-bit integers.
    """
    schema = "key long, start long, n_tokens long, ids binary"
    index = spark.read.schema("file long, start long, tokens long").parquet(f"{path}/index")
    if index.isEmpty():
        return spark.createDataFrame([], schema)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(*batch.columns):
                file = TokenFile(data.as_py())
                ends = np.concatenate([[0], np.cumsum(file.counts)])
                first = 0
                while first < len(file.counts):
                    last = int(np.searchsorted(ends, ends[first] + 16 * file.block, "right")) - 1
                    last = max(first + 1, last)
                    ids = file.read(int(ends[first]), int(ends[last]))
                    places = (ends[first:last + 1] - ends[first]) * 4
                    yield pa.RecordBatch.from_arrays([
                        file.keys[first:last], pa.array(ends[first:last] + start.as_py()),
                        pa.array(file.counts[first:last]), pa.Array.from_buffers(
                            pa.binary(), last - first,
                            [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(ids)])],
                        ["key", "start", "n_tokens", "ids"])
                    first = last

    return _files(spark, path).drop("tokens").join(index, "file").select("start", "content") \
        .mapInArrow(documents, schema)


def vocabulary(folder: str | None = None) -> str:
    """The English vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)) as file:
        return file.read()


def store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to token files and list each document as read from them."""
    path = write_tokens(read_table(spark, folder, "documents"), fresh_work_path(spark, "tokens"),
                        vocabulary())
    return read_tokens(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
