"""Byte-level byte-pair encoding and decoding by tree reduction.

A piece of text is encoded by halves.  Two encoded halves are joined by
encoding a window around the seam anew and widening it until the tokens on
either side of the window's edges stand as they are.  They do so when each
edge pair, encoded as one string, gives the same two tokens again: a token
sequence is the encoding of its text exactly if all its adjacent pairs are.
The join is associative, so any split of a piece gives the same tokens.
Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from quarry.sources.tables import read_table

# How text is cut before encoding: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_BYTES = 8
SHORT_BYTES = 48
CACHED_PIECES = 500_000


class PairEncoder(dict):
    """Maps a piece of text to its packed token ids; remembers a bounded number of pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.single = [bytes([b]) for b in range(256)]
        self.short: dict[bytes, list[bytes]] = {}
        self.stands: dict[tuple[bytes, bytes], bool] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        packed = np.array([self.ranks[t] for t in self.encode(piece.encode())], "<u4").tobytes()
        self[piece] = packed
        return packed

    def encode(self, data: bytes) -> list[bytes]:
        """The tokens of one piece, as byte strings."""
        if data in self.ranks:
            return [data]
        if len(data) <= LEAF_BYTES:
            return self.merged(data)
        middle = len(data) // 2
        return self.join(self.encode(data[:middle]), self.encode(data[middle:]))

    def merged(self, data: bytes) -> list[bytes]:
        """As ``merge``, remembering short strings, which recur far more often than whole words."""
        if len(data) > 2 * LEAF_BYTES:
            return self.merge(data)
        known = self.short.get(data)
        if known is None:
            if len(self.short) >= CACHED_PIECES:
                self.short.clear()
            known = self.short[data] = self.merge(data)
        return known

    def merge(self, data: bytes) -> list[bytes]:
        """Merge the leftmost pair of lowest rank until no pair is a token."""
        parts = [self.single[b] for b in data]
        get = self.ranks.get
        if len(parts) <= SHORT_BYTES:
            pairs = [get(a + b, 1 << 32) for a, b in zip(parts, parts[1:])]
            while pairs and (low := min(pairs)) < 1 << 32:
                i = pairs.index(low)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                del pairs[i]
                if i:
                    pairs[i - 1] = get(parts[i - 1] + parts[i], 1 << 32)
                if i < len(pairs):
                    pairs[i] = get(parts[i] + parts[i + 1], 1 << 32)
            return parts
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = [(rank, i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                   if (rank := get(a + b)) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, token = heapq.heappop(waiting)
            j = after[i]
            if not parts[i] or j == len(parts) or parts[i] + parts[j] != token:
                continue
            parts[i], parts[j] = token, b""
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (rank := get(token + parts[k])) is not None:
                    heapq.heappush(waiting, (rank, i, token + parts[k]))
            if (h := before[i]) >= 0 and (rank := get(parts[h] + token)) is not None:
                heapq.heappush(waiting, (rank, h, parts[h] + token))
        return [p for p in parts if p]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two encoded neighbours' common text."""
        out, back, wide = len(left) - 1, 1, 1
        while True:
            window = self.merged(b"".join(left[out:] + right[:back]))
            wide *= 2
            steady = True
            if out and not self.stand(left[out - 1], window[0]):
                out, steady = max(0, out - wide), False
            if back < len(right) and not self.stand(window[-1], right[back]):
                back, steady = min(len(right), back + wide), False
            if steady:
                return left[:out] + window + right[back:]

    def stand(self, a: bytes, b: bytes) -> bool:
        """Whether two adjacent tokens are what their common text encodes to."""
        known = self.stands.get((a, b))
        if known is None:
            if len(self.stands) >= CACHED_PIECES:
                self.stands.clear()
            known = self.stands[a, b] = self.merge(a + b) == [a, b]
        return known


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a vocabulary file of one base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _with_binary(df: DataFrame, name: str) -> StructType:
    return StructType([*(f for f in df.schema.fields if f.name != name),
                       StructField(name, BinaryType())])


def _map_column(df: DataFrame, source: str, target: str, worker) -> DataFrame:
    """Add ``target``, made by ``worker()`` from each value of ``source``."""
    kept = [c for c in df.columns if c != target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = worker()
        for batch in batches:
            made = pa.array([convert(x.as_py()) for x in batch.column(source)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), made], [*kept, target])

    return df.mapInArrow(run, _with_binary(df, target))


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text",
           ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    Null text is encoded as empty text: an empty, non-null value.  Every row
    stands alone, so repeated rows get equal ids and an empty table stays
    empty.  A column already named ``ids`` is replaced.  The vocabulary
    travels with the tasks; its size doesn't depend on the data.
    """
    # Workers keep what is broadcast, and with it the pieces that earlier tasks have encoded.
    shared = df.sparkSession.sparkContext.broadcast(PairEncoder(ranks))

    def worker():
        packed, pieces = shared.value.__getitem__, regex.compile(SPLIT_PATTERN)
        return lambda text: b"".join(map(packed, pieces.findall(text or "")))

    return _map_column(df, text, ids, worker)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids",
           decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give empty bytes."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def worker():
        token = {rank: data for data, rank in shared.value.items()}.__getitem__
        return lambda packed: b"".join(map(token, np.frombuffer(packed or b"", "<u4").tolist()))

    return _map_column(df, ids, decoded, worker)


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return token counts and checksums."""
    ranks = vocabulary()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode(encode(docs, ranks).drop("text"), ranks)
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
