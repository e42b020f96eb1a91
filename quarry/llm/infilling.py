"""Fill-in-middle transformation of texts by displacement, and back.

A text is cut into prefix, middle and suffix at line ends, and the parts are
put in another order behind markers, so that a model learns to fill gaps.
All texts of a slice move at once: a difference array over the slice's bytes
holds by how much the displacement changes at each cut, its cumulative sum
is every byte's own displacement, and one scatter writes the output.
The way back finds the markers and gathers the bytes from where they went.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.llm.batches import text_slices
from quarry.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
WIDTH = 3
#: Order of (prefix, middle, suffix) in the output of each form; plain texts stay as they are.
FORMS = {"psm": (0, 2, 1), "spm": (1, 2, 0)}
_ADDED = (("n", LongType()), ("form", StringType()), ("prefix_chars", LongType()),
          ("middle_chars", LongType()), ("output", StringType()))


def _draws(keys: list, seed: int) -> np.ndarray:
    """Four unsigned 32-bit numbers for each key, the same wherever the row is processed."""
    digests = (hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).digest() for k in keys)
    return np.frombuffer(b"".join(d[:16] for d in digests), ">u4").reshape(-1, 4).astype(np.int64)


def _markers(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of each marker that lies within one text."""
    if len(data) < WIDTH:
        return np.zeros(0, np.int64)
    letter = data[1:-1]
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">"))
                        & ((letter == ord("P")) | (letter == ord("S")) | (letter == ord("M"))))
    return at[np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + 2, "right")]


def _displacement(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Each byte's shift, where stretch i begins at ``starts[i]`` and moves by ``shifts[i]``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.cumsum(change[:-1])


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)) \
        .cast(pa.string())


def _rearranged(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, rate: int,
                spm: int) -> list[pa.Array]:
    """The columns of ``_ADDED`` for the texts between ``offsets``."""
    start, end = offsets[:-1], offsets[1:]
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, offsets)
    full = np.diff(before)
    open_end = end > start
    open_end[open_end] = data[end[open_end] - 1] != 10
    units = full + open_end

    plain = (start == end) | (draws[:, 2] % 100 >= rate)
    plain[np.searchsorted(offsets, _markers(data, offsets), "right") - 1] = True
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < spm, "spm", "psm"))

    breaks = np.append(breaks, 0)

    def position(cut: np.ndarray) -> np.ndarray:
        """Where ``cut`` units of each text end."""
        line_end = breaks[np.clip(before[:-1] + cut - 1, 0, len(breaks) - 1)] + 1
        return np.where(cut == 0, start, np.where(cut > full, end, line_end))

    cuts = draws[:, :2] % (units + 1)[:, None]
    first, second = position(cuts.min(1)), position(cuts.max(1))
    first, second = np.where(plain, start, first), np.where(plain, start, second)

    sizes = np.stack([first - start, second - first, end - second])
    out = np.concatenate([[0], np.cumsum(end - start + 3 * WIDTH * ~plain)])
    target = np.tile(out[:-1], (3, 1))
    for name, order in FORMS.items():
        mine, place = form == name, out[:-1] + WIDTH
        for part in np.argsort(order):
            target[part, mine] = place[mine]
            place = place + sizes[part] + WIDTH
    source = np.stack([start, first, second])
    shift = _displacement(source.T.ravel(), (target - source).T.ravel(), len(data))
    moved = np.empty(out[-1], np.uint8)
    moved[np.arange(len(data)) + shift] = data
    for part, marker in enumerate((PREFIX, MIDDLE, SUFFIX)):
        for i, byte in enumerate(marker):
            moved[target[part, ~plain] - WIDTH + i] = byte

    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [pa.array(units, pa.int64()), pa.array(form.tolist(), pa.string()),
            pa.array(points[first] - points[start], pa.int64(), mask=plain),
            pa.array(points[second] - points[first], pa.int64(), mask=plain),
            _strings(moved, out)]


def _restored(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> pa.Array:
    """The texts from which outputs of the given forms were made."""
    start, end = offsets[:-1], offsets[1:]
    moved = np.isin(form, list(FORMS))
    at = _markers(data, offsets)
    text = np.searchsorted(offsets, at, "right") - 1
    at = at[moved[text]]
    if (np.bincount(text[moved[text]], minlength=len(form))[moved] != 3).any():
        raise ValueError("an output has not the three markers that its form calls for")
    at = at.reshape(-1, 3)
    begin, stop = at + WIDTH, np.concatenate([at[:, 1:], end[moved, None]], 1)
    source = np.stack([start, start, start], 1)
    sizes = np.zeros_like(source)
    sizes[:, 2] = end - start
    order = np.array([FORMS[f] for f in form[moved].tolist()], np.int64).reshape(-1, 3)
    source[moved] = np.take_along_axis(begin, order, 1)
    sizes[moved] = np.take_along_axis(stop - begin, order, 1)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    shift = _displacement(ends[:-1], source.ravel() - ends[:-1], ends[-1])
    return _strings(data[np.arange(ends[-1]) + shift], ends[::3])


def _with(df: DataFrame, added: tuple) -> tuple[list[str], StructType]:
    """Columns that stay, and the schema with ``added``, which replace those of equal names."""
    names = {name.lower() for name, _ in added}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    return [f.name for f in kept], StructType([*kept, *(StructField(n, t) for n, t in added)])


def fill_in_middle(df: DataFrame, text: str = "text", key: str = "doc_id", rate: int = 100,
                   spm: int = 50, seed: int = 7) -> DataFrame:
    """Add each text's fill-in-middle ``output`` and how it was made.

    ``rate`` percent of the texts are rearranged, ``spm`` percent of them with
    the suffix first.  ``n`` is the number of lines; ``form`` is ``psm``,
    ``spm`` or ``plain``; ``prefix_chars`` and ``middle_chars`` count code
    points and are null for plain texts.  Cuts depend on ``seed`` and ``key``
    alone, so rows that repeat a key are cut alike if their texts are equal.
    Null and empty texts, and those that hold a marker already, stay plain; a
    null key counts as an empty one.  Columns of the added names are replaced.
    """
    kept, schema = _with(df, _ADDED)
    source = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column(source.index(text)), batch.column(source.index(key))
            for first, last, data, offsets in text_slices(texts):
                part = batch.slice(first, last - first)
                draws = _draws(keys[first:last].to_pylist(), seed)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(source.index(c)) for c in kept),
                     *_rearranged(data, offsets, draws, rate, spm)], schema.names)

    return df.mapInArrow(run, schema)


def restore(df: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """Add ``restored``, the text from which an output of the given form was made.

    Null outputs give empty texts, and outputs of form ``plain`` or null are
    the text itself.  An output without its three markers is an error.
    """
    kept, schema = _with(df, (("restored", StringType()),))
    source = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = np.array(batch.column(source.index(form)).to_pylist(), object)
            for first, last, data, offsets in text_slices(batch.column(source.index(output))):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(source.index(c)) for c in kept),
                     _restored(data, offsets, forms[first:last])], schema.names)

    return df.mapInArrow(run, schema)


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document, restore it again, and return lengths and checksums."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return restore(fill_in_middle(docs).drop("text")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
