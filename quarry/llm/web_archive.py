"""Converts legacy ARC archives to WARC, and reads WARC archives back.

An ARC file starts with a version block that names the header fields of its
records; version 1 has five, version 2 ten.  Each record is a header line,
as many bytes as the line declares, and a line break.  The conversion works
out what WARC wants and ARC lacks: record identifiers, ISO timestamps, record
types and payload digests.  Of captures with equal payloads the latest is
kept whole, and the others become revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored

#: Header fields of a record by the version that the file's first block states.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename",
          "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_BATCH = 500
RECORDS_PER_FILE = 20_000
_CAPTURE = "url string, ip string, date string, headers binary, payload binary, digest string"
_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _batches(rows: Iterator[tuple], names: list[str], schema: pa.Schema
             ) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, bytes))
        if len(held) == RECORDS_PER_BATCH or size > 1 << 23:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], schema)


def arc_records(data: bytes) -> Iterator[dict[str, str | bytes]]:
    """The records of one ARC file, plain or compressed, without its version block."""
    file = io.BytesIO(data)
    file = gzip.open(file) if data[:2] == b"\x1f\x8b" else file
    fields = ()
    while line := file.readline():
        if not line.strip():
            continue
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text.startswith("filedesc:"):
            block = file.read(int(text.rsplit(" ", 1)[1]))
            fields = ARC_FIELDS[block.split(None, 1)[0].decode()]
            continue
        # Only a URL may hold blanks, so the fields are counted from the end.
        record = dict(zip(fields, text.rsplit(" ", len(fields) - 1)))
        record["body"] = body = file.read(int(record["length"]))
        if len(body) < int(record["length"]):
            raise ValueError(f"record of {record['url']} ends early")
        yield record


def read_arc(files: DataFrame, content: str = "content") -> DataFrame:
    """The captures in ARC files given as rows of bytes, as ``binaryFile`` reads them.

    ``headers`` is the HTTP header block if a record starts with one, else
    empty, and ``payload`` what follows.  Null and empty files hold nothing.
    A file is read in one task, as its records can be found only in order.
    """
    schema = pa.schema([("url", pa.string()), ("ip", pa.string()), ("date", pa.string()),
                        ("headers", pa.binary()), ("payload", pa.binary()),
                        ("digest", pa.string())])

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for data in batch.column(0):
                for r in arc_records(data.as_py() or b""):
                    headers, found, payload = r["body"].partition(b"\r\n\r\n") \
                        if r["body"].startswith(b"HTTP/") else (b"", b"", r["body"])
                    yield (r["url"], r["ip"], r["date"], headers + found, payload,
                           payload_digest(payload))

    return files.select(content).mapInArrow(
        lambda batches: _batches(captures(batches), schema.names, schema), _CAPTURE)


def _iso(date: str) -> str:
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _identifier(url: str, date: str, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {digest}')}>"


def _record(kind: str, identifier: str, date: str, block: bytes, **fields: str) -> bytes:
    """One WARC record up to the two line breaks that end it."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {identifier}",
             f"WARC-Date: {date}", *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items()),
             f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block


def _converted(row: dict) -> bytes:
    date, payload = _iso(row["date"]), row["payload"]
    headers = row["headers"] or b"HTTP/1.0 200 OK\r\n\r\n"
    if not _LENGTH.search(headers):
        headers = headers[:-2] + b"Content-Length: %d\r\n\r\n" % row["bytes"]
    fields = {"WARC_Target_URI": row["url"], "WARC_IP_Address": row["ip"],
              "WARC_Payload_Digest": f"sha1:{row['digest']}",
              "Content_Type": "application/http; msgtype=response"}
    own = _identifier(row["url"], row["date"], row["digest"])
    if row["kept_date"] is None:
        return _record("response", own, date, headers + payload, **fields)
    return _record("revisit", own, date, headers, **fields, WARC_Profile=REVISIT_PROFILE,
                   WARC_Refers_To=_identifier(row["kept_url"], row["kept_date"], row["digest"]),
                   WARC_Refers_To_Target_URI=row["kept_url"],
                   WARC_Refers_To_Date=_iso(row["kept_date"]))


def write_warc(captures: DataFrame, path: str, least_bytes: int = 0,
               latest: tuple[str, ...] = ()) -> str:
    """Write captures as compressed WARC files into a new folder.

    Of equal payloads of at least ``least_bytes``, the capture of the greatest
    ``latest`` columns, then date, then URL, is a response and the others are
    revisits without the payload; captures alike in all of these are all
    responses.  A null payload counts as an empty one, and captures without
    URL or date get ``unknown:`` and the year 1970.  No file has more than
    ``RECORDS_PER_FILE`` records, as each is read back as a whole.
    """
    nothing = {"url": "unknown:", "date": "19700101000000", "digest": payload_digest(b"")}
    captures = captures.withColumns({
        "payload": F.coalesce("payload", F.lit(b"")),
        **{c: F.coalesce(c, F.lit(value)) for c, value in nothing.items()}})
    rank = F.struct(*latest, "date", "url")
    # Stored, so that Spark can split the join on a payload that very many captures share.
    kept = stored(captures.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                  .agg(F.max(rank).alias("kept"), F.count("*").alias("copies"))
                  .where("copies > 1").drop("copies"), "kept-payloads")
    other = F.col("kept") != rank
    marked = captures.join(kept, "digest", "left").select(
        "url", "ip", "date", "headers", "digest", F.when(other, F.lit(b"")).otherwise(
            F.col("payload")).alias("payload"), F.octet_length("payload").alias("bytes"),
        F.when(other, F.col("kept.date")).alias("kept_date"),
        F.when(other, F.col("kept.url")).alias("kept_url"))
    schema = pa.schema([("record", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes]]:
        first = True
        for batch in batches:
            for row in batch.to_pylist():
                if first:
                    first = False
                    about = b"software: quarry\r\nformat: WARC File Format 1.1\r\n"
                    yield (_record("warcinfo", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, path)}>",
                                   _iso(row["date"]), about,
                                   Content_Type="application/warc-fields"),)
                yield (_converted(row),)

    # The text writer puts each value's bytes in the file as they are, and ends each record.
    marked.mapInArrow(lambda b: _batches(records(b), schema.names, schema), "record binary") \
        .select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n") \
        .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    return path


def warc_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record, by declared length."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits in a folder of compressed WARC files.

    ``bytes`` is the length of the full payload, which a revisit's HTTP header
    still states; ``payload`` is null for revisits.
    """
    schema = pa.schema([("type", pa.string()), ("id", pa.string()), ("url", pa.string()),
                        ("date", pa.string()), ("digest", pa.string()), ("bytes", pa.int64()),
                        ("refers_to", pa.string()), ("refers_to_url", pa.string()),
                        ("payload", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for data in batch.column(0):
                for fields, block in warc_records(gzip.open(io.BytesIO(data.as_py()))):
                    kind = fields["warc-type"]
                    if kind not in ("response", "revisit"):
                        continue
                    headers, _, payload = block.partition(b"\r\n\r\n")
                    size = len(payload) if kind == "response" else int(_LENGTH.search(headers)[1])
                    yield (kind, fields["warc-record-id"], fields["warc-target-uri"],
                           fields["warc-date"],
                           fields["warc-payload-digest"].removeprefix("sha1:"), size,
                           fields.get("warc-refers-to"), fields.get("warc-refers-to-target-uri"),
                           payload if kind == "response" else None)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path) \
        .select("content").mapInArrow(
            lambda b: _batches(rows(b), schema.names, schema),
            "type string, id string, url string, date string, digest string, bytes long, "
            "refers_to string, refers_to_url string, payload binary")
