"""WARC archives of pages with a two-level capture index.

Archives hold one compressed record per page.  The index has a line per record, sorted by the URL
with its host reversed and cut into compressed blocks; a sparse directory has the first key of each
block.  A look-up searches the directory, reads one block and then the one record.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.files import open_folder, write_file
from farebox.session import broadcast_if_small, cut_lineage

#: Payloads from this size on are stored once; further pages with one point to it.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64_000_000
BLOCK_LINES = 2000
NO_ID = -(1 << 63)

_RECORD_ID = "<urn:page:{}>"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str) -> str:
    """The URL with its host reversed, without scheme and fragment, so that a site's pages lie together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").split(".")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # such as a broken port
        return url
    return f"{','.join(reversed(host))}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def make_record(page_id: int, url: str, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record if the payload is that of page ``original``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _RECORD_ID.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original is not None:
        head |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": _RECORD_ID.format(original)}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def read_record(raw: bytes) -> dict:
    """Fields of a compressed record: page id, URL, type, digest, page referred to, size and payload."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = {name: int(m[1]) for name in ("WARC-Record-ID", "WARC-Refers-To") if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, "")))}
    response = fields["WARC-Type"] == "response"
    return {
        "page_id": page["WARC-Record-ID"],
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": hashlib.sha1(payload).hexdigest() if response else base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "refers_to": page.get("WARC-Refers-To"),
        "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload if response else None,
    }


def _originals(pages: DataFrame) -> DataFrame:
    """For each page and payload that a page with a larger id has, too, the largest such id."""
    digests = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    largest = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(largest, "digest").where("page_id < original").select("page_id", "digest", "original").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Writes a record for each page with columns ``page_id``, ``url`` and ``html``, and the capture index.

    A null page counts as empty, a null URL too, and a null id as smaller than any other.  Of rows
    with the same id and payload none refers to another.
    """
    rows = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    revisits = broadcast_if_small(cut_lineage(_originals(rows)))

    def write(batches):
        parts, held, lines = [], 0, []

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.gz"  # a repeated task writes new files; the index names those of one run
            write_file(f"{folder}/archive", name, parts)
            return pa.RecordBatch.from_pylist([line | {"file": name} for line in lines], schema)

        for batch in batches:
            for r in batch.to_pylist():
                record = make_record(r["page_id"], r["url"], r["payload"], r["original"], date)
                lines.append({"key": url_key(r["url"]), "page_id": r["page_id"], "start": held, "size": len(record)})
                parts.append(record)
                held += len(record)
                if held >= ARCHIVE_BYTES:
                    yield close()
                    parts, held, lines = [], 0, []
        if lines:
            yield close()

    schema = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())])
    lines = cut_lineage(rows.join(revisits, ["page_id", "digest"], "left").drop("digest").mapInArrow(write, "key string, page_id long, file string, start long, size long"))

    def index(batches):
        for batch in batches:
            found = batch.to_pylist()
            for a in range(0, len(found), BLOCK_LINES):
                some, name = found[a : a + BLOCK_LINES], f"{uuid.uuid4().hex}.index.gz"
                write_file(f"{folder}/index", name, [gzip.compress("\n".join(map(json.dumps, some)).encode(), mtime=0)])
                yield pa.RecordBatch.from_pylist([{"first_key": some[0]["key"], "last_key": some[-1]["key"], "block": name, "lines": len(some)}])

    parts = lines.count() // (100 * BLOCK_LINES) + 1
    ordered = lines.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(index, "first_key string, last_key string, block string, lines long").write.parquet(f"{folder}/directory")


class CaptureIndex:
    """Finds the captures of single URLs; holds the directory, which has a row for each block of lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.blocks = sorted((r["last_key"], r["first_key"], r["block"]) for r in spark.read.parquet(f"{folder}/directory").collect())

    def captures(self, url: str) -> list[dict]:
        """All records of a URL."""
        key, found = url_key(url), []
        system, path = open_folder(self.folder)
        for _, first, block in self.blocks[bisect.bisect_left(self.blocks, (key,)) :]:
            if first > key:
                break
            lines = _read_block(self.folder, block)
            for line in lines[bisect.bisect_left(lines, key, key=lambda x: x["key"]) :]:
                if line["key"] != key:
                    break
                with system.open_input_file(f"{path}/archive/{line['file']}") as f:
                    found.append(read_record(f.read_at(line["size"], line["start"])))
        return found


def _read_block(folder: str, block: str) -> list[dict]:
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/index/{block}") as f:
        return [json.loads(line) for line in gzip.decompress(f.read()).decode().split("\n")]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records that the index lists, as read back from the archives; revisits have no payload."""

    def lines(batches):
        for batch in batches:
            for block in batch.column("block").to_pylist():
                yield pa.RecordBatch.from_pylist([{k: x[k] for k in ("file", "start", "size")} for x in _read_block(folder, block)])

    def records(batches):
        system, path = open_folder(folder)
        name, file = None, None
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                if r["file"] != name:
                    name, file = r["file"], system.open_input_file(f"{path}/archive/{r['file']}")
                found.append(read_record(file.read_at(r["size"], r["start"])))
                if len(found) == 500:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found = []
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    blocks = spark.read.parquet(f"{folder}/directory").select("block")
    places = blocks.mapInArrow(lines, "file string, start long, size long").repartition("file").sortWithinPartitions("file", "start")
    found = places.mapInArrow(records, "page_id long, url string, record_type string, payload_digest string, refers_to long, payload_bytes long, payload binary")
    return found.withColumn("page_id", F.nullif("page_id", F.lit(NO_ID)))
