"""Web archives (WARC) in which every record can be read alone.

Crawlers often compress an archive as one stream, so that reading its last record means inflating all before it.  The
normaliser inflates such a file once, from front to back, writes each record as a gzip member of its own and notes where
it starts in a sidecar index (Parquet, under ``index``).  On the way, records whose payload another page holds too can
be cut down to revisits of that page.

Payloads are never shuffled: only their digests are compared.  A retried task writes files of its own; only files that
the committed tables name belong to the data set.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.storage import stored

#: A stream archive is closed beyond this many bytes before compression, which bounds what one task normalises.
ARCHIVE_BYTES = 1 << 28
ROWS = 4_096
READ_BYTES = 8 << 20
LEVEL = 6
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "file string, number long, page_id long, payload_bytes long, payload_digest string"
MEMBER = "file string, offset long, size long, record_id string, record_type string"


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"Content-Length: %d\r\n\r\n" % len(block), block, END])


def response(page_id: int | None, url: str | None, payload: bytes, date: str) -> bytes:
    """The record of a page; blanks and control characters of its address are escaped, as they would end the line."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or page_urn(page_id)[1:-1]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    return record({"WARC-Type": "response", "WARC-Record-ID": page_urn(page_id), "WARC-Date": date, "WARC-Target-URI": target,
                   "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response"}, http + payload)


def read_record(source: io.BufferedIOBase) -> tuple[dict[str, str], bytes] | None:
    """Fields and block of the record that starts here; None at the end."""
    line = source.readline()
    while line in (b"\r\n", b"\n"):
        line = source.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no record starts with {line[:40]!r}")
    fields = {}
    while (line := source.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("an archive ends within a record's head")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip()] = value.strip()
    block = source.read(size := int(fields["Content-Length"]))
    if len(block) < size:
        raise ValueError("an archive ends within a record's block")
    return fields, block


def as_revisit(fields: dict[str, str], block: bytes, of: int | None) -> bytes:
    """The record without its payload, pointing to the page that has it; the HTTP head still tells the payload's length."""
    fields = {k: v for k, v in fields.items() if k != "Content-Length"} | {"WARC-Type": "revisit", "WARC-Refers-To": page_urn(of), "WARC-Profile": PROFILE}
    return record(fields, block[: block.find(END) + len(END)])


def write_streams(pages: DataFrame, path: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html; null html: empty), each archive as one gzip stream.

    Returns file, number (place in the file), page_id, payload_bytes and payload_digest of each record.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(path)
        out, written, told = None, 0, []
        try:
            for batch in batches:
                for page_id, url, html in zip(*(batch.column(c) for c in ("page_id", "url", "html"))):
                    if out is None or written > ARCHIVE_BYTES:
                        if out is not None:
                            out.write(packer.flush())
                            out.close()
                        store.create_dir(f"{folder}/streams")
                        name, number, written = f"streams/{uuid.uuid4().hex}.warc.gz", 0, 0
                        out, packer = store.open_output_stream(f"{folder}/{name}", compression=None), zlib.compressobj(1, wbits=31)
                    payload, page_id = html.as_py() or b"", page_id.as_py()
                    data = response(page_id, url.as_py(), payload, date)
                    out.write(packer.compress(data))
                    told.append((name, number, page_id, len(payload), digest(payload)))
                    number, written = number + 1, written + len(data)
                    if len(told) == ROWS:
                        yield _batch(told, RECORD)
                        told = []
            if out is not None:
                out.write(packer.flush())
            yield _batch(told, RECORD)
        finally:
            if out is not None:
                out.close()

    return stored(pages.select("page_id", "url", F.col("html").cast("binary").alias("html")).mapInArrow(write, RECORD), "archive-records")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if kind == "long" else pa.string()) for c, (_, kind) in zip(columns, kinds)], [name for name, _ in kinds])


def repeats(records: DataFrame, least: int = 0) -> DataFrame:
    """file, number and refers_to of the records whose payload, of at least ``least`` bytes, a larger page_id holds too.

    Of rows with the same page_id and payload one stays; rows without a page_id give way to all others.
    """
    same, row = ["payload_digest", "payload_bytes"], F.struct("page_id", "file", "number")
    kept = records.where(F.col("payload_bytes") >= least).groupBy(*same).agg(F.max(row).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    return records.join(kept, same).where(row != F.col("kept")).select("file", "number", F.col("kept.page_id").alias("refers_to"))


def normalise(archives: DataFrame, path: str) -> DataFrame:
    """Rewrite whole-stream archives with a gzip member for each record; returns the index of members.

    ``archives`` has file (below ``path``) and revisits (an array of number and refers_to, empty or null if all records
    stay whole).  Each file is one task's work.  The index has file, offset, size, record_id and record_type, in the order
    of each file, and is written under ``index``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for old, revisits in zip(batch.column("file").to_pylist(), batch.column("revisits")):
                of = {r["number"]: r["refers_to"] for r in revisits.as_py() or []}
                store.create_dir(f"{folder}/archives")
                name, told, at, number = f"archives/{uuid.uuid4().hex}.warc.gz", [], 0, 0
                with store.open_input_stream(f"{folder}/{old}", compression=None) as packed, store.open_output_stream(f"{folder}/{name}", compression=None) as out:
                    source = io.BufferedReader(gzip.GzipFile(fileobj=packed), 1 << 20)
                    while (found := read_record(source)) is not None:
                        fields, block = found
                        if number in of:
                            data = as_revisit(fields, block, of[number])
                        else:
                            data = record({k: v for k, v in fields.items() if k != "Content-Length"}, block)
                        member = gzip.compress(data, LEVEL, mtime=0)
                        out.write(member)
                        told.append((name, at, len(member), fields.get("WARC-Record-ID"), "revisit" if number in of else fields.get("WARC-Type")))
                        at, number = at + len(member), number + 1
                        if len(told) == ROWS:
                            yield _batch(told, MEMBER)
                            told = []
                yield _batch(told, MEMBER)

    tasks = max(1, archives.count())
    archives.select("file", "revisits").repartition(tasks).mapInArrow(rewrite, MEMBER).write.parquet(f"{path}/index")
    return archives.sparkSession.read.schema(MEMBER).parquet(f"{path}/index")


def write_archives(pages: DataFrame, path: str, least: int = 0) -> DataFrame:
    """Archive ``pages`` under ``path``, a new folder that all executors share, and return the index.

    Of equal payloads of at least ``least`` bytes, the page with the largest page_id keeps it and the others revisit it.
    """
    records = write_streams(pages, path)
    # At most one entry for each record of a file, whose size is bounded.
    gone = repeats(records, least).groupBy("file").agg(F.collect_list(F.struct("number", "refers_to")).alias("revisits"))
    return normalise(stored(records.select("file").distinct().join(gone, "file", "left"), "stream-archives"), path)


def read_archives(spark: SparkSession, index: DataFrame, path: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to and payload (null for revisits) of the members of ``index``.

    All of it comes from the records themselves.  A payload that doesn't match its digest raises an error.
    """
    number = lambda urn: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")) else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(path)
        name = source = None
        for batch in batches:
            files, offsets, sizes = (batch.column(c).to_pylist() for c in ("file", "offset", "size"))
            first = 0
            while first < len(files):
                to = first + 1
                while to < len(files) and files[to] == files[first] and offsets[to] == offsets[to - 1] + sizes[to - 1] and offsets[to] + sizes[to] - offsets[first] <= READ_BYTES:
                    to += 1
                if files[first] != name:
                    name, source = files[first], store.open_input_file(f"{folder}/{files[first]}")
                data = source.read_at(offsets[to - 1] + sizes[to - 1] - offsets[first], offsets[first])
                rows = []
                for offset, size in zip(offsets[first:to], sizes[first:to]):
                    at = offset - offsets[first]
                    fields, block = read_record(io.BytesIO(zlib.decompress(data[at: at + size], wbits=31)))
                    head, _, payload = block.partition(END)
                    whole = fields["WARC-Type"] == "response"
                    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if whole and digest(payload) != stated:
                        raise ValueError(f"damaged record at {offset} in {name}")
                    length = int(re.search(rb"(?i)^Content-Length: *(\d+)", head, re.M)[1])
                    rows.append((number(fields["WARC-Record-ID"]), length, stated, fields["WARC-Type"], number(fields.get("WARC-Refers-To")), payload if whole else None))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                first = to

    tasks = max(1, index.select("file").distinct().count())
    return (index.select("file", "offset", "size").repartition(tasks, "file").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"))
