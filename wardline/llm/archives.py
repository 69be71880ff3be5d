"""Web archives (WARC) with an index of byte ranges.

Each task writes one archive, a gzip member per record, and reports where every
record lies. That index is a table: readers pick records there first and then read
only those byte ranges, neighbours in one go.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.storage import stored
from wardline.llm.text import text_or_empty
from wardline.sources.snapshots import work_root

MIN_REVISIT_BYTES = 100
MAX_GAP_BYTES = 64 * 1024
MAX_READ_BYTES = 8 * 1024 * 1024
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "page_id bigint, url string, digest string, file string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def _arrow_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, types[kind]) for column, (_, kind) in zip(columns, fields)], names=[f[0] for f in fields]
    )


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record; a revisit (``original`` given) keeps the HTTP head and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if original is None else b"")
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~|")
    if original is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page into archives below ``folder`` and return their index.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the smallest page_id
    is a response and the others are revisits of it; smaller payloads are always
    responses. Null html is an empty payload. Rows that repeat the smallest page_id are
    all responses; a row without page_id revisits whatever has one. ``folder`` is a URI
    (or a path, on one machine) that every executor can write to. A repeated task writes
    a new file, and the index only names files of tasks that counted.
    """
    payload = text_or_empty(F.col("html"))
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    # the join also compares sizes, so it has exchanges of its own, which can be split where one payload is hot
    originals = (
        rows.filter(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("size").alias("size"), F.count(F.lit(1)).alias("copies"))
        .filter((F.col("copies") > 1) & F.col("original").isNotNull())
        .select("digest", "size", "original")
    )
    planned = rows.join(originals, ["digest", "size"], "left").select(
        "page_id", "url", F.col("payload").cast("binary"), "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.gz"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            offset = 0
            for batch in batches:
                index = []
                for page_id, url, body, digest, original in zip(*batch.to_pydict().values(), strict=True):
                    data = _record(page_id, url, body, digest, original, date)
                    out.write(data)
                    index.append((page_id, url, digest, name, offset, len(data)))
                    offset += len(data)
                yield _arrow_batch(index, INDEX_SCHEMA)

    return stored(planned.mapInArrow(write, INDEX_SCHEMA), "archive-index")


def _parsed(data: bytes, page_id: int | None, url: str | None) -> tuple:
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(re.findall(r"(?m)^([\w-]+): (.*?)\r?$", head.decode()))
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    original = re.search(r"\d+", fields.get("WARC-Refers-To", ""))
    return (
        page_id, url, fields["WARC-Type"], original and int(original[0]), size,
        fields["WARC-Payload-Digest"].removeprefix("sha256:"), None if original else payload,
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``index``, any selection of the rows that :func:`write_archives` gave.

    Rows are sorted by file and offset; records at most ``MAX_GAP_BYTES`` apart are
    read in one request of up to ``MAX_READ_BYTES``. Revisits have a null payload, and
    size and digest of the full one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        source, opened = None, None
        for batch in batches:
            wanted, at = batch.to_pylist(), 0
            while at < len(wanted):
                first, last, end = wanted[at], at, wanted[at]["offset"] + wanted[at]["length"]
                while (
                    last + 1 < len(wanted)
                    and wanted[last + 1]["file"] == first["file"]
                    and wanted[last + 1]["offset"] - end <= MAX_GAP_BYTES
                    and wanted[last + 1]["offset"] + wanted[last + 1]["length"] - first["offset"] <= MAX_READ_BYTES
                ):
                    last += 1
                    end = wanted[last]["offset"] + wanted[last]["length"]
                if opened != first["file"]:
                    if source:
                        source.close()
                    source, opened = files.open_input_file(f"{root}/{first['file']}"), first["file"]
                data = source.read_at(end - first["offset"], first["offset"])
                records = []
                for row in wanted[at : last + 1]:
                    start = row["offset"] - first["offset"]
                    records.append(_parsed(data[start : start + row["length"]], row["page_id"], row["url"]))
                yield _arrow_batch(records, RECORD_SCHEMA)
                at = last + 1
        if source:
            source.close()

    ordered = index.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.select("page_id", "url", "file", "offset", "length").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record."""
    folder = work_root(spark, "archives")
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    digest = F.coalesce(F.sha2("payload", 256), F.col("payload_digest"))
    return read_records(index, folder).select(
        "page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to"
    )
