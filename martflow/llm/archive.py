"""Web archives (WARC 1.1) written and read in parallel, long records in segments.

A payload seen before becomes a revisit record that names the page which holds
it.  A record longer than a segment is cut: continuation records carry the rest,
wherever they lie.  Reading groups them by the record they continue, puts them in
order, checks their total length and undoes the chunked transfer coding.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.plans.staging import stage

SEGMENT = 64 << 10
CHUNK = 8 << 10
END = b"\r\n\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, complete boolean"
_NAMES = [c.split()[0] for c in _PAGE.split(", ")]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """Chunked transfer coding."""
    parts = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join([b"%x\r\n%b\r\n" % (len(p), p) for p in parts] + [b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload, or None if the coding is damaged."""
    out, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:line].partition(b";")[0], 16)
        except ValueError:
            return None
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size
        if len(out[-1]) < size or body[at - 2:at] != b"\r\n":
            return None
    return None


def _record(headers: dict, block: bytes) -> bytes:
    """A record without the two line ends that close it, which the writer adds."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode("utf-8", "surrogatepass") + END + block


def page_records(row: int, page_id: int | None, url: str | None, payload: bytes, keeper: int | None, date: str, segment: int) -> Iterator[bytes]:
    """The records of one page; ``keeper`` is the page that holds an equal payload, if another one does."""
    own, page = f"<urn:page:{'' if page_id is None else page_id}:{row}>", None if url is None else " ".join(url.split())
    common = {"WARC-Date": date, "WARC-Target-URI": page, "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    if keeper is not None:
        head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}".encode() + END
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": own, "WARC-Refers-To": f"<urn:page:{keeper}>", "WARC-Profile": _SAME} | common, head)
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked" + END + chunked(payload)
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    yield _record({"WARC-Type": "response", "WARC-Record-ID": own, "WARC-Segment-Number": 1 if len(parts) > 1 else None} | common, parts[0])
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{n}>", "WARC-Date": date, "WARC-Target-URI": page, "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": n, "WARC-Segment-Total-Length": total}, part)


def write_archive(pages: DataFrame, path: str, least_repeated: int = 0, segment: int = SEGMENT, date: str = "2026-01-01T00:00:00Z",
                  page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for each row to gzipped archives under ``path``.

    Of equal payloads of at least ``least_repeated`` bytes, that of the largest
    page id is kept as a response and the others refer to it; rows that repeat its
    id are responses too.  Null payloads count as empty.  Null ids are the smallest.
    """
    spark = pages.sparkSession
    rows = pages.select(pages[page_id].cast("long").alias("page_id"), pages[url].cast("string").alias("url"), F.coalesce(pages[html].cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    # Written first, so that it is joined as a plain table: a payload of many pages can then be split over tasks.
    repeated = rows.where(F.octet_length("payload") >= least_repeated).groupBy("sha").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(stage(spark, repeated.select("sha", "keeper"), "repeated-payloads"), "sha", "left")
    rows = rows.withColumn("keeper", F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))).withColumn("row", F.monotonically_increasing_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [r for x in zip(*(part[c].to_pylist() for c in ("row", "page_id", "url", "payload", "keeper"))) for r in page_records(*x, date, segment)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    records = rows.select("row", "page_id", "url", "payload", "keeper").mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record."""
    at = 0
    while (end := data.find(END, at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        start = end + len(END)
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        at += len(END)


def _number(uri: str | None) -> int | None:
    digits = (uri or "").strip("<>").split(":")[2:3]
    return int(digits[0]) if digits and digits[0] else None


def _page(headers: dict, block: bytes, complete: bool = True) -> tuple:
    head, _, body = block.partition(END)
    payload = unchunked(body) if b"chunked" in head else body
    kind, expected = headers["warc-type"], headers["warc-payload-digest"].partition(":")[2]
    about = _number(headers["warc-record-id"]), headers.get("warc-target-uri"), kind, _number(headers.get("warc-refers-to"))
    if kind == "revisit":
        return *about, int(head.rpartition(b":")[2]), expected, None, True
    found = digest(payload or b"")
    return *about, len(payload or b""), found, payload, complete and payload is not None and found == expected


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], _NAMES)


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    for batch in batches:
        for content in batch["content"]:
            data = content.as_py()
            while data:  # an archive may hold several compressed members
                opened = zlib.decompressobj(31)
                yield from parse(opened.decompress(data))
                data = opened.unused_data


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for headers, block in _archives(batches):
        if "warc-segment-number" not in headers and headers["warc-type"] in ("response", "revisit"):
            rows.append(_page(headers, block))
        if len(rows) == 500:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for headers, block in _archives(batches):
        if "warc-segment-number" in headers:
            head = "\n".join(f"{k}:{v}" for k, v in headers.items())
            yield pa.RecordBatch.from_arrays([pa.array([headers.get("warc-segment-origin-id", headers["warc-record-id"])]), pa.array([int(headers["warc-segment-number"])], pa.int64()), pa.array([head]), pa.array([block], pa.binary())], ["origin", "n", "head", "block"])


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parts in batch["parts"]:
            parts = parts.as_py()
            first, last = (dict(x.partition(":")[::2] for x in parts[i]["head"].split("\n")) for i in (0, -1))
            block = b"".join(p["block"] for p in parts)
            complete = [p["n"] for p in parts] == list(range(1, len(parts) + 1)) and last.get("warc-segment-total-length") == str(len(block))
            if "warc-payload-digest" in first:  # else the first segment, which says what it is, is missing
                yield _batch([_page(first, block, complete)])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages of all archives under ``path``: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload, complete``.

    A revisit has the length and digest of the payload it refers to, but no
    ``payload``.  ``complete`` is false if a segment is missing or the payload
    doesn't fit its digest.  An archive file is read whole, so it has to fit into
    a task's memory; only segments are shuffled.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    parts = files.mapInArrow(_segments, "origin string, n long, head string, block binary")
    grouped = parts.groupBy("origin").agg(F.sort_array(F.collect_list(F.struct("n", "head", "block"))).alias("parts"))
    return files.mapInArrow(_whole, _PAGE).unionByName(grouped.select("parts").mapInArrow(_assembled, _PAGE))
