"""Web archives (WARC): writing pages and reassembling them from record segments."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.workspace import Workspace, read_corpus_table

BREAK = b"\r\n"
RECORD_END = "\r\n\r\n"  # stands after every record


def chunked(payload: bytes, size: int = 8192) -> bytes:
    """HTTP chunked framing of a payload."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload inside chunked framing; None if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(BREAK, at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        start = line + 2
        if size == 0:
            return b"".join(parts)
        if size < 0 or body[start + size:start + size + 2] != BREAK:
            return None
        parts.append(body[start:start + size])
        at = start + size + 2


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_payload(block: bytes) -> bytes | None:
    """The payload of a stored HTTP response, out of its chunks if it was sent in chunks."""
    head, _, body = block.partition(BREAK * 2)
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def record_name(page_id: int, row: int) -> str:
    """Id of a page's record; rows that share a page id have records of their own."""
    return f"<urn:page:{page_id}:{row}>"


def page_records(name: str, url: str | None, html: str | None, refers_to: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a response, in segments if it is long, or a revisit of the record ``refers_to``."""
    payload = (html or "").encode("utf-8", "replace")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no time of capture
        "WARC-Target-URI": " ".join((url or "").split()) or None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields |= {"WARC-Refers-To": refers_to, "WARC-Profile": profile}
        yield _record(fields, head + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    segments = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(segments) == 1:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{name[:-1]}:{number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Total-Length": len(block) if number == len(segments) else None,
        }
        yield _record(more, segment)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, segment_bytes: int = 16_384) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files to ``path``.

    Of pages with equal payloads of ``min_bytes`` or more the one with the largest ``page_id`` is stored as a response and
    the others as revisits of it; shorter ones are all stored.  Payloads are the html in UTF-8, sent in chunks
    and cut into continuation records every ``segment_bytes`` bytes.  A NULL html is an empty payload.  Every row
    is stored, also repeated ones and different pages with one id; rows with a NULL ``page_id`` cannot be referred to and are left out.  Other
    columns are ignored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", html.alias("html"))
    rows = rows.withColumn("sha", F.sha1("html")).withColumn("row", F.monotonically_increasing_id())
    # Only payloads of several pages need a reference; where few do, no page has to move for the join.
    again = rows.where(F.octet_length("html") >= min_bytes).groupBy("sha").agg(
        F.max("page_id").alias("kept"), F.min("page_id").alias("least"), F.max_by("row", "page_id").alias("kept_row")
    )
    linked = rows.join(again.where("least < kept").select("sha", "kept", "kept_row"), "sha", "left")
    linked = linked.withColumn("refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = list(map(record_name, batch["page_id"], batch["row"]))
            refers = [None if pd.isna(p) else record_name(int(p), int(r)) for p, r in zip(batch["refers_to"], batch["kept_row"])]
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = zip(names[at:at + 500], part["url"], part["html"], refers[at:at + 500])
                yield pd.DataFrame({"record": [r for page in found for r in page_records(*page, segment_bytes)]})

    records = linked.select("page_id", "row", "url", "html", "refers_to", "kept_row").mapInPandas(run, "record binary")
    # A record is a line that ends with two line breaks; a WARC file is nothing but such records.
    records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", RECORD_END).text(path, compression="gzip")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the breaks between records
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


SEGMENTS = "record_id string, type string, url string, digest string, refers_to string, origin string, segment int, total long, block binary"


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in ``path``, plain or gzipped, as they are stored."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["warc-record-id", "warc-type", "warc-target-uri", "warc-payload-digest", "warc-refers-to", "warc-segment-origin-id"]
        columns = [c.split()[0] for c in SEGMENTS.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                raw = io.BytesIO(content)
                rows, held = [], 0
                for f, block in parse_records(gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw):
                    number, total = (int(f[k]) if k in f else None for k in ("warc-segment-number", "warc-segment-total-length"))
                    rows.append([*map(f.get, names), number, total, block])
                    held += len(block)
                    if held > 1 << 22:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInPandas(run, SEGMENTS)


def reassemble(segments: DataFrame) -> DataFrame:
    """Whole records from the rows of :func:`read_segments`.

    Continuation records are grouped under the record that they continue, put in order of their segment
    numbers and joined; then chunked framing is decoded.  Returns ``record_id, type, url, digest, refers_to,
    payload, http_bytes, complete``.  A record that lacks a segment, whose length differs from the stated total, or
    whose payload does not have the stated digest has ``complete`` false.  ``http_bytes`` is the payload length that
    the HTTP head of a revisit states.
    """
    schema = "record_id string, type string, url string, digest string, refers_to string, payload binary, http_bytes long, complete boolean"

    def finish(first: Mapping, block: bytes, whole: bool) -> list:
        sha = (first["digest"] or "").removeprefix("sha1:") or None
        payload, stated = None, None
        if first["type"] == "revisit":
            for line in block.split(BREAK):
                if line.lower().startswith(b"content-length:"):
                    stated = int(line.split(b":")[1])
        elif whole:
            payload = http_payload(block)
            whole = payload is not None and sha in (None, digest(payload))
        return [first["record_id"], first["type"], first["url"], sha, first["refers_to"], payload, stated, whole]

    names = [c.split()[0] for c in schema.split(", ")]

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([finish(r, r["block"], True) for r in batch.to_dict("records")], columns=names, dtype=object)

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("segment").drop_duplicates("segment")
        block = b"".join(group["block"])
        numbers = group["segment"].tolist()
        whole = numbers == list(range(1, len(numbers) + 1)) and group["total"].iloc[-1] == len(block)
        return pd.DataFrame([finish(group.iloc[0].to_dict(), block, bool(whole))], columns=names, dtype=object)

    alone = segments.where("segment is null").mapInPandas(single, schema)
    parts = segments.where("segment is not null").withColumn("origin", F.coalesce("origin", "record_id"))
    return alone.unionByName(parts.groupBy("origin").applyInPandas(joined, schema))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list them as read back: payload size and digest, and which page a revisit repeats."""
    work = Workspace(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), work.path("warc"))
    records = reassemble(read_segments(spark, work.path("warc")))
    page = lambda name: F.regexp_extract(name, r"urn:page:(-?\d+)", 1).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "http_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
        "complete",
    )
