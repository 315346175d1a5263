"""Web archives: pages written as WARC/1.1 files, and the files read back into whole payloads.

A response is stored as it went over the wire, with an HTTP header and chunked
framing. A record longer than the segment size is split: the first segment is the
response itself, the others are ``continuation`` records that name it as their
origin and carry a segment number; the last one states the total length. Segments
may lie in any file and any order. The reader groups them by origin, sorts them by
number, checks the length and then takes the chunk framing off.

A payload that another record holds already is written as a ``revisit`` of it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtrack.llm.common import shared_folder, stored

SEGMENT_BYTES = 1 << 15
REVISIT_FROM_BYTES = 1000
_CHUNK_BYTES = 1 << 13
_FILE_PART_BYTES = 4 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_DATE = "1970-01-01T00:00:00Z"
_FIELDS = ("record string, kind string, uri string, refers_to string, digest string, origin string, "
           "segment int, total bigint, block binary")


def chunked(payload: bytes) -> bytes:
    """HTTP chunked transfer framing of a payload."""
    parts = [payload[a:a + _CHUNK_BYTES] for a in range(0, len(payload), _CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked framing; raises ValueError if the framing is broken or cut short."""
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        at = line_end + 2
        if size == 0:
            return b"".join(parts)
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("broken chunk framing")
        parts.append(body[at:at + size])
        at += size + 2


def _record(kind: str, name: str, block: bytes, **more: object) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": _DATE} | more
    if block:
        head["Content-Type"] = "application/http;msgtype=response"
    head["Content-Length"] = len(block)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_records(name: str, uri: str | None, payload: bytes, refers_to: str | None,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The WARC records of one page: a revisit, a response, or a response in segments."""
    uri = None if uri is None else uri.replace("\r", "%0D").replace("\n", "%0A")
    about = {"WARC-Target-URI": uri, "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest()}
    if refers_to:
        yield _record("revisit", name, b"", **about, **{
            "WARC-Refers-To": f"<{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"})
        return
    block = _HTTP + chunked(payload)
    cuts = range(0, len(block), segment_bytes)
    if len(cuts) == 1:
        yield _record("response", name, block, **about)
        return
    for k, a in enumerate(cuts, 1):
        part = block[a:a + segment_bytes]
        if k == 1:
            yield _record("response", name, part, **about, **{"WARC-Segment-Number": 1})
        else:
            yield _record("continuation", f"{name}:{k}", part, **{
                "WARC-Target-URI": uri, "WARC-Segment-Number": k, "WARC-Segment-Origin-ID": f"<{name}>",
                "WARC-Segment-Total-Length": len(block) if k == len(cuts) else None})


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (name, uri, payload, refers_to) to gzipped WARC files in ``folder``.

    ``name`` becomes the record id and must be unique. ``payload`` is text, null
    counts as empty; ``refers_to`` names the record that stores an equal payload, or
    is null. Files are bounded in size however large a partition is.
    """

    def records(batches):
        held, size = [], 0
        for batch in batches:
            for page in batch.to_pylist():
                for record in page_records(page["name"], page["uri"], (page["payload"] or "").encode(),
                                           page["refers_to"], segment_bytes):
                    held.append(record)
                    size += len(record)
                    if size >= _FILE_PART_BYTES:
                        yield pa.record_batch({"records": [b"".join(held)[:-1]]})
                        held, size = [], 0
        if held:
            yield pa.record_batch({"records": [b"".join(held)[:-1]]})

    # Spark's text sink writes bytes as they are and ends each row with the line feed that ends a record.
    (pages.mapInArrow(records, "records binary").select(F.col("records").cast("string"))
     .write.option("compression", "gzip").option("maxRecordsPerFile", 8).text(folder))


def parse_archive(archive: bytes) -> Iterator[dict]:
    """Records of one WARC file, gzipped or not."""
    source = gzip.open(io.BytesIO(archive)) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := source.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.lower()] = value.strip()
        block = source.read(size := int(head["content-length"]))
        if len(block) < size:
            raise ValueError("WARC record cut short")
        bare = lambda key: head[key].strip("<>") if key in head else None
        number = lambda key: int(head[key]) if key in head else None
        yield {"record": bare("warc-record-id"), "kind": head["warc-type"], "uri": head.get("warc-target-uri"),
               "refers_to": bare("warc-refers-to"), "digest": head.get("warc-payload-digest"),
               "origin": bare("warc-segment-origin-id"), "segment": number("warc-segment-number"),
               "total": number("warc-segment-total-length"), "block": block}


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files in ``folder`` as stored, segments apart."""
    schema = pa.schema([(n, {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                        for n, t in (f.split() for f in _FIELDS.split(", "))])

    def parse(batches):
        for batch in batches:
            for archive in batch.column("content"):
                held, size = [], 0
                for record in parse_archive(archive.as_py()):
                    held.append(record)
                    size += len(record["block"])
                    if size >= _FILE_PART_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _FIELDS)


def reassembled(segments: DataFrame) -> DataFrame:
    """One row per response or revisit: record, kind, uri, refers_to, digest, block.

    The segments of a record are put together by number. A record with a missing or
    repeated number, without its last segment, or of another length than stated
    fails the job with its name. Whole records are not shuffled.
    """
    part = F.struct("segment", "total", "block", "kind", "uri", "refers_to", "digest")
    whole = segments.where("segment is null")
    split = (segments.where("segment is not null")
             .groupBy(F.coalesce("origin", "record").alias("record"))
             .agg(F.array_sort(F.collect_list(part)).alias("parts")))
    last, first = F.element_at("parts", -1), F.element_at("parts", 1)
    joined = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["block"]))
    complete = (last["segment"] == F.size("parts")) & (first["segment"] == 1) & F.coalesce(
        last["total"] == F.length("block"), F.lit(False))
    split = split.withColumn("block", joined).select(
        "record", *[first[c].alias(c) for c in ("kind", "uri", "refers_to", "digest")],
        F.when(complete, F.col("block")).otherwise(F.raise_error(
            F.concat(F.lit("incomplete segments of "), "record"))).alias("block"))
    return whole.select(*split.columns).union(split)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads of all responses and the revisits in a folder of WARC files.

    Gives record, kind, uri, refers_to, digest (lower-case hex SHA-1 of the payload,
    checked for responses) and payload (binary, null for revisits).
    """

    @F.arrow_udf("binary")
    def payload(block: pa.Array, digest: pa.Array) -> pa.Array:
        made = []
        for raw, stated in zip(block.to_pylist(), digest.to_pylist()):
            if not raw:  # a revisit
                made.append(None)
                continue
            head, _, body = raw.partition(b"\r\n\r\n")
            body = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
            if stated != hashlib.sha1(body).hexdigest():
                raise ValueError("payload does not match its digest")
            made.append(body)
        return pa.array(made, pa.binary())

    records = reassembled(read_segments(spark, folder)).withColumn("digest", F.expr("substring(digest, 6)"))
    return records.select("record", "kind", "uri", "refers_to", "digest", F.when(
        F.col("kind") == "response", payload("block", "digest")).alias("payload"))


def with_names(pages: DataFrame, from_bytes: int = REVISIT_FROM_BYTES) -> DataFrame:
    """Turn pages (id, uri, payload) into records (name, uri, payload, refers_to) to be archived.

    Of equal payloads of at least ``from_bytes`` the page with the largest id is
    stored and the others refer to it. Names are ``urn:page:<id>``; where an id is
    null or repeated, a row number follows, so that every row stays a record.
    """
    digest = F.sha1(F.coalesce("payload", F.lit("")))
    long = pages.where(F.octet_length("payload") >= from_bytes).select("id", digest.alias("digest"))
    shared = long.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    copies = long.join(shared, "digest").where("id != original").select("id", "original", F.lit(1).alias("n"))
    again = pages.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id", F.lit(None).alias("original"), "n")
    notes = copies.union(again).groupBy("id").agg(F.max("original").alias("original"), F.max("n").alias("n"))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    return pages.join(notes, "id", "left").select(
        F.when(F.col("id").isNull() | (F.col("n") > 1), F.concat(name, F.lit(":"), F.monotonically_increasing_id()))
        .otherwise(name).alias("name"), "uri", "payload",
        F.concat(F.lit("urn:page:"), F.col("original")).alias("refers_to"))


def page_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe what they hold."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    folder = shared_folder(spark, "warc")
    write_archives(with_names(pages), folder)
    page = lambda name: F.regexp_substr(name, F.lit("(?<=^urn:page:)-?[0-9]+")).cast("bigint")
    found = stored(read_archives(spark, folder).select(
        page("record").alias("page_id"), F.length("payload").cast("bigint").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"),
        page("refers_to").alias("refers_to")), "archived-pages")
    responses, revisits = found.where("record_type = 'response'"), found.where("record_type = 'revisit'")
    sizes = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    return responses.unionByName(revisits.drop("payload_bytes").join(sizes, "payload_digest", "left"))
