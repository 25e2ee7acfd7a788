"""Web archives (WARC 1.1): writing pages and reading them back.

A page becomes an HTTP response whose body is framed in chunks, as servers
send it. A block longer than ``segment`` bytes is split: the first part stays
in the response record, the rest follows in continuation records. The reader
groups continuations by the record they belong to, orders them by their
number, verifies the total length, and removes the chunk framing.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.files import new_folder, replaced, store

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
#: Characters that a URL keeps in a header line; others, line ends too, are percent-encoded.
URL_SAFE = "%/:=&?~#+!$,;'@()*[]"
RECORD = ("record_id string, page_id bigint, record_type string, refers_to bigint, payload_digest string, "
          "payload_bytes bigint, segment int, total bigint, block binary")
PAGE = ("page_id bigint, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, "
        "payload binary")


def chunked(body: bytes, size: int) -> bytes:
    """``body`` in the framing of chunked transfer encoding."""
    parts = (body[k:k + size] for k in range(0, len(body), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The body inside a chunked framing; ValueError when the framing is broken."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if framed[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter or longer than it says")
        parts.append(framed[line + 2:at])
        at += 2


def _urn(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(head + block + b"\r\n\r\n", 3, mtime=0)


def page_records(page: dict, date: str, segment: int, chunk: int) -> Iterator[bytes]:
    """The compressed records of one page; ``refers_to`` makes it a revisit."""
    body, revisit = (page["html"] or "").encode("utf-8"), page["revisit"]
    urn = _urn(page["page_id"], page["digest"])
    block = b"" if revisit else HTTP_HEAD + chunked(body, chunk)
    split = len(block) > segment
    yield _record({
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": urn, "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe=URL_SAFE),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _urn(page["first_id"], page["digest"]) if revisit else None,
        "WARC-Payload-Digest": f"sha1:{page['digest']}", "X-Payload-Length": len(body),
        "WARC-Segment-Number": 1 if split else None, "Content-Type": "application/http; msgtype=response",
    }, block[:segment])
    for number, start in enumerate(range(segment, len(block), segment), 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"{urn[:-1]}:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": urn, "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if start + segment >= len(block) else None,
        }, block[start:start + segment])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, segment: int = 1 << 16,
                   chunk: int = 1 << 13, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as one archive per task into ``folder``.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one
    with the largest id is stored and the others are revisits of it. A null
    html is an empty payload; a null id is smaller than any other; rows that
    repeat an id and a payload are each stored.
    """
    new_folder(folder)
    html = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", "html", F.sha1(html).alias("digest"))
    # Only payloads that occur again can have revisits.
    first = (digested.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes)
             .groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "first_id"))
    named = digested.join(first, "digest", "left").withColumn(
        "revisit", F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, count = TaskContext.get().partitionId(), 0
        with replaced(folder, f"pages-{number:06d}.warc.gz") as out:
            for batch in batches:
                for page in batch.to_pylist():
                    for record in page_records(page, date, segment, chunk):
                        out.write(record)
                        count += 1
        yield pa.RecordBatch.from_pydict({
            "archive": pa.array([f"pages-{number:06d}.warc.gz"]), "records": pa.array([count], pa.int64())})

    named.mapInArrow(write, "archive string, records bigint").write.parquet(f"{folder}/archives")


def archive_records(system, path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and the block of every record of an archive."""
    with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
        while line := source.readline():
            if line in (b"\r\n", b"\n"):
                continue
            fields = {}
            while (line := source.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8").partition(":")
                fields[name.lower()] = value.strip()
            yield fields, source.read(int(fields["content-length"]))


def _page_of(urn: str | None) -> int | None:
    number = (urn or "::").split(":")[2]
    return int(number) if number else None


def read_records(spark: SparkSession, folder: str, segmented: bool) -> DataFrame:
    """The records of a folder's archives: either those in segments, or the whole ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
        system, path = store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                for fields, block in archive_records(system, f"{path}/{name}"):
                    number = fields.get("warc-segment-number")
                    if (number is not None) != segmented:
                        continue
                    urn = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                    sizes = [fields.get(k) for k in ("x-payload-length", "warc-segment-number", "warc-segment-total-length")]
                    size, number, total = (None if v is None else int(v) for v in sizes)
                    rows.append((urn, _page_of(urn), fields["warc-type"], _page_of(fields.get("warc-refers-to")),
                                 fields.get("warc-payload-digest", "").removeprefix("sha1:"), size, number, total, block))
                    held += len(block)
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    archives = spark.read.parquet(f"{folder}/archives").select("archive")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(tasks, "archive").mapInArrow(read, RECORD)


def reassembled(parts: DataFrame) -> DataFrame:
    """Whole records from their segments, in the columns of ``parts``.

    Equal copies of a record are counted before its segments are gathered, so
    a group holds one record's bytes only; each copy gives a row. A record
    with a missing segment, or of another total length, is an error.
    """
    single = parts.groupBy("record_id", "segment").agg(
        F.count(F.lit(1)).alias("copies"), F.first("block").alias("block"), F.max("total").alias("total"),
        F.max(F.when(F.col("segment") == 1, F.struct("page_id", "record_type", "refers_to", "payload_digest",
                                                     "payload_bytes"))).alias("head"))
    whole = single.groupBy("record_id").agg(
        F.max("head").alias("head"), F.max("total").alias("total"), F.max("copies").alias("copies"),
        F.max("segment").alias("last"), F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("found"))
    block = F.aggregate("found", F.lit(b"").cast("binary"), lambda all_, x: F.concat(all_, x["block"]))
    checked = whole.withColumn("block", block).withColumn("block", F.when(
        (F.size("found") == F.col("last")) & (F.octet_length("block") == F.col("total")), F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing of "), "record_id")).cast("binary")))
    return checked.select("record_id", "head.*", F.lit(None).cast("int").alias("segment"), "total", "block",
                          F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The pages in a folder's archives: page_id, record_type, refers_to,
    payload_digest (SHA-1 in hex), payload_bytes, payload.

    A revisit has the digest and size of the payload it refers to, and no
    payload of its own. A payload that doesn't match its digest is an error.
    """
    names = [field.split()[0] for field in PAGE.split(", ")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, kinds = [], batch.column("record_type").to_pylist()
            for kind, digest, block in zip(kinds, batch.column("payload_digest").to_pylist(), batch.column("block")):
                body = None
                if kind == "response":
                    body = unchunked(block.as_py().partition(b"\r\n\r\n")[2])
                    if hashlib.sha1(body).hexdigest() != digest:
                        raise ValueError(f"a payload doesn't match its digest {digest}")
                bodies.append(body)
            sizes = [known if body is None else len(body)
                     for body, known in zip(bodies, batch.column("payload_bytes").to_pylist())]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name) for name in names[:4]), pa.array(sizes, pa.int64()),
                pa.array(bodies if payloads else [None] * len(bodies), pa.binary())], names=names)

    whole = read_records(spark, folder, segmented=False)
    return whole.unionByName(reassembled(read_records(spark, folder, segmented=True))).mapInArrow(decode, PAGE)
