"""Web archives (WARC 1.1) with repeated payloads resolved to revisit records.

Payload digests are shuffled without the payloads. Of equal payloads one is
written as a response; the others become revisit records that refer to it.
Archives are gzip files written by Spark's own file committer, so a lost
executor leaves no half-written archive behind.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from octaspace.session import checkpoint_dir

#: Shorter payloads are always written in full.
LEAST_BYTES = 1000
#: Records in one archive, so that a reader's task can hold it.
RECORDS_PER_FILE = 10_000
END = "\r\n"

READ_SCHEMA = (
    "page_id bigint, target_uri string, record_id string, record_type string, refers_to bigint, refers_to_record string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def resolve_revisits(pages: DataFrame, page_id: str = "page_id", payload: str = "html", least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``pages`` with ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    ``refers_to`` is the largest ``page_id`` with an equal payload of at least
    ``least_bytes``, and null for that page itself and for short payloads.
    Repeated rows of that page are all kept in full; a page without an id
    refers to it, and is kept in full when no equal page has one.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    known = pages.withColumns({"payload_bytes": F.octet_length(body).cast("long"), "payload_digest": F.sha1(body)})
    headers = known.select(F.col(page_id).alias("_page"), F.col("payload_digest").alias("_digest"), "payload_bytes").where(F.col("payload_bytes") >= least_bytes)
    original = headers.groupBy("_digest").agg(F.max("_page").alias("refers_to"), F.count("*").alias("_n")).where(F.col("_n") > 1).drop("_n")
    revisits = headers.join(original, "_digest").where(~F.col("_page").eqNullSafe(F.col("refers_to"))).select("_page", "_digest", "refers_to").distinct()
    same = known[page_id].eqNullSafe(revisits["_page"]) & (known["payload_digest"] == revisits["_digest"])
    return known.drop("refers_to").join(revisits, same, "left").drop("_page", "_digest")


def _record_id(page: Column, digest: Column) -> Column:
    code = F.md5(F.concat_ws(" ", page.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _headers(*fields: tuple[str, Column]) -> Column:
    """Header lines of the fields that have a value, line breaks in values blanked."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(END)), F.lit("")) for name, value in fields))


def write_archives(resolved: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record per row of ``resolve_revisits`` under ``path`` as ``*.gz`` archives."""
    digest, full = F.col("payload_digest"), F.col("refers_to").isNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}"), _headers(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("payload_bytes"))), F.lit(END))
    head = _headers(
        ("WARC-Type", F.when(full, "response").otherwise("revisit")),
        ("WARC-Record-ID", _record_id(F.col(page_id), digest)),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col(url)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        ("WARC-Profile", F.when(~full, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(~full, _record_id(F.col("refers_to"), digest))),
        ("Refers-To-Page", F.col("refers_to")),
        ("Page", F.col(page_id)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(http) + F.when(full, F.col("payload_bytes")).otherwise(0)),
    )
    body = F.when(full, F.coalesce(F.col(payload), F.lit(""))).otherwise("")
    records = resolved.select(F.concat(F.lit(f"WARC/1.1{END}"), head, F.lit(END), http, body).alias("value"))
    records.write.option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _fields(source: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := source.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(archive: bytes) -> Iterator[dict]:
    """The HTTP records of one archive, gzip-compressed or plain, in the columns of ``READ_SCHEMA``."""
    source = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        source = io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 18)
    while line := source.readline():
        if not line.strip():
            continue
        head = _fields(source)
        block = source.read(int(head["content-length"]))
        if head.get("warc-type") not in ("response", "revisit"):
            continue
        inner = io.BytesIO(block)
        inner.readline()
        http = _fields(inner)
        full = head["warc-type"] == "response"
        payload = inner.read() if full else None
        yield {
            "page_id": int(head["page"]) if "page" in head else None,
            "target_uri": head.get("warc-target-uri"),
            "record_id": head.get("warc-record-id"),
            "record_type": head["warc-type"],
            "refers_to": int(head["refers-to-page"]) if "refers-to-page" in head else None,
            "refers_to_record": head.get("warc-refers-to"),
            "payload_bytes": len(payload) if full else int(http.get("content-length", 0)),
            "payload_digest": hashlib.sha1(payload).hexdigest() if full else head.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload": payload,
        }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all archives under ``path``; revisits have no payload of their own.

    A response's length and digest are taken from the payload that was read, a
    revisit's from its headers. Without ``payloads`` that column is null.
    """
    schema = pa.schema(
        [(n, pa.int64()) if t == "bigint" else (n, pa.binary()) if t == "binary" else (n, pa.string()) for n, t in (c.split() for c in READ_SCHEMA.split(", "))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, size = [], 0
                for record in read_records(batch.column(0)[i].as_py()):
                    size += len(record["payload"] or b"") + 500
                    rows.append(record if payloads else record | {"payload": None})
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, READ_SCHEMA)


def archive_pages(pages: DataFrame, payloads: bool = False) -> DataFrame:
    """Write ``pages`` to new archives in the shared checkpoint folder and return their records as read back."""
    spark = pages.sparkSession
    path = f"{checkpoint_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(resolve_revisits(pages), path)
    return read_archives(spark, path, payloads)
