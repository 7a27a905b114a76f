"""Web pages in WARC archives: written with repeated payloads stored once, read record by record.

Every record is a gzip member of its own, so an archive can be read from any record on. A page whose
payload another page already has becomes a ``revisit`` record, which refers to the page that holds it.
Archives are plain files of the WARC 1.1 format in any storage that Spark can reach.
"""

from __future__ import annotations

import datetime as dt
import gzip
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import stored

#: Payloads from this size on are stored once; a reference takes about as much as a shorter one.
LEAST_BYTES = 100
#: Longer blocks continue in further records, as the format provides for.
SEGMENT_BYTES = 8 << 20
#: Compressed bytes unpacked at a time.
STEP = 1 << 14
#: Parts that the copies of one payload are dealt out to when they look up its owner.
SALTS = 32
_PAGE = "urn:x-page:"

_FIELDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "intact boolean")


def _record(kind: str, record_id: str, date: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member. Fields without a value are left out."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, **fields,
             "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, owner: int | None, date: str) -> Iterator[bytes]:
    """The records of one page: a revisit of the page ``owner``, or a response in as many segments as it takes."""
    name = f"{_PAGE}{'' if page_id is None else page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]|"),
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if owner is not None:
        yield _record("revisit", name, date, fields | {
            "WARC-Refers-To": f"<{_PAGE}{owner}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, http)
        return
    block = http + payload
    if len(block) <= SEGMENT_BYTES:
        yield _record("response", name, date, fields, block)
        return
    yield _record("response", name, date, fields | {"WARC-Segment-Number": "1"}, block[:SEGMENT_BYTES])
    for number, at in enumerate(range(SEGMENT_BYTES, len(block), SEGMENT_BYTES), 2):
        last = at + SEGMENT_BYTES >= len(block)
        yield _record("continuation", f"{name}/{number}", date, {
            "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": str(number),
            "WARC-Segment-Total-Length": str(len(block)) if last else None}, block[at:at + SEGMENT_BYTES])


def _first_holders(pages: DataFrame) -> DataFrame:
    """(page_id, digest, owner) of every page whose payload a page with a smaller page_id has as well."""
    thin = pages.filter((F.col("size") >= LEAST_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    owners = thin.groupBy("digest").agg(F.min("page_id").alias("owner"), F.max("page_id").alias("last")).filter(
        "owner < last").select("digest", "owner", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = thin.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    return salted.join(owners, ["digest", "salt"]).filter("page_id > owner").select("page_id", "digest", "owner").distinct()


def write_archives(pages: DataFrame, path: str, written: dt.datetime | None = None) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a record to archives in the new folder ``path``.

    The payload is the html in UTF-8; a null one is empty. Of equal payloads of at least ``LEAST_BYTES``, the page
    with the smallest page_id holds the payload and all others refer to it. Repeated rows are written each, a row
    without a page_id holds its own payload. ``written`` is the records' date (now, if not given).
    """
    date = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("payload"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    # Once written, the table's size is known: only a small one is broadcast.
    holders = stored(_first_holders(rows), "archive_holders")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started = False
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                members = list(page_records(row["page_id"], row["url"], row["payload"], row["digest"], row["owner"], date))
                if not started:
                    started = True
                    members.insert(0, _record("warcinfo", f"urn:x-archive:{row['page_id']}", date, {
                        "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                if any(member[-1] for member in members):
                    raise ValueError(f"page {row['page_id']}: a record of 16 MB or more")
                yield pa.record_batch({"value": pa.array([member[:-1] for member in members], pa.binary())})

    # A gzip member ends in its length, whose last byte is zero below 16 MB. Spark's text writer puts a
    # separator behind every value, so that byte is left to the writer.
    rows.drop("size").join(holders, ["page_id", "digest"], "left").mapInArrow(records, "value binary").select(
        F.col("value").cast("string")).write.option("lineSep", "\0").option("compression", "none").text(path)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record, unpacked one gzip member at a time."""
    data, at = memoryview(archive), 0
    while at < len(data):
        unzip, held = zlib.decompressobj(31), bytearray()
        while not unzip.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a record")
            part = data[at:at + STEP]
            held += unzip.decompress(part)
            at += len(part)
        at -= len(unzip.unused_data)
        end = held.find(b"\r\n\r\n")
        version, *lines = held[:end].decode("utf-8", "replace").split("\r\n")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        begin, length = end + 4, int(fields.get("content-length", -1))
        if end < 0 or not version.startswith("WARC/") or length < 0 or held[begin + length:] != b"\r\n\r\n":
            raise ValueError(f"not one whole record: {version[:40]!r} {fields.get('warc-record-id', '')}")
        yield fields, bytes(held[begin:begin + length])


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number else None


def read_pages(archive: bytes) -> Iterator[dict]:
    """The pages of an archive, with their segments put together and their digests checked."""
    held: list[bytes] = []
    first: dict[str, str] = {}
    sound = True
    for fields, block in read_records(archive):
        kind = fields.get("warc-type")
        if kind not in ("response", "revisit", "continuation"):
            continue
        if kind != "continuation":
            first, held, sound = fields, [], True
        elif fields.get("warc-segment-origin-id") != first.get("warc-record-id"):
            raise ValueError(f"a continuation without its beginning: {fields.get('warc-record-id')}")
        held.append(block)
        sound &= fields.get("warc-block-digest") in (None, f"sha256:{sha256(block).hexdigest()}")
        if "warc-segment-number" in fields and "warc-segment-total-length" not in fields:
            continue
        head, _, payload = b"".join(held).partition(b"\r\n\r\n")
        stated = first.get("warc-payload-digest", "").removeprefix("sha256:")
        row = {"page_id": _page(first["warc-record-id"]), "url": first.get("warc-target-uri"), "record_type": first["warc-type"],
               "refers_to": _page(first.get("warc-refers-to")), "payload": payload}
        if row["record_type"] == "revisit":
            # The payload is elsewhere; its length is in the HTTP header that the revisit repeats.
            sizes = [line.partition(b":")[2] for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            yield row | {"payload": None, "payload_bytes": int(sizes[0]), "payload_digest": stated, "intact": sound}
        else:
            digest = sha256(payload).hexdigest()
            yield row | {"payload_bytes": len(payload), "payload_digest": digest, "intact": sound and digest == stated}


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """Every page in the archives under ``path``, each of which one task reads from start to end.

    Columns: page_id, url, record_type (``response`` or ``revisit``), refers_to (the page that holds a revisit's
    payload), payload_bytes and payload_digest (SHA-256) of the full payload, intact (whether all digests hold),
    and payload, null for revisits. An archive that is cut off or is no WARC archive stops the job.
    """
    schema = _FIELDS + (", payload binary" if keep_payload else "")
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for row in read_pages(archive.as_buffer()):
                    rows.append({name: row[name] for name in fields.names})
                    size += 200 + (len(row["payload"] or b"") if keep_payload else 0)
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, fields)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(pages, schema)
