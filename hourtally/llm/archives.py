"""Conversion of legacy ARC web archives to WARC.

An ARC archive begins with a version record and then holds, for each page, one
header line, whose fields depend on the version, and as many bytes as the line
declares.  The converter reads records by their declared lengths and writes
each as a WARC record with an identifier, a timestamp and digests derived from
the record itself, so converting again gives the same archive.  Of captures
with equal payloads the latest is written whole; the others become revisits
that point to it.

Archives are read as whole files, one per task at a time, and unpacked record
by record.  They are written by Spark's text writer with the record separator
as its line separator, so any storage Spark can write to will do.
"""

import gzip
import hashlib
import io
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.plans.workspace import checkpoint_root

# Fields after the URL in a record's header line, by version of the archive.
ARC_FIELDS = {
    1: ["ip", "date", "content_type", "length"],
    2: ["ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
# Smaller payloads are always written whole.
REVISIT_BYTES = 1000
# Unpacked bytes handed on at once.
BATCH_BYTES = 8 << 20


def _opened(content: bytes) -> io.BufferedIOBase:
    return io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(content: bytes):
    """(url, fields, block) of each page of one archive, plain or gzip."""
    stream, version = _opened(content), 1
    while line := stream.readline():
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        if line.startswith(b"filedesc://"):
            block = stream.read(int(line.rsplit(b" ", 1)[1]))
            version = int(block.split(b" ", 1)[0])
            continue
        names = ARC_FIELDS[version]
        url, *values = line.rsplit(b" ", len(names))
        fields = dict(zip(names, values, strict=True))
        length = int(fields["length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"archive ends {length - len(block)} bytes before the end of a record")
        yield url, fields, block


def warc_records(content: bytes):
    """(headers, block) of each record of one WARC archive; header names are lower-case."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while field := stream.readline().rstrip(b"\r\n"):
            name, value = field.split(b":", 1)
            headers[name.decode().lower()] = value.strip().decode("utf-8", "replace")
        yield headers, stream.read(int(headers["content-length"]))


def _payload(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with its blank line, and what follows; all is payload without a header."""
    head, blank, body = block.partition(b"\r\n\r\n")
    return (head + blank, body) if blank and head.startswith(b"HTTP/") else (b"", block)


def _batched(rows, names: list[str], types: list[pa.DataType], size):
    """Record batches of about ``BATCH_BYTES`` from row tuples."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


def _index(batches):
    def rows():
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
                for number, (url, fields, block) in enumerate(arc_records(content)):
                    body = _payload(block)[1]
                    yield path, number, fields["date"].decode(), url.decode("utf-8", "replace"), hashlib.sha1(body).digest(), len(body)

    return _batched(rows(), ["path", "number", "date", "url", "digest", "n_bytes"], [pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64()], lambda r: 200)


def _timestamp(date: str) -> str:
    """ISO form of a 14-digit ARC date."""
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def _record_id(url: str, date: str, digest: bytes) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {digest.hex()}')}>"


def _convert(batches):
    def rows():
        for batch in batches:
            for content, decided in zip(batch.column("content").to_pylist(), batch.column("revisits").to_pylist(), strict=True):
                earlier = {r["number"]: r for r in decided or []}
                for number, (raw_url, fields, block) in enumerate(arc_records(content)):
                    head, body = _payload(block)
                    url, date, digest = raw_url.decode("utf-8", "replace"), fields["date"].decode(), hashlib.sha1(body).digest()
                    lines = [
                        "WARC/1.1",
                        f"WARC-Type: {'revisit' if number in earlier else 'response' if head else 'resource'}",
                        f"WARC-Record-ID: {_record_id(url, date, digest)}",
                        f"WARC-Date: {_timestamp(date)}",
                        f"WARC-Target-URI: {url}",
                        f"WARC-IP-Address: {fields['ip'].decode()}",
                        f"WARC-Payload-Digest: sha1:{digest.hex()}",
                    ]
                    if number in earlier:
                        whole = earlier[number]
                        block = head
                        lines += [
                            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                            f"WARC-Refers-To: {_record_id(whole['url'], whole['date'], digest)}",
                            f"WARC-Refers-To-Target-URI: {whole['url']}",
                            f"WARC-Refers-To-Date: {_timestamp(whole['date'])}",
                            f"WARC-Payload-Length: {len(body)}",
                        ]
                    kind = "application/http; msgtype=response" if head else fields["content_type"].decode()
                    lines += [f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}", f"Content-Type: {kind}", f"Content-Length: {len(block)}"]
                    yield (("\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n",)

    return _batched(rows(), ["record"], [pa.binary()], lambda r: len(r[0]))


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str) -> None:
    """Write the pages of all ARC archives in ``arc_folder`` as gzipped WARC archives in ``warc_folder`` (new).

    Of captures with equal payloads of at least ``REVISIT_BYTES`` the one with
    the latest date stays whole, among equal dates the last by address, archive
    and place.  An archive cut off inside a record stops the job.
    """
    checkpoint_root(spark)
    archives = spark.read.format("binaryFile").load(arc_folder).select("path", "content")
    index = archives.mapInArrow(_index, "path string, number long, date string, url string, digest binary, n_bytes long").checkpoint()
    large = index.where(F.col("n_bytes") >= REVISIT_BYTES)
    groups = large.groupBy("digest", "n_bytes").agg(F.max(F.struct("date", "url", "path", "number")).alias("whole"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(groups, ["digest", "n_bytes"]).where("path <> whole.path or number <> whole.number")
    by_archive = revisits.groupBy("path").agg(F.collect_list(F.struct("number", F.col("whole.url").alias("url"), F.col("whole.date").alias("date"))).alias("revisits"))
    records = archives.join(by_archive, "path", "left").select("content", "revisits").mapInArrow(_convert, "record binary")
    records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(warc_folder)


def _described(batches):
    def rows():
        for batch in batches:
            for content in batch.column("content").to_pylist():
                for headers, block in warc_records(content):
                    body = _payload(block)[1]
                    revisit = headers["warc-type"] == "revisit"
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if not revisit and hashlib.sha1(body).hexdigest() != digest:
                        raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
                    yield (
                        headers["warc-record-id"], headers["warc-type"], headers["warc-target-uri"], headers["warc-date"],
                        int(headers["warc-payload-length"]) if revisit else len(body), digest, headers.get("warc-refers-to"), headers.get("warc-refers-to-date"), headers.get("warc-refers-to-target-uri"),
                    )

    names = ["record_id", "record_type", "url", "date", "payload_bytes", "payload_digest", "refers_to", "refers_to_date", "refers_to_url"]
    return _batched(rows(), names, [pa.string()] * 4 + [pa.int64()] + [pa.string()] * 4, lambda r: 400)


def read_archives(spark: SparkSession, warc_folder: str) -> DataFrame:
    """One row per record of the WARC archives in a folder, with payloads checked against their digests."""
    schema = "record_id string, record_type string, url string, date string, payload_bytes long, payload_digest string, refers_to string, refers_to_date string, refers_to_url string"
    return spark.read.format("binaryFile").load(warc_folder).select("content").mapInArrow(_described, schema)
