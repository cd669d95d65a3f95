"""Web archives: one gzip member per WARC record, read back in parallel byte ranges."""

from __future__ import annotations

import base64
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed, new_work_dir
from .tables import read_corpus, stored

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 16
READ_AHEAD = 4 << 20
RANGES_PER_TASK = 16
#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

WRITTEN = "path string, bytes long, records long"
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload binary")


def record(page_id: int, url: str | None, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record as a gzip member; a revisit carries the HTTP header only."""
    block = HTTP_HEADER if refers_to is not None else HTTP_HEADER + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system named: a path without one is on Hadoop's default, not on a worker's own disk."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder: local, HDFS or an object store."""
    return fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as ``.warc.gz`` files and return one row per finished file.

    ``pages`` has ``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``. Every
    attempt of a task writes a file of a new name. Only those named by successful tasks
    are in the result, so a repeated or lost task leaves no record twice.
    """
    folder = qualified(pages.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        path, size, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for values in zip(*batch.columns):
                    member = record(*(value.as_py() for value in values))
                    out.write(member)
                    size, count = size + len(member), count + 1
        yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size, "records": count}])

    columns = pages.select("page_id", "url", "payload", "digest", "refers_to")
    return checkpointed(columns.mapInArrow(run, WRITTEN))


def member_at(source, start: int) -> tuple[bytes, int] | None:
    """Unpack the gzip member at ``start``: its content and the position after it.

    Returns None if no WARC record begins there. Chance occurrences of the magic bytes
    fail on the gzip header, on the first bytes unpacked or on the checksum.
    """
    unpacker, content, end = zlib.decompressobj(31), b"", start
    source.seek(start)
    pieces = []
    try:
        while not unpacker.eof:
            packed = source.read(CHUNK)
            if not packed:
                return None
            pieces.append(unpacker.decompress(packed))
            end += len(packed) - len(unpacker.unused_data)
            content = content or b"".join(pieces)
            if not b"WARC/1.".startswith(content[:7]):
                return None
    except zlib.error:
        return None
    return b"".join(pieces), end


def records_between(source, start: int, end: int) -> Iterator[bytes]:
    """Records whose gzip member begins in bytes ``start`` to ``end`` of an archive.

    The last one is read to its end, wherever that is; one that began before ``start``
    belongs to the range before.
    """
    position = start
    while position < end:
        source.seek(position)
        data = source.read(min(CHUNK, end - position + len(MAGIC) - 1))
        at = data.find(MAGIC)
        if at < 0:  # the magic bytes may straddle two reads
            position += max(len(data) - len(MAGIC) + 1, 1)
            continue
        found = member_at(source, position + at)
        if found:
            yield found[0]
        position = found[1] if found else position + at + 1


def parse(content: bytes) -> dict:
    """Fields of a record that a reader needs, with the payload behind its HTTP header."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "target_uri": fields.get("WARC-Target-URI"),
        "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "payload": block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None,
    }


def read_archives(archives: DataFrame, folder: str, range_bytes: int = 8 << 20) -> DataFrame:
    """Read the records of ``archives`` (``path``, ``bytes``) in ranges of ``range_bytes``.

    Ranges are tasks of their own, so one large archive is read by many. Each scans for
    gzip magic, validates candidates by unpacking them, and owns the records that start
    inside. Returns one row per record; revisits have no payload. Payloads of text
    cannot hold the magic bytes unpacked, as these are not valid UTF-8; archives packed
    inside archives are not supported. Empty files have no records.
    """
    folder = qualified(archives.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        schema = pa.schema([(name, pa.binary() if name == "payload" else pa.string())
                            for name in (field.split()[0] for field in RECORD.split(", "))])
        for batch in batches:
            for path, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                rows, held = [], 0
                with io.BufferedReader(store.open_input_file(path), READ_AHEAD) as source:
                    for content in records_between(source, start, end):
                        rows.append(parse(content))
                        held += len(content)
                        if held > READ_AHEAD:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    step = F.lit(range_bytes).cast("long")
    ranges = archives.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, step)).alias("start"))
    # The rows are few and tiny while their work is not: a stated number of tasks is not merged.
    n = ranges.count()
    tasks = max(n // RANGES_PER_TASK, min(n, archives.sparkSession.sparkContext.defaultParallelism), 1)
    dealt = ranges.select("path", "start", F.least(F.col("start") + step, F.col("bytes")).alias("end")) \
        .repartitionByRange(tasks, "path", "start")
    return dealt.mapInArrow(run, RECORD)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive web pages (``page_id``, ``url``, ``html``); returns the files written.

    Payloads are the pages' UTF-8 bytes, empty for a NULL page. Of equal payloads of at
    least ``REVISIT_BYTES``, the one with the largest ``page_id`` is stored and the
    others refer to it. Digests are compared by SHA-1, as the format defines revisits.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")) \
        .withColumn("digest", F.unhex(F.sha1("payload")))
    kept = stored(hashed.where(F.length("payload") >= REVISIT_BYTES)
                  .groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
                  .where("copies > 1").select(F.col("digest").alias("of"), "kept"), "repeated_payloads")
    referred = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))
    return write_archives(hashed.join(kept, F.col("digest") == F.col("of"), "left")
                          .withColumn("refers_to", referred), folder)


def page_archive_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back and list what each record holds.

    Every payload is hashed again after reading; a record whose payload does not match
    its digest is an error. A revisit has the size of the payload that it refers to.
    """
    folder = new_work_dir(spark, "archives")
    records = read_archives(archive_pages(read_corpus(spark, source_dir, "pages"), folder), folder)
    page = F.regexp_extract("record_id", r"^urn:page:(-?\d+)$", 1).cast("long")
    target = F.regexp_extract("refers_to", r"^urn:page:(-?\d+)$", 1).cast("long")
    intact = F.coalesce(F.sha1("payload") == F.col("payload_digest"), F.lit(True))
    index = checkpointed(records.select(
        page.alias("page_id"), F.length("payload").cast("long").alias("own_bytes"), "record_type",
        F.when(intact, F.col("payload_digest")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload in record "), "record_id"))).alias("payload_digest"),
        target.alias("refers_to")))
    stored_pages = index.where("record_type = 'response'") \
        .select(F.col("page_id").alias("target_id"), F.col("own_bytes").alias("target_bytes"))
    responses = index.where("record_type = 'response'").withColumnRenamed("own_bytes", "payload_bytes")
    revisits = index.where("record_type = 'revisit'") \
        .join(stored_pages, F.col("refers_to") == F.col("target_id")) \
        .withColumn("payload_bytes", F.col("target_bytes"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(*columns).unionByName(revisits.select(*columns))
