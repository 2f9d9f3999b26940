"""Web archives (WARC) whose records can be read one by one.

An archive compressed as a whole must be inflated from its start to reach any
record.  The normaliser inflates such a file once, writes every record as a
gzip member of its own and lists the members in an index beside the archive.
Archives, and the folders given here, lie where all executors can reach them.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.stored import store
from vitrina.session import scratch_dir, shuffle_partitions

#: Payload bytes after which a writer starts the next archive.
ARCHIVE_BYTES = 256_000_000
#: Payloads under this size are written in full each time.
LEAST_REVISIT = 100
INDEX_SCHEMA = "archive string, offset bigint, length bigint"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str, mode: str) -> BinaryIO:
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name) if mode == "r" else system.open_output_stream(name, compression=None)


def _record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the headers
    that the payload had."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    link = "" if refers_to is None else f"WARC-Refers-To: <urn:page:{refers_to}>\r\nWARC-Profile: {_PROFILE}\r\n"
    if refers_to is None:
        block += payload
    address = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "about:blank")
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\nWARC-Record-ID: <urn:page:{page or ''}>\r\n"
            f"WARC-Date: {date}\r\nWARC-Target-URI: {address}\r\nWARC-Payload-Digest: sha256:{digest}\r\n{link}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` to archives that are compressed as a whole.

    ``pages`` has ``page_id``, ``url``, ``payload`` (binary), ``digest`` and
    ``refers_to``.  Returns the paths, in column ``archive``; a repeated task
    writes files of its own, and only those of tasks that ended are listed.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, raw, size = None, None, 0
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    raw = _open(path, "w")
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0, filename="")
                out.write(_record(*row, date))
                size += len(row[2])
                if size >= ARCHIVE_BYTES:
                    out.close()
                    raw.close()
                    yield pa.RecordBatch.from_pydict({"archive": [path]})
                    out, size = None, 0
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"archive": [path]})

    _make(folder)
    columns = pages.select(F.col("page_id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    return store(columns.mapInArrow(write, "archive string"), "archives")


def _make(folder: str) -> None:
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name, recursive=True)


def _records(stream: BinaryIO) -> Iterator[bytes]:
    """Whole records of an inflated archive, each with its closing lines."""
    while line := stream.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at {line[:40]!r}")
        head, length = [line], 0
        while (line := stream.readline()) not in (b"\r\n", b""):
            head.append(line)
            if line[:15].lower() == b"content-length:":
                length = int(line[15:])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends inside a record")
        yield b"".join(head) + b"\r\n" + block + b"\r\n\r\n"


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` with one gzip member a record, and index it.

    The index lies beside the new archive, with ``.index`` added to its name:
    a line of path, offset and length for each record.  Returns all lines.
    An archive that is already split, or in part, is read alike; one that is
    damaged fails the job.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["archive"].to_pylist():
                path, offset, lines = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
                with _open(source, "r") as raw, gzip.GzipFile(fileobj=raw) as stream, _open(path, "w") as out:
                    for record in _records(stream):
                        member = gzip.compress(record, mtime=0)
                        out.write(member)
                        lines.append((offset, len(member)))
                        offset += len(member)
                with _open(f"{path}.index", "w") as out:
                    out.write("".join(f"{path}\t{start}\t{length}\n" for start, length in lines).encode())
                yield pa.RecordBatch.from_pydict({"index": [f"{path}.index"]})

    _make(folder)
    spark = archives.sparkSession
    spread = archives.repartition(shuffle_partitions(spark))
    indexes = store(spread.mapInArrow(rewrite, "index string"), "indexes")
    return read_indexes(indexes)


def read_indexes(indexes: DataFrame) -> DataFrame:
    """The lines of the files in column ``index``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["index"].to_pylist():
                with _open(path, "r") as file:
                    lines = [line.rsplit("\t", 2) for line in file.read().decode().splitlines()]
                yield pa.RecordBatch.from_arrays([pa.array([line[0] for line in lines], pa.string()), *(
                    pa.array([int(line[i]) for line in lines], pa.int64()) for i in (1, 2))], ["archive", "offset", "length"])
    return indexes.mapInArrow(read, INDEX_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, each by seeking to its member.

    Per record: ``page_id`` (text), ``url``, ``record_type``, ``refers_to``,
    ``payload`` (null for a revisit), ``payload_bytes`` and ``payload_digest``;
    a revisit gives size and digest of the payload it stands for.
    """
    schema = ("page_id string, url string, record_type string, refers_to string, payload binary, "
              "payload_bytes bigint, payload_digest string")
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, file, rows, size = None, None, [], 0
            for archive, offset, length in zip(*(batch[name].to_pylist() for name in ("archive", "offset", "length"))):
                if archive != path:
                    if file:
                        file.close()
                    path, file = archive, _open(archive, "r")
                file.seek(offset)
                rows.append(_parse(gzip.decompress(file.read(length))))
                size += len(rows[-1][4] or b"")
                if size > 8_000_000:
                    yield _batch(rows, names)
                    rows, size = [], 0
            if file:
                file.close()
            yield _batch(rows, names)
    return index.mapInArrow(read, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:] if ":" in line)
    return {name.lower(): value.strip() for name, value in pairs}


def _parse(record: bytes) -> tuple:
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[:int(fields["content-length"])].split(b"\r\n\r\n", 1)
    page, other = (fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None for name in ("warc-record-id", "warc-refers-to"))
    kind = fields["warc-type"]
    if kind == "revisit":
        size, digest, payload = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:"), None
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return page, fields["warc-target-uri"], kind, other, payload, size, digest


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` under ``folder``, normalise, and read all records back.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are not
    read.  A null html is an empty payload, a null url becomes ``about:blank``.
    Of equal payloads of at least 100 bytes the one with the smallest page_id
    is stored, the others refer to it; rows that repeat that page_id are stored
    too, and so are rows without one.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long = rows.where(F.octet_length("payload") >= LEAST_REVISIT).select("page_id", "digest")
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisits = store(long.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    archives = write_archives(rows.join(revisits, ["page_id", "digest"], "left"), f"{folder}/whole")
    return read_records(normalise_archives(archives, f"{folder}/records"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record gives it back, to prove the archives."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    kind = dict(pages.dtypes)["page_id"]
    return archive_pages(pages, scratch_dir(spark, "warc")).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))
