"""Write pages to ``.warc.gz`` files, and read such files record by record.

Gzip is not splittable, so each file is processed by a single task. Tasks stream files to and from any shared file
system that PyArrow supports: a mounted one, HDFS, S3 or GCS. Files in storage that only Spark can access are still
readable, but each is loaded as a single binary value of up to 2 GB.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from io import BytesIO
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.corpus import null_to_empty, materialize
from tallyloom.llm.warc_records import WarcError, compress_record, read_records
from tallyloom.sources.files import Folder

# Standard WARC profile for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 2**22

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages`` and one file per task, and return each file's ``path`` and ``records``.

    The payload is the UTF-8 encoded ``html``, empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first by ``page_id`` (nulls last), then ``url``, is written as a response, and the others as
    revisits that refer to it. Rows with the same id, url and html produce identical records. The id is stored in the
    ``Page-ID`` header; that header and the target URI are each omitted if null. Other columns are ignored, and empty
    input produces no files.

    ``folder``, an absolute path or a URI, must be new or empty. Each file is written atomically, and task retries
    do not create duplicates.
    """
    target = Folder(pages.sparkSession, folder)
    if target.children(""):
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder("")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_file, folder=target.path, date=date, level=level)
    return materialize(
        _plan_captures(pages, min_revisit_bytes).mapInArrow(
            write, "path STRING, records BIGINT"
        )
    )


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.gz`` files under ``folder`` into one row per record, verifying framing and digests.

    The columns are ``path``, ``offset``, ``headers`` (keyed by lowercase name), ``payload`` (without HTTP headers)
    and ``error``. Corrupt data fails the job if ``strict``; otherwise it produces an error row and reading continues.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    content = lit(None).cast("binary") if _can_stream(folder) else col("content")
    return files.select("path", content).mapInArrow(
        partial(_read_files, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``url``, ``record_type`` and payload location of each response and revisit.

    ``payload_bytes``, ``payload_digest`` (without the algorithm prefix), ``path`` and ``offset`` come from the response
    that contains the payload. For a revisit, ``refers_to`` is that response's page id. All five are null if the
    response is missing.
    """
    headers = col("headers")
    captures = records.where(headers["warc-type"].isin("response", "revisit")).select(
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias("holder"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        lower(substring_index(headers["warc-payload-digest"], ":", -1)).alias(
            "payload_digest"
        ),
        "path",
        "offset",
    )
    captures = materialize(captures)
    payload_info = struct(
        "path", "offset", "payload_bytes", "payload_digest", "page_id"
    )
    responses = (
        captures.where("record_type = 'response'")
        .groupBy("holder")
        .agg(F.min(payload_info).alias("held"))
    )
    return captures.join(materialize(responses), "holder", "left").select(
        "page_id",
        "url",
        "record_type",
        "held.payload_bytes",
        "held.payload_digest",
        when(col("record_type") == "revisit", col("held.page_id")).alias("refers_to"),
        "held.path",
        "held.offset",
    )


def _plan_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a ``record_id`` and, for revisits, the original record's id in ``refers_to``."""
    df = pages.select(
        "page_id",
        col("url").cast("string"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    df = df.withColumns(
        {"digest": sha2("payload", 256), "size": octet_length("payload")}
    )
    df = df.withColumn("record_id", _record_id())
    sort_key = struct(col("page_id").isNull(), "page_id", "url", "record_id")
    by_digest = df.where(col("size") >= min_revisit_bytes).groupBy("digest")
    by_digest = by_digest.agg(
        count("*").alias("count"), F.min(sort_key)["record_id"].alias("original")
    )
    df = df.join(
        materialize(by_digest.where("count > 1").drop("count")), "digest", "left"
    )
    return df.withColumn("refers_to", nullif("original", "record_id")).drop("original")


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that a revisit can reference a response written by another task."""
    digest = sha2(to_json(struct("page_id", "url", "digest")), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, sep, rest = path.partition(":/")
    return FileSystem.from_uri(
        scheme.replace("s3a", "s3") + sep + quote(rest, safe="/:@") if sep else path
    )


def _can_stream(folder: str) -> bool:
    try:
        _resolve_filesystem(folder)
    except (OSError, pa.ArrowException):
        return False
    return True


def _open(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return BytesIO(content)
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    fs, base_path = _resolve_filesystem(folder)
    filename = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{base_path}/.{uuid4().hex}.draft"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_build_page_record(page, date, level))
            record_count += 1
    fs.move(temp_path, f"{base_path}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "records": [record_count]})


def _build_page_record(page: dict, date: str, level: int) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=punctuation),
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return compress_record(
        headers, http_head.encode() + (b"" if is_revisit else page["payload"]), level
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (
        file.values() for batch in batches for file in batch.to_pylist()
    ):
        with _open(path, content) as stream:
            for record in read_records(stream):
                if strict and record.error:
                    raise WarcError(f"{path} at byte {record.offset}: {record.error}")
                rows.append({"path": path, **record._asdict()})
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= _BUFFER_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
