"""Write pages to WARC archives, make monolithic archives seekable, and read records by index.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
Normalisation decompresses it once and writes each record as a separate gzip member, with a sidecar
index of member offsets. Any record can then be read with one seek, and multiple tasks can read the
same archive in parallel.
"""

import base64
import gzip
import hashlib
import io
import itertools
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.batches import MEGABYTE, prepare_for_python, slice_by_size
from kerbside.llm.frames import build_lookup_table, text_bytes
from kerbside.llm.storage import create_output_folder, new_file, open_file
from kerbside.operators.partitioning import get_shuffle_partitions
from kerbside.sources.files import SharedPath
from kerbside.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
INDEX_SUFFIX = ".index.jsonl"

# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_HEADER_BYTES = 4 * MEGABYTE
# A gzip member is buffered until it is complete or reaches this size.
_MEMBER_BUFFER_BYTES = 4 * MEGABYTE
_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
_NORMALISE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcRecord:
    """A raw WARC record. ``fields`` maps lowercase header names to their values."""

    header: bytes
    fields: dict[str, str]
    block: bytes


def write_archives(
    pages_df: DataFrame,
    folder: str,
    fetched_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = 1024 * MEGABYTE,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to single-stream gzip archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response, and the others as revisits that refer to it and have no payload.
    Duplicates of the response row are all written as responses. Null html becomes an empty payload,
    a null url or id is omitted from the header, and a null id never counts as the largest. Other
    columns are ignored.

    Returns the ``path`` of each archive, or no rows for empty input. Use only the returned files,
    since a task that ran twice may have left orphaned ones.
    """
    payload = text_bytes("html")
    content_hash = F.when(
        F.octet_length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    hashed_df = prepare_for_python(pages_df).select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    duplicates_df = (
        hashed_df.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.when(F.col("copies") > 1, F.col("content").isNotNull()))
    )
    originals_df = build_lookup_table(
        duplicates_df.drop("copies"), F.octet_length("content")
    )
    refers_to = F.nullif("original", "page_id").alias("refers_to")
    records_df = hashed_df.join(originals_df, "content", "left").select(
        "page_id", "url", "payload", refers_to
    )
    write_partition = partial(
        _write_gzip_archives,
        folder=create_output_folder(pages_df.sparkSession, folder),
        date=fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        archive_bytes=archive_bytes,
    )
    return materialize(records_df.mapInArrow(write_partition, "path string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file under a folder."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    return reader.option("recursiveFileLookup", True).load(folder).select("path")


def normalise_archives(archives_df: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive (``path``) to ``folder`` with one gzip member per record, and index it.

    Records are copied byte for byte in 1 MB chunks, so they can be of any size. Multi-member input
    is also supported, wherever its member boundaries fall. For a corrupt archive, the records
    before the corruption are kept. If the corruption is several megabytes into a record, the
    partial record remains at the end of the file but is not indexed.

    Returns one row per archive with its ``source``, the new ``path``, the number of ``records`` and
    any error message (``damage``). File names and contents depend only on the source, so retries
    are idempotent.
    """
    output_folder = create_output_folder(archives_df.sparkSession, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalise_archive(source_path, output_folder)
                for source_path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _NORMALISE_RESULT_SCHEMA)

    paths_df = (
        archives_df.select("path")
        .distinct()
        .repartition(get_shuffle_partitions(archives_df))
    )
    return materialize(
        paths_df.mapInArrow(
            normalise_partition, from_arrow_schema(_NORMALISE_RESULT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index of a normalised folder.

    Returns ``path``, ``offset``, ``length``, ``record_type`` and ``url``.
    """
    reader = spark.read.schema(_INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    path = F.concat(F.lit(f"{SharedPath(spark, folder).uri()}/"), "archive").alias(
        "path"
    )
    return reader.json(folder, mode="FAILFAST").select(path, "*").drop("archive")


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records for the given ``read_index`` rows, without decompressing any others.

    Returns ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to`` (a page id) and
    ``payload``. ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from the payload.
    A revisit has no payload and reports the values of its original. Unparseable values are null.
    """
    members_df = index_df.select("path", "offset", "length")
    return members_df.mapInArrow(_fetch_records, from_arrow_schema(_RECORD_SCHEMA))


def iter_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield a decompressed archive's records. Raises ``ValueError`` or ``EOFError`` if corrupt."""
    return (
        WarcRecord(header, fields, b"".join(block))
        for header, fields, block in _iter_raw_records(stream)
    )


def _iter_raw_records(
    stream: BinaryIO,
) -> Iterator[tuple[bytes, dict[str, str], Iterator[bytes]]]:
    """Yield each record's header, fields and block chunks. Consume the chunks before advancing."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        header = bytearray(line)
        while line.strip():
            header += (line := stream.readline(_MAX_HEADER_BYTES))
            if not line or len(header) > _MAX_HEADER_BYTES:
                raise ValueError("a record's header does not end")
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record states no length")
        yield bytes(header), fields, _read_chunks(stream, int(fields["content-length"]))


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        if not (chunk := stream.read(min(length, MEGABYTE))):
            raise EOFError("a record is cut short")
        length -= len(chunk)
        yield chunk


def _write_gzip_member(file: BinaryIO, chunks: Iterable[bytes]) -> None:
    compressor = zlib.compressobj(6, wbits=16 + zlib.MAX_WBITS)
    buffer = bytearray()
    for chunk in chunks:
        buffer += compressor.compress(chunk)
        if len(buffer) >= _MEMBER_BUFFER_BYTES:
            file.write(buffer)
            buffer = bytearray()
    file.write(buffer + compressor.flush())


def _parse_header_fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id, so that a revisit can reference a record in another archive."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _build_page_record(page: dict[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    is_revisit = original_id is not None
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d%s%s"
    ) % (len(payload), _BLANK_LINE, b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(original_id, digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": original_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _write_gzip_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_page_record(page, date)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_record in records:
        path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
        with new_file(path) as file, gzip.GzipFile(
            "", "wb", 4, file, mtime=0
        ) as stream:
            for record in itertools.chain([first_record], records):
                stream.write(record)
                if file.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"path": [path]})


def _normalise_archive(source_path: str, folder: str) -> dict[str, Any]:
    stem = (
        posixpath.basename(source_path)
        .removesuffix(".gz")
        .removesuffix(".warc")
        .lstrip("._")
    )
    # Add a hash of the source path, since archives in different folders may share a name.
    name = f"{stem}-{hashlib.sha1(source_path.encode()).hexdigest()[:12]}.warc.gz"
    path = f"{folder}/{name}"
    record_count = 0
    error_message = None
    # Close the archive before its index, so that the index never points to a missing file.
    with open_file(source_path) as source_file, new_file(
        path + INDEX_SUFFIX
    ) as index_file, new_file(path) as output_file:
        try:
            for header, fields, block in _iter_raw_records(
                gzip.GzipFile(fileobj=source_file, mode="rb")
            ):
                offset = output_file.tell()
                _write_gzip_member(
                    output_file, itertools.chain([header], block, [_BLANK_LINE])
                )
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": output_file.tell() - offset,
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                index_file.write(f"{json.dumps(entry)}\n".encode())
                record_count += 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            error_message = str(error)
    return {
        "source": source_path,
        "path": path,
        "records": record_count,
        "damage": error_message,
    }


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["length"].to_numpy(), MEGABYTE):
            rows = []
            for path, entries in itertools.groupby(
                batch[row_slice].to_pylist(), itemgetter("path")
            ):
                with open_file(path) as file:
                    for entry in entries:
                        member = gzip.decompress(
                            file.read_at(entry["length"], entry["offset"])
                        )
                        rows.extend(
                            map(_record_to_row, iter_records(io.BytesIO(member)))
                        )
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: WarcRecord) -> dict[str, Any]:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(_BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        size = _parse_int(_parse_header_fields(http_header).get("content-length"))
        digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
        payload = None
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    is_valid = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid else None


def _parse_sha1_digest(header_value: str) -> str | None:
    """Parse a ``sha1:`` digest in base32 or hex and return it as hex, or None if malformed."""
    match = re.fullmatch(
        r"sha1:(?:(?P<hex>[0-9a-f]{40})|([a-z2-7]{32}))", header_value.lower()
    )
    return match and (match["hex"] or base64.b32decode(match[2], casefold=True).hex())
