import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from pathlib import Path

import pytest

from kerbside.llm import queries, warc
from kerbside.llm.batches import MEGABYTE
from kerbside.session import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import prose, read_rows
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    records,
    collect_sorted_tuples,
)


def read_uri_bytes(uri: str) -> bytes:
    return Path(uri.removeprefix("file:")).read_bytes()


def members(data: bytes) -> list[bytes]:
    decompressed_members = []
    while data:
        decompressor = zlib.decompressobj(31)
        decompressed_members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return decompressed_members


def record(record_type: str, block: bytes) -> bytes:
    return b"WARC/1.0\r\nwarc-type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        record_type.encode(),
        len(block),
        block,
    )


def profile_normaliser(folder: Path, content: bytes) -> tuple[dict, int]:
    """Normalise one archive and return the report and peak memory usage in bytes."""
    (folder / "crawl.warc.gz").write_bytes(gzip.compress(content, 0))
    tracemalloc.start()
    try:
        report = warc._normalise_archive(
            (folder / "crawl.warc.gz").as_uri(), folder.as_uri()
        )
        return report, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("query", [queries.archived_pages])
def test_archived_pages_match_sql_definition(result, corpus):
    assert_matches_definition(result, "archived_pages", corpus)


def test_payloads_round_trip_and_revisits_refer_to_their_response(
    spark, set_conf, tmp_path
):
    set_conf(BROADCAST_LIMIT_SETTING, 0)
    rows = [
        (n, f"https://example.org/{n}", prose(n if n % 3 else 0, 300))
        for n in range(30)
    ]
    pages_df = spark.createDataFrame(rows, ["page_id", "url", "html"])
    archives_df = warc.write_archives(pages_df, f"{tmp_path}/my streams")
    assert all(
        len(members(read_uri_bytes(path))) == 1
        for (path,) in collect_sorted_tuples(archives_df)
    )

    warc.normalise_archives(archives_df, f"{tmp_path}/seekable")
    actual = records(warc.read_records(warc.read_index(spark, f"{tmp_path}/seekable")))
    expected = {
        (n, url, html.encode() if n % 3 or n == 27 else None) for n, url, html in rows
    }
    assert {(row["page_id"], row["url"], row["payload"]) for row in actual} == expected

    warc_bytes = b"".join(
        gzip.decompress(read_uri_bytes(path))
        for (path,) in collect_sorted_tuples(archives_df)
    )
    referenced_ids = {
        rec.fields.get("warc-refers-to")
        for rec in warc.iter_records(io.BytesIO(warc_bytes))
    }
    assert referenced_ids == {
        None,
        *(row["record_id"] for row in actual if row["page_id"] == 27),
    }


def test_external_archives_are_copied_exactly_and_corruption_is_reported(
    spark, tmp_path
):
    # Synthetic archives; "cut" and "junk" are intentionally corrupted.
    raw_records = [
        record("warcinfo", b""),
        record("resource", b"\x1f\x8b\r\n\r\nWARC/1.0\r\n" * 9),
    ]
    raw_records.append(record("metadata", prose(0, 9000).encode()))
    warc_bytes = b"".join(raw_records)
    archives = {
        "whole": (gzip.compress(warc_bytes), raw_records),
        "chopped": (
            gzip.compress(warc_bytes[:70]) + gzip.compress(warc_bytes[70:]),
            raw_records,
        ),
        "empty": (gzip.compress(b""), []),
        "cut": (gzip.compress(warc_bytes)[:-300], raw_records[:2]),
        "junk": (b"no gzip", []),
    }
    for name, (content, _) in archives.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "crawl.warc.gz").write_bytes(content)

    reports = records(
        warc.normalise_archives(
            warc.list_archives(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
        )
    )
    index_df = warc.read_index(spark, f"{tmp_path}/out")
    entries = collect_sorted_tuples(index_df, "path", "offset", "length")
    assert len(reports) == len(archives)
    for row in reports:
        name, data = Path(row["source"]).parent.name, read_uri_bytes(row["path"])
        indexed_records = [
            gzip.decompress(data[offset : offset + length])
            for path, offset, length in entries
            if path == row["path"]
        ]
        assert members(data) == indexed_records == archives[name][1] and row[
            "records"
        ] == len(indexed_records)
        assert (row["damage"] is not None) == (name in ("cut", "junk"))
    metadata_df = warc.read_records(index_df.filter("record_type = 'metadata'"))
    assert (
        collect_sorted_tuples(metadata_df, "payload")
        == [(prose(0, 9000).encode(),)] * 2
    )


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark.createDataFrame([], "path string"), str(tmp_path))


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    raw_records = [
        record("resource", random.Random(0).randbytes(32 * MEGABYTE)),
        record("metadata", b""),
    ]
    report, peak_bytes = profile_normaliser(tmp_path, b"".join(raw_records))
    assert peak_bytes < 16 * MEGABYTE
    assert members(read_uri_bytes(report["path"])) == raw_records


# Synthetic headers, intentionally corrupted.
@pytest.mark.parametrize(
    "header",
    [
        b"Content-Length: %d\r\n\r\n" % 10**30,
        b"Endless: %s\r\n" % (b"x" * 1000) * 20_000,
    ],
    ids=["impossible length", "endless header"],
)
def test_corrupt_header_is_reported_without_exhausting_memory(tmp_path, header):
    report, peak_bytes = profile_normaliser(
        tmp_path, record("resource", b"sound") + b"WARC/1.0\r\n" + header
    )
    assert report["damage"] and peak_bytes < 16 * MEGABYTE
    assert members(read_uri_bytes(report["path"])) == [record("resource", b"sound")]


def test_invalid_header_values_become_nulls():
    # Synthetic revisit record, intentionally corrupted.
    fields = {"warc-type": "revisit", "warc-payload-digest": "sha1:" + "1" * 32}
    row = warc._record_to_row(
        warc.WarcRecord(b"", fields | {"page-id": str(2**63)}, b"")
    )
    assert row["payload_digest"] is None and row["page_id"] is None


@pytest.mark.parametrize("query", [queries.archived_pages])
def test_sizes_digests_and_revisits_match_reference(result, corpus):
    pages = [
        (row["page_id"], (row["html"] or "").encode())
        for row in read_rows(corpus, "pages")
    ]
    expected = []
    for page_id, payload in pages:
        matching_ids = [
            other_id
            for other_id, other_payload in pages
            if other_payload == payload and other_id is not None
        ]
        is_revisit = len(payload) >= 1000 and page_id != max(matching_ids, default=None)
        type_and_target = (
            ("revisit", max(matching_ids)) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_target)
        )
    assert_same_rows(collect_sorted_tuples(result), expected)
