"""Test that WARC archives round-trip their pages and that writes are deterministic and atomic."""

import gzip
import hashlib
import io
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    assert_matches_documented_sql,
    generate_prose,
    with_conflicting_columns,
    write_corpus_folder,
)
from tests.support import MANY_PARTITIONS_CONF, create_df, stopped_at
from tickloom.llm import queries, warc
from tickloom.llm.warc_records import CorruptArchiveError, parse_records
from tickloom.warehouse.folders import FileSystem

SMALL_FILE_LAYOUT = warc.ArchiveLayout(shard_bytes=40_000, file_bytes=8_000)
# Synthetic pages, including a payload and a URL that mimic WARC headers.
PAGES = [
    *[
        (
            page_id,
            f"http://h{page_id % 7}.example/{page_id}",
            generate_prose(page_id if page_id % 3 else 0),
        )
        for page_id in range(150)
    ],
    *[(page_id, None, text) for page_id, text in enumerate(EDGE_CASE_TEXTS, 200)],
    *[(page_id, "http://z.example/", "é" * 50) for page_id in (None, 301, 300, 300)],
    *[(page_id, "http://z.example/", "x" * 99) for page_id in (302, 303, 303)],
    (
        304,
        "http://a.example/\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (None, None, None),
]


@pytest.fixture
def pages(spark):
    return with_conflicting_columns(create_df(spark, SCHEMAS["pages"], PAGES))


def read_archive_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trip_matches_sql_on_sample_and_edge_case_pages(
    spark, sample_dir, tmp_path
):
    for data_dir in (sample_dir, write_corpus_folder(tmp_path, pages=PAGES)):
        assert_matches_documented_sql(spark, queries.warc_round_trip, data_dir)


def test_payloads_round_trip_through_sorted_size_limited_files(spark, pages, tmp_path):
    archive_dir = tmp_path / "an archive %20"
    manifest = (
        warc.write_archive(pages, str(archive_dir), SMALL_FILE_LAYOUT)
        .orderBy("file")
        .collect()
    )
    records = warc.resolve_revisits(
        warc.read_archive(spark, str(archive_dir))
    ).collect()
    assert Counter((row.page_id, row.payload.decode()) for row in records) == Counter(
        (p[0], p[2] or "") for p in PAGES
    )
    assert len({row.record_id for row in records}) == len(PAGES)

    files = read_archive_files(archive_dir)
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(data).hexdigest() for name, data in files.items()
    }
    assert all(
        row.bytes <= SMALL_FILE_LAYOUT.file_bytes or row.records == 1
        for row in manifest
    )
    assert len(manifest) > len({row.shard for row in manifest}) > 2
    url_bounds = [url for row in manifest for url in (row.first_url, row.last_url)]
    assert url_bounds == sorted(url_bounds)
    assert (
        gzip.decompress(b"".join(files.values())).count(generate_prose(0).encode()) == 1
    )
    assert not list(archive_dir.glob("*.tmp"))


def test_archive_bytes_are_independent_of_partitioning(
    spark, pages, tmp_path, settings
):
    warc.write_archive(pages.coalesce(1), str(tmp_path / "first"), SMALL_FILE_LAYOUT)
    settings(MANY_PARTITIONS_CONF)
    warc.write_archive(
        pages.repartition(5), str(tmp_path / "second"), SMALL_FILE_LAYOUT
    )
    assert read_archive_files(tmp_path / "first") == read_archive_files(
        tmp_path / "second"
    )


def test_duplicates_exceeding_shard_size_are_split_across_shards(spark, tmp_path):
    duplicate_pages = [(400, "http://r.example/", generate_prose(400))] * 300 + [
        (None, None, "short")
    ] * 300
    pages_df = create_df(
        spark,
        SCHEMAS["pages"],
        [
            *PAGES[:150],
            *duplicate_pages,
            (401, "http://a.example/", generate_prose(400)),
        ],
    )
    manifest = warc.write_archive(
        pages_df.repartition(4), str(tmp_path), SMALL_FILE_LAYOUT
    ).collect()
    records_per_shard = sum(
        (Counter({row.shard: row.records}) for row in manifest), Counter()
    )
    assert (
        max(records_per_shard.values())
        <= 2 * SMALL_FILE_LAYOUT.shard_bytes / warc.HEADER_BYTES
    )

    records = warc.resolve_revisits(warc.read_archive(spark, str(tmp_path))).collect()
    assert len({row.record_id for row in records}) == len(records) == 751
    duplicate_records = [row for row in records if row.page_id not in range(150)]
    assert Counter(
        (row.page_id, row.record_type, row.refers_to, row.payload.decode())
        for row in duplicate_records
    ) == {
        (400, "response", None, generate_prose(400)): 1,
        (400, "revisit", 400, generate_prose(400)): 299,
        (401, "revisit", 400, generate_prose(400)): 1,
        (None, "response", None, "short"): 300,
    }


def test_write_is_atomic_and_does_not_overwrite_committed_archive(
    spark, pages, tmp_path
):
    with stopped_at(FileSystem, "rename"):
        warc.write_archive(pages.limit(5), str(tmp_path))
    with pytest.raises(AnalysisException):
        warc.read_archive(spark, str(tmp_path))
    warc.write_archive(pages, str(tmp_path))
    with pytest.raises(FileExistsError):
        warc.write_archive(pages.limit(5), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).count() == len(PAGES)


def test_read_fails_on_corrupted_file(spark, pages, tmp_path):
    (manifest_entry,) = warc.write_archive(pages, str(tmp_path)).collect()
    path = tmp_path / manifest_entry.file
    # Deliberately corrupt the payload.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"x" * 99, b"y" * 99))
    )
    with pytest.raises(PythonException, match="cut off or altered"):
        warc.read_archive(spark, str(tmp_path)).count()


def test_parses_and_validates_third_party_records():
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
        b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    assert [payload for _, payload in parse_records(io.BytesIO(record * 2))] == [
        b"hello"
    ] * 2
    for corrupt_record in (record[:-6], record.replace(b"hello", b"jello"), b"<html>"):
        with pytest.raises(CorruptArchiveError):
            list(parse_records(io.BytesIO(corrupt_record)))
