"""Exact round-trip tests for WARC archives, using synthetic pages and one deliberately corrupted file."""

from __future__ import annotations

import gzip
import hashlib
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_tables_equal, collect_sorted_rows, run_statement
from tests.crashes import Crash
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose, with_conflicting_columns
from weirhouse.llm.queries import warc_round_trip
from weirhouse.llm.warc import read_warc, resolve_revisits, write_warc
from weirhouse.storage.filesystem import FileSystem

SMALL_FILES = {"file_bytes": 20_000, "shard_bytes": 150_000}


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def make_crawl_pages():
    """Build page rows in which every third page has the same body."""
    rng = Random(12)
    bodies = (
        random_prose(rng, 200) if i % 3 else "<p>Not found</p>" for i in range(400)
    )
    return [
        (i - 50, f"https://site.example/{i}", body) for i, body in enumerate(bodies)
    ]


def read_archived_rows(spark, archive_dir, *columns):
    records_df = resolve_revisits(
        read_warc(spark, str(archive_dir)), html=F.col("payload").cast("string")
    )
    return collect_sorted_rows(records_df, *columns)


def read_archive_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trip_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_bodies = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n", "é" * 3_000_000]
    edge_case_rows = [
        (1000 + i, None, html) for i, html in enumerate(edge_case_bodies * 2)
    ]
    pages(spark, make_crawl_pages() + edge_case_rows).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for data_dir in (str(tmp_path), sample_dir):
        assert_tables_equal(
            warc_round_trip(spark, data_dir), run_statement("warc_round_trip", data_dir)
        )


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    first_dir = tmp_path / "first one"
    second_dir = tmp_path / "second"
    manifest_df = write_warc(
        pages(spark, make_crawl_pages()), str(first_dir), **SMALL_FILES
    )
    write_warc(
        pages(spark, make_crawl_pages()[::-1]).repartition(7),
        str(second_dir),
        **SMALL_FILES,
    )

    files = read_archive_files(first_dir)
    assert files == read_archive_files(second_dir)
    assert len(files) > len({name.split("-")[1] for name in files}) > 2
    assert max(map(len, files.values())) < 22_000
    assert collect_sorted_rows(manifest_df, "file", "n_bytes", "sha256") == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert [
        row[1:]
        for row in read_archived_rows(
            spark, first_dir, "file", "page_id", "url", "html"
        )
    ] == make_crawl_pages()


def test_handles_duplicates_null_ids_invalid_urls_and_payloads_below_revisit_threshold(
    spark, tmp_path
):
    rows = [(None, "n", "body"), (2, "a\r\nb é", "body"), (2, "a\r\nb é", "body")]
    write_warc(
        pages(spark, [*rows, (3, "", "x"), (4, None, "x")]),
        str(tmp_path),
        min_revisit_bytes=2,
    )
    assert read_archived_rows(
        spark, tmp_path, "page_id", "record_type", "refers_to", "url", "html"
    ) == [
        (None, "revisit", 2, "n", "body"),
        (2, "response", None, "a%0D%0Ab%20%C3%A9", "body"),
        (2, "revisit", 2, "a%0D%0Ab%20%C3%A9", "body"),
        (3, "response", None, "about:blank", "x"),
        (4, "response", None, "about:blank", "x"),
    ]
    assert len(set(read_archived_rows(spark, tmp_path, "record_id"))) == 5


def test_archive_is_committed_only_once_manifest_exists(spark, tmp_path, monkeypatch):
    original_rename = FileSystem.rename

    def crash_on_rename(fs, path, target):
        if target.startswith(str(tmp_path)):
            raise Crash
        original_rename(fs, path, target)

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(FileSystem, "rename", crash_on_rename)
        write_warc(pages(spark, make_crawl_pages()), str(tmp_path), **SMALL_FILES)
    assert read_archive_files(tmp_path) and not (tmp_path / "manifest").exists()

    write_warc(pages(spark, make_crawl_pages()[:5]), str(tmp_path))
    assert (
        read_archived_rows(spark, tmp_path, "page_id", "url", "html")
        == make_crawl_pages()[:5]
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(tmp_path))


def test_corrupted_record_fails_digest_check(spark, tmp_path):
    write_warc(pages(spark, make_crawl_pages()[:1]), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"found", b"fount"))
    )
    with pytest.raises(PythonException, match="fails its digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path)).isEmpty()
    assert read_archived_rows(spark, tmp_path, "page_id") == []
