"""Tests for writing and reading WARC archives. All pages are synthetic."""

import gzip
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.compare import collect_row_counts
from tests.llm.corpus import generate_text, with_conflicting_columns
from topicweave.llm import warc
from topicweave.llm.warc import (
    coalesce_byte_ranges,
    read_warc,
    read_warc_index,
    write_warc,
)
from topicweave.sources.tables import records_to_dataframe


def pages(spark, rows):
    df = records_to_dataframe(spark, rows, "page_id BIGINT, url STRING, html STRING")
    return with_conflicting_columns(df)


def parse_warc_file(path):
    """Yield each record's headers and content block sequentially, without using the index."""
    with gzip.open(path) as stream:
        while version := stream.readline():
            lines = iter(stream.readline, b"\r\n")
            headers = dict(line.decode().rstrip().split(": ", 1) for line in lines)
            block = stream.read(int(headers["Content-Length"]))
            assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
            yield headers, block


def test_edge_case_pages_round_trip(spark, tmp_path, either_join):
    long_html = "é\r\n\r\n" * 500_000
    rows = [
        (1, "http://a.test/é b\r\nX: 1", long_html),
        *[(2, None, long_html)] * 2,
        (None, "", long_html),
    ]
    rows += [(0, "http://a.test/", None), (None, "http://a.test/", "")]
    archive_dir = str(tmp_path / "with space")
    result_df = read_warc(write_warc(pages(spark, rows), archive_dir), archive_dir)
    assert collect_row_counts(
        result_df.select("page_id", "url", "record_type", "payload")
    ) == {
        (1, "http://a.test/%C3%A9%20b%0D%0AX:%201", "revisit", None): 1,
        (2, None, "response", long_html.encode()): 2,
        (None, None, "revisit", None): 1,
        (0, "http://a.test/", "response", b""): 1,
        (None, "http://a.test/", "response", b""): 1,
    }


def test_files_roll_over_and_are_valid_without_index(spark, tmp_path):
    rng = random.Random(0)
    bodies = [generate_text(rng, 400) for _ in range(30)]
    pages_df = pages(
        spark, [(n, f"http://a.test/{n}", bodies[n % 30]) for n in range(40)]
    ).coalesce(1)
    write_warc(
        pages_df,
        str(tmp_path),
        file_bytes=10_000,
        captured=datetime(2024, 3, 4, tzinfo=UTC),
    )

    files = [list(parse_warc_file(path)) for path in tmp_path.glob("records/*.warc.gz")]
    assert len(files) > 3 and all(
        file[0][0]["WARC-Type"] == "warcinfo" for file in files
    )
    records_by_id = {
        record[0]["WARC-Record-ID"]: record for file in files for record in file[1:]
    }
    type_counts = Counter(headers["WARC-Type"] for headers, _ in records_by_id.values())
    assert type_counts == {"response": 30, "revisit": 10}
    for record_id, (headers, _) in records_by_id.items():
        original_headers, block = records_by_id[
            headers.get("WARC-Refers-To", record_id)
        ]
        assert block.endswith(
            b"\r\n\r\n" + bodies[int(headers["WARC-Page-ID"]) % 30].encode()
        )
        assert headers["WARC-Payload-Digest"] == original_headers["WARC-Payload-Digest"]
        assert re.fullmatch("sha1:[A-Z2-7]{32}", headers["WARC-Payload-Digest"])
        assert headers["WARC-Date"] == "2024-03-04T00:00:00Z"


def test_coalesces_only_nearby_byte_ranges(spark):
    rows = [("a", offset, 10) for offset in (500, 0, 10, 10, 25, 41, 995, 1005)] + [
        ("b", 0, 7)
    ]
    index_df = records_to_dataframe(
        spark, rows, "file STRING, offset BIGINT, length BIGINT"
    )
    ranges_df = coalesce_byte_ranges(index_df, max_gap=5, stretch_bytes=1000)
    assert sorted(
        collect_row_counts(
            ranges_df.selectExpr("file", "start", "end", "size(records)")
        )
    ) == [
        *(("a", 0, 35, 3), ("a", 41, 51, 1), ("a", 500, 510, 1)),
        *(("a", 995, 1005, 1), ("a", 1005, 1015, 1), ("b", 0, 7, 1)),
    ]


def test_decodes_only_selected_records_and_detects_corruption(spark, tmp_path):
    pages_df = pages(
        spark, [(n, f"http://a.test/{n}", f"page {n}") for n in range(3)]
    ).coalesce(1)
    write_warc(pages_df, str(tmp_path))
    index_df = read_warc_index(spark, str(tmp_path))
    middle_entry = index_df.filter("page_id = 1").first()
    with (tmp_path / "records" / middle_entry.file).open("r+b") as file:
        file.seek(middle_entry.offset + 40)
        file.write(b"made-up damage")

    intact_df = read_warc(index_df.filter("url NOT LIKE '%/1'"), str(tmp_path))
    assert collect_row_counts(intact_df.select("payload")) == {
        (b"page 0",): 1,
        (b"page 2",): 1,
    }
    with pytest.raises(PySparkException, match="damaged WARC record"):
        read_warc(index_df, str(tmp_path)).collect()


def test_archive_excludes_files_from_failed_attempt(spark, tmp_path):
    pages_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id AS page_id", "'' AS url", "'page' AS html"
    )
    failing_df = pages_df.withColumn(
        "url", expr("IF(page_id < 25000, url, raise_error('cut short'))")
    )
    with pytest.raises(PySparkException, match="cut short"):
        write_warc(failing_df, str(tmp_path))
    for _ in range(2):
        assert write_warc(pages_df.limit(3), str(tmp_path)).count() == 3
    [file] = tmp_path.glob("records/*")
    assert len(list(parse_warc_file(file))) == 1 + 3


@pytest.fixture
def indexed_pages(spark, tmp_path, monkeypatch):
    """Return pages whose write stopped after indexing four files but before moving them."""
    pages_df = spark.range(0, 40, 1, 4).selectExpr(
        "id AS page_id", "'' AS url", "'page' AS html"
    )
    with monkeypatch.context() as patch:
        patch.setattr(warc, "_move_indexed_files", lambda *args: None)
        write_warc(pages_df, str(tmp_path))
    return pages_df


def test_retry_moves_remaining_staged_files(indexed_pages, tmp_path):
    staged_file = min(tmp_path.glob("_attempts/*"))
    staged_file.rename(tmp_path / "records" / staged_file.name)
    index_df = write_warc(indexed_pages, str(tmp_path))
    assert len(list(tmp_path.glob("records/*"))) == 4
    result_df = read_warc(index_df, str(tmp_path))
    assert collect_row_counts(result_df.select("page_id")) == collect_row_counts(
        indexed_pages.select("page_id")
    )


def test_missing_indexed_file_raises(indexed_pages, tmp_path):
    staged_file = min(tmp_path.glob("_attempts/*"))
    staged_file.rename(tmp_path / "misplaced")
    with pytest.raises(PySparkException, match=staged_file.name):
        write_warc(indexed_pages, str(tmp_path))
