"""Test CSV ingestion and export against Python's built-in CSV reader."""

import csv
import io
import re
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from musterbook.plans import get_equivalent_sql
from musterbook.plans.files import queries
from musterbook.sources import csv_exports
from musterbook.sources.csv_exports import SHIFT_CATALOG, SIGNUP_EXPORT
from musterbook.sources.datasets import store, write_dataset
from musterbook.sources.tables import Tables
from tests.compare import assert_same_rows, fetch_reference_rows, setting, values
from tests.samples import TRICKY_TEXTS, shift, signup

CATALOG_HEADER = "Task,Job Location,Date,Start Time,End Time,Spots"


def parse_field(column: str, field: str | None):
    if field is None or field in csv_exports.NULL_MARKERS:
        return None
    if column not in ("hours", "spots", "spots_claimed"):
        return field
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", field.strip()):
        return None
    number = Decimal(field)
    if column == "hours":
        return float(number)
    return int(number) if number == int(number) and -(2**31) <= number < 2**31 else None


def uploaded_rows(
    data_dir: str, table: str, layout: csv_exports.CsvLayout
) -> list[dict]:
    uploads = (
        pq.read_table(f"{data_dir}/{table}.parquet").sort_by("file_id").to_pylist()
    )
    latest_uploads = {upload["file_name"]: upload for upload in uploads}
    required = {
        header for name, header in layout.headers.items() if name not in layout.optional
    }
    rows = []
    for upload in sorted(latest_uploads.values(), key=lambda x: x["file_id"]):
        text = (upload["content"] or "").removeprefix("\N{BYTE ORDER MARK}")
        header, *body = [
            record for record in csv.reader(io.StringIO(text)) if record
        ] or [[]]
        for record_no, record in enumerate(body if required <= set(header) else [], 1):
            fields = dict(zip(header, record))
            parsed = {
                name: parse_field(name, fields.get(col))
                for name, col in layout.headers.items()
            }
            rows.append(
                {"file_id": upload["file_id"], "record_no": record_no, **parsed}
            )
    return [{"src_ord": src_ord, **row} for src_ord, row in enumerate(rows, 1)]


def read_csv_records(csv_dir: Path) -> list[list[str]]:
    """Return the records of a directory's CSV files in file order, skipping headers."""
    texts = (file.read_bytes().decode() for file in sorted(csv_dir.glob("*.csv")))
    return [
        record for text in texts for record in list(csv.reader(io.StringIO(text)))[1:]
    ]


@pytest.fixture(params=["awkward_tables", "small_tables"])
def uploads(request):
    return request.getfixturevalue(request.param)


def test_ingests_signup_exports(spark, uploads):
    expected = uploaded_rows(uploads, "signup_files", SIGNUP_EXPORT)
    assert_same_rows(queries.ingest_signup_exports(spark, uploads), expected)
    assert_same_rows(queries.scan_signups(spark, uploads), expected)


def test_ingests_catalog_files(spark, uploads, tables_of):
    expected = uploaded_rows(uploads, "catalog_files", SHIFT_CATALOG)
    assert_same_rows(queries.scan_shifts(spark, uploads), expected)
    dates = fetch_reference_rows(
        tables_of(shifts=expected), "SELECT shift_date FROM timed ORDER BY src_ord"
    )
    expected_with_dates = [row | parsed for row, parsed in zip(expected, dates)]
    assert_same_rows(queries.ingest_catalog_files(spark, uploads), expected_with_dates)


def test_rejected_uploads_are_quarantined(spark, awkward_tables, tmp_path):
    queries.ingest_catalog_files(spark, awkward_tables, str(tmp_path))
    assert sorted(
        values(spark.read.parquet(f"{tmp_path}/quarantine"), "file_name", "reason")
    ) == [
        ("meet 11.csv", "missing headers: Start Time"),
        ("meet 7.csv", "no content"),
        ("meet 8.csv", "no content"),
        ("meet 9.csv", "no content"),
    ]


def test_large_files_are_read_in_splits(spark, awkward_tables, split_groups, tmp_path):
    upload_dir = f"{tmp_path}/uploads"
    csv_exports.write_upload_files(
        Tables(spark, awkward_tables).signup_files, upload_dir
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "7001"):
        result = csv_exports.read_folder(spark, upload_dir, SIGNUP_EXPORT)
    assert_same_rows(
        result.rows, uploaded_rows(awkward_tables, "signup_files", SIGNUP_EXPORT)
    )
    assert result.refused.count() == 4


def test_parses_unescaped_quotes_and_very_long_fields(spark, tmp_path):
    long_text = 'a "line",\n' * 20_000
    escaped = long_text.replace('"', '""')
    body = f'6" nails,x\n"a,\nb,",7" too\n"\n,","\n"\n \n"{escaped}",lone\rreturn'
    (tmp_path / "odd [1] name.csv").write_text(f"{CATALOG_HEADER}\n{body}", newline="")
    (tmp_path / "100% empty.csv").touch()
    result = csv_exports.read_folder(spark, str(tmp_path), SHIFT_CATALOG)
    assert values(result.refused) == [
        (f"file:{tmp_path}/100%25%20empty.csv", "no content")
    ]
    assert values(result.rows.orderBy("src_ord"), "task", "location") == [
        ('6" nails', "x"),
        ("a,\nb,", '7" too'),
        ("\n,", "\n"),
        (" ", None),
        (long_text, "lone\rreturn"),
    ]


def test_malformed_file_handling_is_independent_of_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_exports, "MAX_RECORD_BYTES", 100)
    header = f"{CATALOG_HEADER}\n".encode()
    for num_records in (30, 3000):
        # These files are intentionally malformed.
        (csv_dir := tmp_path / str(num_records)).mkdir()
        (csv_dir / "open.csv").write_bytes(
            header + b'a\n"b\n' + b"gate\n" * num_records
        )
        (csv_dir / "long.csv").write_bytes(
            header + b'"' + b"gate\n" * num_records + b'"\n'
        )
        (csv_dir / "latin.csv").write_bytes(header + b"caf\xe9\n" * num_records)
        (csv_dir / "_b.csv").write_bytes(header + b"gate\n" * num_records)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        result = csv_exports.read_folder(spark, str(tmp_path), SHIFT_CATALOG)
    actual = sorted(values(result.rows, "src_ord", "task"))
    assert actual == [(n, "caf\N{REPLACEMENT CHARACTER}") for n in range(1, 3031)]
    assert Counter(
        (Path(file).name, reason) for file, reason in values(result.refused)
    ) == {
        ("open.csv", "unclosed quote"): 2,
        ("long.csv", "record too long"): 2,
        ("_b.csv", "name begins with an underscore"): 2,
    }


@settings(max_examples=4)
@example(texts=[*TRICKY_TEXTS, "", None, "null", "\0", "a\0b"])
@given(
    texts=st.lists(st.none() | st.text(" \t\r\n\",\\#a'é"), min_size=30, max_size=60)
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [(text, number, text) for number, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, number int, last string").coalesce(
        1
    )
    csv_dir = tmp_path_factory.mktemp("csv")
    assert values(store(df, str(csv_dir), "csv")) == rows
    assert read_csv_records(csv_dir) == [
        [first or "", str(n), last or ""] for first, n, last in rows
    ]


def test_write_dataset_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_dataset(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_catalog_refresh_overwrites_output_in_sheet_order(spark, tables_of, tmp_path):
    sheet = [{"sheet_row": -n, "task": f"task {n}"} for n in range(300)]
    queries.refresh_shift_catalog(
        spark, tables_of(shift_sheet=[{"task": "old"}]), str(tmp_path)
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        queries.refresh_shift_catalog(
            spark, tables_of(shift_sheet=sheet), str(tmp_path)
        )
    files = sorted(tmp_path.glob("*.csv"))
    assert len(files) > 1
    assert (
        files[0].read_text().startswith(f"{CATALOG_HEADER},Duration,website updated\n")
    )
    assert [record[0] for record in read_csv_records(tmp_path)] == [
        row["task"] for row in sheet[::-1]
    ]


def test_writes_one_sorted_sheet_per_venue(spark, tables_of, tmp_path):
    queries.venue_checkin_sheets(
        spark, tables_of(shifts=[shift(1, location="Old")]), str(tmp_path)
    )
    venues = ["Arena", "Arena ", "", "O'Dock/../É", "日陰"]
    data_dir = tables_of(
        shifts=[shift(12, location=venue) for venue in venues], signups=[signup("Amy")]
    )
    queries.venue_checkin_sheets(spark, data_dir, str(tmp_path))
    sheets = [
        read_csv_records(partition_dir) for partition_dir in tmp_path.glob("sheet=*")
    ]
    assert sorted(sheet[0][2] for sheet in sheets) == sorted(venues)
    assert all([int(row[0]) for row in sheet] == list(range(1, 13)) for sheet in sheets)


def test_itineraries_remove_stale_season_partitions(spark, tables_of, tmp_path):
    for day in ("2024/06/01", "2025/06/01"):
        data_dir = tables_of(signups=[signup("Amy", shift_date=day)])
        queries.volunteer_itineraries(spark, data_dir, str(tmp_path))
    assert [partition_dir.name for partition_dir in tmp_path.glob("season=*")] == [
        "season=2025"
    ]
