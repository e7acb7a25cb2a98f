"""End-to-end tests for batch job outputs, reruns and recovery from interrupted runs."""

import csv
import io
import json
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from filmmart.jobs import analysis, load, maintenance
from filmmart.jobs.imports import import_csv_records, import_details
from filmmart.jobs.ingest import ingest
from filmmart.plans.listings import (
    summarize_crawl_stops,
    get_retained_entries,
    build_page_ledger,
)
from filmmart.plans.quality import ConstraintViolation
from filmmart.schemas import BIGINT, DOUBLE, FLAT_MOVIE_SCHEMA, INT, TEXT
from filmmart.sources.snapshots import SnapshotStore
from filmmart.sources.tables import read_genres, read_table
from filmmart.warehouse import Warehouse
from tests.support import (
    timestamp_at,
    assert_rows_equal,
    csv_records,
    read_parquet_rows,
    table,
    collect_tuples,
    write_tables,
)

INTEGER_LIMITS = {INT: 2**31, BIGINT: 2**63}


def create_raw_movies_df(spark, *rows):
    sequenced_rows = [
        {"ingest_seq": n, "fetched_at": timestamp_at(days=n), **row}
        for n, row in enumerate(rows)
    ]
    return table(spark, "raw_movies", sequenced_rows)


def stop(*_args, **_kwargs):
    raise InterruptedError


def test_ingest_outputs_match_across_formats_and_are_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    lake_dir = tmp_path / "lake"
    limited_df = ingest(spark, awkward_dir, str(lake_dir), max_pages=1, quota=2).movies
    assert limited_df.filter("page > 1").isEmpty()
    assert limited_df.filter(
        "slot > 2 AND coalesce(status, director) IS NOT NULL"
    ).isEmpty()

    summary = ingest(spark, awkward_dir, str(lake_dir)).summary
    files = lake_dir.glob("movies_json/part-*")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert (
        len(records) == len(csv_records(lake_dir / "movies_csv")) == summary.row_count
    )
    assert {",".join(record) for record in records} == {summary.column_names}
    assert [28, None, 12, 28] in [record["genre_ids"] for record in records]

    csv_warehouse = load.load(spark, f"{lake_dir}/movies_csv", f"{tmp_path}/a", "csv")
    parquet_warehouse = load.load(spark, f"{lake_dir}/movies_parquet", f"{tmp_path}/b")
    assert_rows_equal(
        collect_tuples(csv_warehouse.facts), collect_tuples(parquet_warehouse.facts)
    )


def test_large_crawl_is_sequenced_and_truncated_at_missing_page(spark):
    page_template = {"crawl_id": 1, "http_status": 200, "results": [{"id": 1}, None]}
    page_numbers = [number for number in range(1, 13_000) if number != 8192]
    pages_df = table(
        spark,
        "listing_pages",
        ({**page_template, "page": number} for number in page_numbers),
    )
    entries_df = get_retained_entries(pages_df, ["id"])
    assert (
        entries_df.count()
        == entries_df.filter("crawl_seq = 2 * (page - 1) + slot").count()
        == 2 * 8191
    )
    stops_df = summarize_crawl_stops(build_page_ledger(pages_df))
    assert collect_tuples(stops_df.select("stop_page", "stop_reason")) == [
        (8192, "missing")
    ]


def parse_expected_record(text: str) -> tuple:
    """Parse a record into (error_reason, *values) using Python's CSV reader and exact decimals."""
    null_values = [None] * len(FLAT_MOVIE_SCHEMA)
    try:
        (fields,) = csv.reader(io.StringIO(text, newline=""), strict=True)
        field_column_pairs = list(zip(fields, FLAT_MOVIE_SCHEMA, strict=True))
    except (csv.Error, ValueError):
        return ("malformed", *null_values)
    values = []
    for field, column in field_column_pairs:
        if column.dataType == TEXT or field in ("", "nan"):
            values.append(field if column.dataType == TEXT and field else None)
        elif not re.fullmatch(r"-?[\d.]+(e[+-]\d+)?", field):
            return ("bad_number", *null_values)
        elif column.dataType == DOUBLE:
            values.append(float(field))
        elif (
            Decimal(field) % 1 or abs(Decimal(field)) >= INTEGER_LIMITS[column.dataType]
        ):
            return ("bad_number", *null_values)
        else:
            values.append(int(Decimal(field)))
    return (None, *values)


def test_csv_import_matches_python_csv_reader(spark, data_dir, tmp_path):
    records = [
        row
        for row in read_parquet_rows(data_dir, "csv_records")
        if row["csv_text"][:3] != "id,"
    ]
    expected = [
        (row["record_id"], *parse_expected_record(row["csv_text"])) for row in records
    ]
    imported_df = import_csv_records(
        read_table(spark, data_dir, "csv_records"), str(tmp_path)
    )
    assert_rows_equal(collect_tuples(imported_df), expected)

    invalid_records = [
        (*row.values(), parsed[1])
        for row, parsed in zip(records, expected)
        if parsed[1]
    ]
    assert invalid_records
    assert_rows_equal(
        collect_tuples(spark.read.parquet(f"{tmp_path}/quarantine")), invalid_records
    )


def test_unparseable_details_are_quarantined_with_response_body(spark, tmp_path):
    # Synthetic API responses.
    responses = [
        (1, 200, "{}"),
        (2, 200, "<p>"),
        (2, 200, "<p>"),
        (3, 200, None),
        (4, 500, "?"),
    ]
    rows = [
        dict(zip(["lookup_id", "http_status", "body"], response), id=9)
        for response in responses
    ]
    import_details(table(spark, "detail_responses", rows), str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows_equal(collect_tuples(quarantine_df), [(2, 9, "<p>"), (3, 9, None)])


def test_full_refresh_quarantines_invalid_rows_without_falling_back_to_duplicates(
    spark, tmp_path
):
    raw_df = create_raw_movies_df(
        spark,
        {"id": None, "release_date": "2001-01-01"},
        {"id": 1, "title": "x" * 501, "status": "s" * 51},
        {"id": 1, "title": "fits"},
        {"id": 2, "title": "x" * 500, "release_date": "1999-01-01"},
        {"id": 2, "title": "x" * 501},
    )
    warehouse = load.full_refresh(raw_df, read_genres(spark, None), str(tmp_path))
    assert collect_tuples(warehouse.facts.select("movie_id", "date_id")) == [(2, 2)]
    quarantine_df = spark.read.parquet(
        f"{SnapshotStore(spark, str(tmp_path)).current()}/quarantine"
    )
    reasons = [(0, "null_id"), (1, "title_length,status_length")]
    assert_rows_equal(
        collect_tuples(quarantine_df.select("ingest_seq", "reason")), reasons
    )


def test_csv_load_keeps_valid_records_and_quarantines_invalid_records(spark, tmp_path):
    def make_record(movie_id, title="t", budget="5"):
        return f"{movie_id},{title},en,o,1.0,7.0,9,2001-01-01,18,90,{budget},8,Released,tag,d"

    # Intentionally invalid: too few fields, an extra field, a non-numeric budget, two unclosed quotes.
    invalid = [
        "2,short",
        make_record(3, "a,b"),
        make_record(4, budget="lots"),
        make_record(5, '"x'),
        make_record(9, '"y'),
    ]
    valid = [make_record(6), make_record(7, '"two\nlines"'), make_record(8, '"a,b"')]
    lines = [
        ",".join(FLAT_MOVIE_SCHEMA.names),
        make_record(1),
        *invalid[:4],
        *valid,
        invalid[4],
        make_record(10),
    ]
    (tmp_path / "flat.csv").write_text("\n".join(lines))
    facts_df = load.load(spark, f"{tmp_path}/flat.csv", f"{tmp_path}/out", "csv").facts
    titles = {1: "t", 6: "t", 7: "two\nlines", 8: "a,b", 10: "t"}
    expected = [(*movie, 5, "d") for movie in titles.items()]
    assert_rows_equal(
        collect_tuples(facts_df.select("movie_id", "title", "budget", "director")),
        expected,
    )

    quarantine_df = spark.read.parquet(
        f"{SnapshotStore(spark, f'{tmp_path}/out').current()}/quarantine"
    )
    reasons = ["malformed", "malformed", "bad_number", "malformed", "malformed"]
    file_errors_df = quarantine_df.filter("file_name LIKE '%flat.csv'").select(
        "record", "reason"
    )
    assert_rows_equal(collect_tuples(file_errors_df), list(zip(invalid, reasons)))


def test_update_ignores_late_arriving_stale_rows(spark, tmp_path):
    def make_batch(day, votes):
        return create_raw_movies_df(
            spark, {"id": 1, "fetched_at": timestamp_at(days=day), "vote_count": votes}
        )

    load.full_refresh(make_batch(5, 100), read_genres(spark, None), str(tmp_path))
    for day, votes, expected in [(2, 20, 100), (10, 900, 900), (7, 300, 900)]:
        updated = load.update(
            Warehouse.open(spark, str(tmp_path)), make_batch(day, votes), str(tmp_path)
        )
        assert collect_tuples(updated.facts.select("vote_count")) == [(expected,)]


def test_update_preserves_valid_date_keys_and_reports_dangling_keys(spark, tmp_path):
    release_date = date(2001, 1, 1)
    other_date = date(2002, 2, 2)
    movies = [
        {"movie_id": n, "date_id": key, "release_date": release_date}
        for n, key in enumerate([8, 8, 9])
    ]
    dates = [
        {"date_id": 7, "full_date": release_date},
        {"date_id": 8, "full_date": other_date},
    ]
    warehouse_dir = write_tables(
        tmp_path / "plain", movies=movies, release_dates=dates, genres=[]
    )
    raw_df = create_raw_movies_df(
        spark, {"id": 1, "title": "t"}, {"id": 3, "release_date": "2003-03-03"}
    )
    facts_df = load.update(
        Warehouse.open(spark, warehouse_dir), raw_df, str(tmp_path)
    ).facts
    assert_rows_equal(
        collect_tuples(facts_df.select("movie_id", "date_id")),
        [(0, 8), (1, 8), (2, 7), (3, 9)],
    )
    dangling_df = spark.read.parquet(
        f"{SnapshotStore(spark, str(tmp_path)).current()}/dangling_dates"
    )
    assert collect_tuples(dangling_df.select("movie_id", "date_id")) == [(2, 9)]


def test_failed_validation_preserves_previous_snapshot(spark, tmp_path):
    genres_df = read_genres(spark, None)
    load.full_refresh(create_raw_movies_df(spark, {"id": 1}), genres_df, str(tmp_path))
    with pytest.raises(ConstraintViolation, match="dim_genre.repeated_id: 19"):
        load.full_refresh(
            create_raw_movies_df(spark, {"id": 2}),
            genres_df.union(genres_df),
            str(tmp_path),
        )
    assert collect_tuples(
        Warehouse.open(spark, str(tmp_path)).facts.select("movie_id")
    ) == [(1,)]


def test_open_warehouse_has_snapshot_isolation(spark, tmp_path):
    initial_df = create_raw_movies_df(
        spark, {"id": 1, "budget": 5, "release_date": "2001-01-01"}
    )
    load.full_refresh(initial_df, read_genres(spark, None), str(tmp_path))
    reader = Warehouse.open(spark, str(tmp_path))
    updates_df = create_raw_movies_df(
        spark, {"id": 1, "budget": None, "release_date": "1999-01-01"}
    )
    load.update(Warehouse.open(spark, str(tmp_path)), updates_df, str(tmp_path))

    columns = ["budget", "date_id", "release_date"]
    assert collect_tuples(reader.facts.select(columns)) == [(5, 1, date(2001, 1, 1))]
    updated = Warehouse.open(spark, str(tmp_path))
    assert collect_tuples(updated.facts.select(columns)) == [(5, 2, date(1999, 1, 1))]


@pytest.mark.parametrize(
    ("job", "stored_table", "storage"),
    [
        (maintenance.append_movies, "movies", "batch_tables"),
        (maintenance.extend_dates, "release_dates", "batch_tables"),
        (maintenance.upsert_movies, "movies", "snapshots"),
    ],
)
def test_maintenance_is_idempotent_after_interrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch, job, stored_table, storage
):
    inputs = [
        read_table(spark, awkward_dir, name) for name in (stored_table, "raw_movies")
    ]
    first_run_rows = collect_tuples(job(*inputs, str(tmp_path)).drop("origin"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(f"filmmart.sources.{storage}.mark_finished", stop)
        job(*inputs, str(tmp_path))
    assert_rows_equal(
        collect_tuples(job(*inputs, str(tmp_path)).drop("origin")), first_run_rows
    )


def test_append_quarantines_only_new_invalid_rows(spark, tmp_path):
    raw_df = create_raw_movies_df(
        spark,
        {"id": 1, "title": "x" * 501},
        {"id": 2, "title": "x" * 501},
        {"id": None},
    )
    existing_df = table(spark, "movies", [{"movie_id": 1}])
    movies_df = maintenance.append_movies(existing_df, raw_df, str(tmp_path))
    assert collect_tuples(movies_df.select("movie_id", "title", "is_new")) == [
        (1, None, False)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select("id", "reason")
    assert_rows_equal(
        collect_tuples(quarantine_df), [(2, "title_length"), (None, "null_id")]
    )


def test_split_script_ignores_semicolons_in_quotes_and_comments():
    script = """
        -- it's a comment; really
        -- name: first
        SELECT ';', 'it''s; so', 'a\\';b' AS `c;d` /* e; 'f */;;
        SELECT '-- name: no' -- the end;
        ; -- nothing follows
    """
    first, second = analysis.split_script(script)
    assert (first.name, second.name) == ("first", "statement_2")
    assert first.sql.endswith("/* e; 'f */")
    with pytest.raises(ValueError, match="2 statements are named a"):
        analysis.split_script("-- name: a\nSELECT 1;\n-- name: a\nSELECT 2")


def test_postgres_translation_preserves_cast_and_sort_semantics(spark):
    sql = """
        SELECT round((n::FLOAT / 200)::numeric, 2)::text, (n + 16777216)::float, 'desc::text'
        FROM VALUES (201), (NULL) AS t(n) ORDER BY n DESC, n::numeric(5, 1) DESC NULLS LAST
    """
    expected = [(None, None, "desc::text"), ("1.01", 16777417.0, "desc::text")]
    assert collect_tuples(spark.sql(analysis.from_postgres(sql))) == expected


def test_ad_hoc_sql_is_read_only_and_drops_temp_views(spark, sample_dir, tmp_path):
    warehouse = Warehouse.open(spark, sample_dir)
    with pytest.raises(ParseException):
        analysis.query(warehouse, "DROP VIEW fact_movies")
    sql = "SELECT '{1}' AS n, array(count(*)) AS sizes FROM dim_genre; -- ok"
    result_df = analysis.query(warehouse, sql)
    assert not spark.catalog.tableExists("fact_movies")
    export = analysis.export_result(result_df, str(tmp_path))
    assert (export.row_count, csv_records(export.path)) == (
        1,
        [{"n": "{1}", "sizes": "[19]"}],
    )
