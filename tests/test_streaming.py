"""Test that streaming jobs resume after a restart without losing or duplicating rows."""

import itertools
import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from filmmart.queries.streams import stream_score_planned_movies
from filmmart.sources.tables import read_genres, read_table
from filmmart.streaming.enrichment import ListingIngestJob, LookupJoinJob
from filmmart.streaming.facts import ListingSessionsJob, LiveFactsJob
from filmmart.streaming.inputs import backfill, watch_folder
from filmmart.streaming.monitors import DailyCoverageJob, LookupFailuresJob
from filmmart.streaming.totals import LiveGenresJob, YearlyTrendsJob
from filmmart.warehouse import Warehouse
from tests.support import (
    timestamp_at,
    build_arrow_table,
    assert_matches_reference_sql,
    assert_rows_equal,
    csv_records,
    read_parquet_rows,
    table,
    collect_tuples,
)


class LandingZone:
    """Test helper that writes input files and runs a streaming job on the available data."""

    def __init__(self, root: Path) -> None:
        self.root = root
        self.job_folder = str(root / "job")
        self.numbers = itertools.count()

    def land(self, name: str, rows: list[dict]) -> None:
        (self.root / name).mkdir(exist_ok=True)
        pq.write_table(
            build_arrow_table(name, rows),
            self.root / name / f"{next(self.numbers)}.parquet",
        )

    def feed(self, job):
        streams = [
            watch_folder(job.spark, str(self.root / name), schema, files_per_batch=1)
            for name, schema in job.inputs.items()
        ]
        return job.catch_up(*streams, partitions=3)


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path)


def build_job(name, spark, job_dir, data_dir):
    warehouse = Warehouse.open(spark, data_dir)
    job_class, *static_inputs = {
        "stream_listing_ingest": (
            ListingIngestJob,
            read_table(spark, data_dir, "credit_responses"),
        ),
        "stream_fact_upsert": (LiveFactsJob,),
        "stream_genre_dashboard": (LiveGenresJob, warehouse.genres),
        "stream_daily_coverage": (DailyCoverageJob,),
        "stream_lookup_failures": (LookupFailuresJob,),
        "stream_listing_spells": (ListingSessionsJob,),
        "yearly_trends_incremental": (YearlyTrendsJob, warehouse.facts),
    }[name]
    return job_class(spark, job_dir, *static_inputs)


@pytest.mark.parametrize("lateness", [None, "30 days"])
def test_lookups_are_joined_and_deduplicated_across_restarts(
    spark, awkward_dir, landing, lateness
):
    for offset in range(3):
        for source in LookupJoinJob.inputs:
            landing.land(source, read_parquet_rows(awkward_dir, source)[offset::3])
        result_df = landing.feed(LookupJoinJob(spark, landing.job_folder, lateness))
    assert_matches_reference_sql(result_df, "stream_lookup_pairing", awkward_dir)


@pytest.mark.parametrize(
    ("job_class", "name"),
    [
        (DailyCoverageJob, "stream_daily_coverage"),
        (LookupFailuresJob, "stream_lookup_failures"),
    ],
)
def test_monitors_match_reference_within_allowed_lateness(
    spark, awkward_dir, tmp_path, job_class, name
):
    result_df = backfill(
        job_class(spark, str(tmp_path), lateness="30 days"), awkward_dir
    )
    assert_matches_reference_sql(result_df, name, awkward_dir)
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) >= 3


def test_backfill_reads_in_place_when_table_has_enough_files(
    spark, awkward_dir, tmp_path
):
    read_table(spark, awkward_dir, "raw_movies").repartition(4).write.parquet(
        f"{tmp_path}/raw_movies.parquet"
    )
    result_df = backfill(ListingSessionsJob(spark, f"{tmp_path}/job"), str(tmp_path))
    assert_matches_reference_sql(result_df, "stream_listing_spells", awkward_dir)
    logs = [log.read_text() for log in tmp_path.glob("job/checkpoint/sources/0/[0-9]*")]
    assert len(logs) == 4 and all("raw_movies.parquet/part-" in log for log in logs)


def test_ingest_buffers_out_of_order_pages_and_stops_at_failed_page(spark, landing):
    job = ListingIngestJob(
        spark, landing.job_folder, table(spark, "credit_responses", [])
    )

    def ingest_pages(status_by_page):
        page = {"crawl_id": 1, "results": [{"id": 7}]}
        pages = [
            {**page, "page": number, "http_status": code}
            for number, code in status_by_page.items()
        ]
        landing.land("listing_pages", pages)
        return sorted(
            number for (number,) in collect_tuples(landing.feed(job).select("page"))
        )

    assert ingest_pages({2: 200, 4: 200}) == []
    assert ingest_pages({1: 200}) == [1, 2]
    assert ingest_pages({2: 200, 6: 200, 7: 200}) == [1, 2]
    assert ingest_pages({5: 500, 0: 500}) == [1, 2]
    assert collect_tuples(job.waiting.read().select("page")) == [(4,)]
    assert ingest_pages({3: 200, 8: 200}) == [1, 2, 3, 4]
    assert job.waiting.read().isEmpty()
    assert_rows_equal(
        collect_tuples(job.abandoned.read().select("page")), [(6,), (7,), (8,)]
    )


def test_rows_with_null_id_are_quarantined(spark, landing):
    row = {"fetched_at": timestamp_at()}
    landing.land(
        "raw_movies", [{**row, "ingest_seq": 1, "id": 5}, {**row, "ingest_seq": 2}]
    )
    job = LiveFactsJob(spark, landing.job_folder)
    assert landing.feed(job).count() == 1
    assert collect_tuples(job.quarantine.read().select("ingest_seq", "reason")) == [
        (2, "null_id")
    ]


def test_late_row_merges_two_sessions(spark, landing):
    job = ListingSessionsJob(spark, landing.job_folder)
    landing.land(
        "raw_movies",
        [{"id": 1, "fetched_at": timestamp_at(hours=hour)} for hour in (0, 96)],
    )
    assert landing.feed(job).count() == 2
    landing.land(
        "raw_movies",
        [{"id": 1, "fetched_at": timestamp_at(hours=48), "popularity": 2.0}],
    )
    assert collect_tuples(landing.feed(job)) == [
        (1, datetime(2026, 1, 1), datetime(2026, 1, 5), 3, 2.0)
    ]


def test_running_job_ingests_file_with_old_modification_time(spark, landing):
    job = ListingSessionsJob(spark, landing.job_folder)
    input_dir = landing.root / "raw_movies"
    landing.land("raw_movies", [{"id": 1, "fetched_at": timestamp_at()}])
    delayed_file = landing.root / "delayed.parquet"
    pq.write_table(
        build_arrow_table("raw_movies", [{"id": 2, "fetched_at": timestamp_at()}]),
        delayed_file,
    )
    os.utime(delayed_file, (1e9, 1e9))

    query = job.start(
        watch_folder(spark, str(input_dir), job.inputs["raw_movies"]), every="1 second"
    )
    try:
        query.processAllAvailable()
        delayed_file.rename(input_dir / delayed_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert landing.feed(job).count() == 2


def test_superseded_row_is_retracted_from_genre_output(spark, landing):
    job = LiveGenresJob(spark, landing.job_folder, read_genres(spark, None))

    def ingest_and_read_output(*rows):
        columns = ("ingest_seq", "id", "genre_ids", "popularity")
        landing.land(
            "raw_movies",
            [dict(zip(columns, row), fetched_at=timestamp_at()) for row in rows],
        )
        landing.feed(job)
        return [
            tuple(record.values())
            for record in csv_records(f"{landing.job_folder}/genres")
        ]

    assert len(ingest_and_read_output((1, 1, "18", 1.005), (2, 2, "18,35", 1e30))) == 2
    assert ingest_and_read_output((3, 2, None, 1.0), (0, 1, "28", 9.0)) == [
        ("Drama", "1", "", "1.01")
    ]


@pytest.mark.parametrize(
    "name", ["stream_genre_dashboard", "yearly_trends_incremental"]
)
def test_mixed_magnitude_outliers_are_retracted_exactly(
    spark, empty_dir, landing, name
):
    if name == "stream_genre_dashboard":
        job = LiveGenresJob(spark, landing.job_folder, read_genres(spark, None))
    else:
        job = build_job(name, spark, landing.job_folder, empty_dir)
    row = {
        "genre_ids": "18",
        "release_date": "2020-01-01",
        "fetched_at": timestamp_at(),
    }
    for batch in (
        [(1, 1, 10.0), (2, 2, 1e18), (3, 3, 1_234_567.0)],
        [(4, 2, 20.0)],
        [(5, 3, 30.0)],
    ):
        columns = ("ingest_seq", "id", "popularity")
        landing.land(
            "raw_movies", [row | dict(zip(columns, values)) for values in batch]
        )
    assert collect_tuples(
        landing.feed(job).select("movie_count", "avg_popularity")
    ) == [(3, 20.0)]


@pytest.mark.usefixtures("as_if_large")
def test_yearly_trends_update_only_affected_years(spark, sample_dir, landing):
    job = YearlyTrendsJob(
        spark, landing.job_folder, Warehouse.open(spark, sample_dir).facts
    )
    movie_id = job.facts.filter("release_year = 2015").first().movie_id
    landing.land(
        "raw_movies", [{"ingest_seq": -1, "id": movie_id, "release_date": "1999-01-01"}]
    )
    landing.feed(job)
    deltas_df = spark.read.parquet(f"{job.state.totals.root}/batch=1")
    assert_rows_equal(
        collect_tuples(deltas_df.select("release_year", "movie_count")),
        [(1999, 1), (2015, -1)],
    )
    changed_df = job.state.totals.read().filter("changed_in_batch > 0")
    assert_rows_equal(
        collect_tuples(changed_df.select("release_year")), [(1999,), (2015,)]
    )


def test_backfill_scores_each_planned_movie_once(spark, sample_dir):
    scored_rows = collect_tuples(stream_score_planned_movies(spark, sample_dir))
    plans = read_parquet_rows(sample_dir, "planned_movies")
    assert_rows_equal(
        [row[:2] for row in scored_rows],
        [(plan["plan_id"], plan["title"]) for plan in plans],
    )
    assert all(0 <= row[2] <= 10 for row in scored_rows)
