"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import shutil

import pytest

from filmmart.cli import main
from filmmart.plans.quality import ConstraintViolation
from filmmart.sources.database import embedded_database
from filmmart.warehouse import Warehouse
from tests.support import csv_records

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args):
    main([str(arg) for arg in args])


def test_ingest_to_filtered_dashboard_export(spark, sample_dir, tmp_path, capsys):
    lake_dir, warehouse_dir, output_dir = (
        tmp_path / name for name in ("lake", "warehouse", "output")
    )
    run_cli("ingest", sample_dir, lake_dir, "--max-pages", 20, "--quota", 400)
    run_cli("load", lake_dir / "movies_csv", warehouse_dir, "--format", "csv")
    initial_count = Warehouse.open(spark, str(warehouse_dir)).facts.count()
    run_cli("update", f"{sample_dir}/raw_movies.parquet", warehouse_dir)
    assert Warehouse.open(spark, str(warehouse_dir)).facts.count() > initial_count > 0

    run_cli("report", warehouse_dir)
    assert "recent_years" in capsys.readouterr().out
    run_cli(
        "export",
        warehouse_dir,
        output_dir,
        "--where",
        "release_year = 2020",
        "--genre",
        18,
    )
    assert [
        row["release_year"] for row in csv_records(output_dir / "yearly_trends")
    ] == ["2020"]


def test_custom_sql_query_and_script(spark, sample_dir, tmp_path, capsys):
    run_cli(
        "sql", sample_dir, "SELECT * FROM dim_genre", tmp_path, "--name", "all_genres"
    )
    assert capsys.readouterr().out == f"19 rows in {tmp_path}/all_genres\n"
    script = "-- name: western\nSELECT * FROM dim_genre WHERE genre_id::text = '37';"
    (tmp_path / "own.sql").write_text(script)
    run_cli(
        "script", sample_dir, tmp_path, "--script", tmp_path / "own.sql", "--postgres"
    )
    assert spark.read.parquet(f"{tmp_path}/western").first().genre_name == "Western"


def test_train_then_score(spark, sample_dir, tmp_path):
    planned_movies_path = f"{sample_dir}/planned_movies.parquet"
    run_cli("train", sample_dir, tmp_path / "model", "--trees", 3, "--max-depth", 2)
    run_cli("score", tmp_path / "model", planned_movies_path, tmp_path)
    assert (
        spark.read.parquet(f"{tmp_path}/scores").count()
        == spark.read.parquet(planned_movies_path).count()
    )


def test_publish_requires_jdbc_url(spark, awkward_dir, monkeypatch):
    monkeypatch.delenv("FILMMART_JDBC_URL", raising=False)
    with pytest.raises(SystemExit, match="FILMMART_JDBC_URL"):
        run_cli("publish", awkward_dir)
    with embedded_database(spark) as database:
        run_cli("publish", awkward_dir, "--url", database.url)
        assert database.row_count("dim_genre") == 19


def test_strict_check_fails_only_on_violations(awkward_dir, empty_dir):
    run_cli("check", awkward_dir)
    run_cli("check", empty_dir, "--strict")
    with pytest.raises(ConstraintViolation, match="raw_movies.null_id"):
        run_cli("check", awkward_dir, "--strict")


def test_named_query(spark, sample_dir, tmp_path):
    run_cli("query", "top_roi", sample_dir, "--output", tmp_path)
    assert spark.read.parquet(f"{tmp_path}/top_roi").count() == 10


def test_stream_jobs(spark, sample_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(f"{sample_dir}/raw_movies.parquet", landing_dir)
    run_cli("stream", "genres", landing_dir, tmp_path / "a")
    assert len(csv_records(tmp_path / "a" / "genres")) == 19
    run_cli(
        "stream",
        "coverage",
        landing_dir,
        tmp_path / "b",
        "--lateness",
        "1 day",
        "--output",
        tmp_path,
    )
    total_rows = (
        spark.read.parquet(f"{tmp_path}/coverage").groupBy().sum("row_count").first()[0]
    )
    assert total_rows == spark.read.parquet(str(landing_dir)).count()
