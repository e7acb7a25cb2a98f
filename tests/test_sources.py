"""Test file, table and database I/O for data loss, duplicates and write atomicity."""

import csv
import json
from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from filmmart import session
from filmmart.operators.dedup import sum_per_key
from filmmart.plans.listings import crawl_health
from filmmart.schemas import BIGINT, DOUBLE, FLAT_MOVIE_SCHEMA, INT, TEXT, struct_of
from filmmart.sources.batch_tables import AppendOnlyTable, KeyedTable
from filmmart.sources.database import Database, embedded_database
from filmmart.sources.files import write_csv, write_json, write_parquet
from filmmart.sources.records import read_json_records, read_csv, read_json
from filmmart.sources.snapshots import SnapshotStore
from filmmart.sources.tables import (
    from_records,
    read_flat_movies,
    read_genres,
    read_landed,
)
from tests.awkward_catalogue import TEXTS
from tests.support import (
    assert_rows_equal,
    csv_records,
    read_parquet_rows,
    collect_tuples,
)

NOTES_SCHEMA = struct_of(text=TEXT, n=BIGINT)


def test_csv_round_trips_strings_and_is_readable_outside_spark(spark, tmp_path):
    texts = [text for text in TEXTS if text]
    texts += [
        '"',
        '\\"',
        "\r",
        "\N{ZERO WIDTH NO-BREAK SPACE}a",
        "a\x00b",
        "x" * 200_000,
    ]
    notes = [(text, n) for n, text in enumerate(texts)]
    output = write_csv(from_records(spark, notes, NOTES_SCHEMA), str(tmp_path), "notes")
    assert output.row_count == len(notes)
    assert_rows_equal(collect_tuples(read_csv(spark, output.path, NOTES_SCHEMA)), notes)
    assert_rows_equal(
        [(row["text"], int(row["n"])) for row in csv_records(output.path)], notes
    )


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    df = from_records(spark, [["a"], [None], [""], [" "]], "text string")
    output = write_csv(df, str(tmp_path), "notes")
    assert [row["text"] for row in csv_records(output.path)] == ["a", "", "", " "]


def test_csv_is_read_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'extra,n,text\r\nx,120.0,"a\r\nb"\r\ny,,NA\r\n')
    assert collect_tuples(read_csv(spark, str(tmp_path), NOTES_SCHEMA)) == [
        ("a\r\nb", 120),
        ("NA", None),
    ]
    with pytest.raises(ValueError, match="lacks the columns other"):
        read_csv(spark, str(tmp_path), struct_of(other=INT))


def test_read_csv_handles_byte_order_mark(spark, tmp_path):
    content = '"n","text"\r\n"1","a"\r\n2,b\r\n3,\r\n'
    (tmp_path / "a.csv").write_bytes(content.encode("utf-8-sig"))
    assert collect_tuples(read_csv(spark, str(tmp_path), NOTES_SCHEMA)) == [
        ("a", 1),
        ("b", 2),
        (None, 3),
    ]


def test_read_csv_handles_mixed_line_endings_and_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'n,text\r\n1,"return\r"\r\n2,5" disk\r\n\r\n3,plain\r\n'
    )
    (tmp_path / "b.csv").write_bytes(b'text,n\n"two\n\n""lines""\r\n",4\nlast,5')
    (tmp_path / "empty.csv").touch()
    texts = ["return\r", '5" disk', "plain", 'two\n\n"lines"\r\n', "last"]
    assert_rows_equal(
        collect_tuples(read_csv(spark, str(tmp_path), NOTES_SCHEMA)),
        list(zip(texts, range(1, 6))),
    )


def test_csv_round_trips_doubles_without_scientific_notation(spark, tmp_path):
    numbers = [
        (10933337.17,),
        (-1.25e-7,),
        (1e22,),
        (5e-324,),
        (1.7976931348623157e308,),
        (7.0,),
    ]
    df = from_records(spark, numbers, struct_of(x=DOUBLE))
    output = write_csv(df, str(tmp_path), "numbers")
    texts = [record["x"] for record in csv_records(output.path)]
    assert texts[:2] == ["10933337.17", "-0.000000125"] and "E" not in "".join(texts)
    assert sorted(collect_tuples(read_csv(spark, output.path, df.schema))) == sorted(
        numbers
    )


@pytest.mark.parametrize(
    ("read", "content"), [(read_csv, "text,n\na,b"), (read_json, '{"n": 1')]
)
def test_strict_read_fails_on_malformed_record(spark, tmp_path, read, content):
    (tmp_path / "damaged").write_text(content)
    with pytest.raises(Exception, match="in file:.*damaged"):
        read(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_read_json_handles_mixed_file_layouts(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    records = [{"n": n, "text": "}\n{[", "extra": [{"n": -1}]} for n in range(300)]
    files = {
        "lines": "\r\n".join(map(json.dumps, records[:100])),
        "array": json.dumps(records[100:200], indent=2),
        "objects": "\n".join(
            json.dumps(record, indent=1) for record in records[200:290]
        ),
        "wrapped": json.dumps(records[290]).replace(", ", ",\n", 1),
        "run-on": "".join(map(json.dumps, records[291:])),
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    assert_rows_equal(
        collect_tuples(read_json(spark, str(tmp_path), NOTES_SCHEMA)),
        [("}\n{[", n) for n in range(300)],
    )


def test_malformed_json_does_not_affect_valid_records(spark, tmp_path):
    # The second record of each file is intentionally malformed.
    indented = json.dumps([{"n": n, "extra": [{"n": -1}]} for n in (1, 2, 3)], indent=2)
    (tmp_path / "array").write_text(indented.replace('"n": 2,', '"n": 2'))
    (tmp_path / "lines").write_text(
        '{"n": 4}\n{"n": 5, "extra": [\n{"n": 6}\n<html>\n{"n": 7}'
    )
    records = collect_tuples(
        read_json_records(spark, str(tmp_path)).select("record", "problem")
    )
    assert sorted(json.loads(text)["n"] for text, error in records if not error) == [
        1,
        3,
        4,
        6,
        7,
    ]
    assert sum(error == "malformed" for _, error in records) == 3


def test_write_json_includes_null_fields(spark, tmp_path):
    output = write_json(
        from_records(spark, [("é", None)], NOTES_SCHEMA), str(tmp_path), "notes"
    )
    lines = "".join(
        file.read_text("utf-8") for file in Path(output.path).glob("part-*")
    )
    assert lines == '{"text":"é","n":null}\n'


@pytest.mark.parametrize("indent", [None, 2])
def test_read_json_handles_top_level_array(spark, tmp_path, indent):
    records = [{"text": "", "n": 1, "extra": [1]}, {"text": None}]
    (tmp_path / "a.json").write_text(json.dumps(records, indent=indent))
    assert collect_tuples(read_json(spark, str(tmp_path), NOTES_SCHEMA)) == [
        ("", 1),
        (None, None),
    ]


def test_malformed_pages_are_quarantined_and_stop_crawl(spark, tmp_path):
    page = {
        "crawl_id": 1,
        "page": 1,
        "http_status": 200,
        "results": [{"id": 7, "adult": False}],
    }
    # Intentionally invalid: one page has non-array results and the last two are truncated.
    lines = [
        json.dumps(page | overrides)
        for overrides in ({}, {"page": 2, "results": "?"}, {"crawl_id": 2})
    ]
    truncated = [
        json.dumps(page | {"crawl_id": 2, "page": 2})[:-9],
        '{"crawl_id": 1, "pa',
    ]
    (tmp_path / "listing_pages.json").write_text("\n".join([*lines, "{}", *truncated]))
    pages_df = read_landed(spark, str(tmp_path), "listing_pages", f"{tmp_path}/refused")
    assert_rows_equal(
        collect_tuples(pages_df.select("page", "results.id")), [(1, [7]), (2, None)] * 2
    )
    assert (
        collect_tuples(crawl_health(pages_df).select("stop_reason"))
        == [("unreadable",)] * 2
    )

    quarantined = collect_tuples(
        spark.read.parquet(f"{tmp_path}/refused/listing_pages")
    )
    assert_rows_equal(
        [row[1:] for row in quarantined],
        [("{}", "no_request"), *((t, "malformed") for t in truncated)],
    )
    assert all(row[0].endswith("listing_pages.json") for row in quarantined)


def test_flat_csv_without_ingest_seq_is_ordered_by_file_and_line(spark, tmp_path):
    for name, ids in {"b.csv": [4, 3] * 50, "a.csv": [2, 1]}.items():
        with open(tmp_path / name, "w", newline="") as file:
            writer = csv.DictWriter(file, ["adult", *reversed(FLAT_MOVIE_SCHEMA.names)])
            writer.writeheader()
            writer.writerows({"id": movie_id, "runtime": "90.0"} for movie_id in ids)
    df = read_flat_movies(spark, str(tmp_path), "csv")[0].orderBy("ingest_seq")
    assert collect_tuples(df.select("id", "runtime"))[:4] == [
        (2, 90),
        (1, 90),
        (4, 90),
        (3, 90),
    ]


def test_default_genres_match_genre_table(spark, sample_dir):
    stored_rows = [
        tuple(row.values()) for row in read_parquet_rows(sample_dir, "genres")
    ]
    assert_rows_equal(collect_tuples(read_genres(spark, None)), stored_rows)
    with pytest.raises(FileNotFoundError):
        read_genres(spark, f"{sample_dir}-mistyped")


def test_overwrite_replaces_only_target_dataset(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    write_parquet(spark.range(9), str(tmp_path), "numbers")
    output = write_parquet(spark.range(2), str(tmp_path), "numbers")
    assert spark.read.parquet(output.path).count() == 2
    assert (tmp_path / "keep.txt").exists()


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(ValueError):
        write_parquet(spark.range(2), str(tmp_path / "numbers"), "..")
    assert (tmp_path / "numbers" / "keep.txt").exists()


def test_interrupted_snapshot_is_not_published(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    assert snapshots.current() is None
    with snapshots.publish() as first:
        pass
    with pytest.raises(InterruptedError), snapshots.publish() as aborted:
        raise InterruptedError
    assert snapshots.current() == first
    with snapshots.publish() as third:
        assert snapshots.current() == first
    assert snapshots.current() == third != aborted


def create_note_totals_table(spark, path):
    return KeyedTable(
        spark, str(path), NOTES_SCHEMA, "text", partial(sum_per_key, keys=["text"])
    )


def test_keyed_table_merges_batches_idempotently_and_compacts(spark, tmp_path):
    totals = create_note_totals_table(spark, tmp_path)
    assert collect_tuples(totals.read()) == []
    for batch_id, total in [
        (0, 1),
        (1, 11),
        (1, 11),
        (2, 111),
        (3, 1111),
        (0, 1111),
        (4, 11111),
    ]:
        totals.add(
            from_records(spark, [("a", 10**batch_id), ("a", 0)], NOTES_SCHEMA), batch_id
        )
        assert collect_tuples(totals.read()) == [("a", total)]
    assert collect_tuples(totals.read(before=3)) == [("a", 111)]
    assert len({Path(file).parent for file in totals.read().inputFiles()}) <= 3


def test_single_key_batch_reads_and_writes_only_its_bucket(spark, tmp_path):
    totals = create_note_totals_table(spark, tmp_path)
    single_key_df = from_records(spark, [("7", 1)], NOTES_SCHEMA)
    totals.add(spark.range(50_000).selectExpr("string(id) AS text", "id AS n"), 0)
    for batch_id in range(1, 5):
        totals.add(single_key_df, batch_id)
        assert spark.read.parquet(f"{tmp_path}/batch={batch_id}").count() == 1
    (bucket,) = {path.name for path in tmp_path.glob("batch=[1-4]/bucket=*")}
    assert {
        Path(file).parent.name for file in totals.holding(single_key_df).inputFiles()
    } == {bucket}
    assert totals.read().count() == 50_000
    assert collect_tuples(totals.read().filter("text = '7'")) == [("7", 11)]


def test_batch_table_ignores_uncommitted_and_rejects_out_of_order_batches(
    spark, tmp_path
):
    notes = AppendOnlyTable(spark, str(tmp_path), NOTES_SCHEMA)
    from_records(spark, [("half", 0)], NOTES_SCHEMA).write.parquet(
        f"{tmp_path}/batch=5"
    )
    assert collect_tuples(notes.read()) == []
    notes.add(from_records(spark, [("whole", 1)], NOTES_SCHEMA), 5)
    assert collect_tuples(notes.read()) == [("whole", 1)]
    with pytest.raises(ValueError, match="after a later batch"):
        notes.add(notes.read(), 4)


def test_database_append_resumes_after_partial_commit(spark):
    notes = [(f"note {n}", n * 2**33) for n in range(100)]
    df = from_records(spark, notes, NOTES_SCHEMA)
    with embedded_database(spark) as database:
        database.create("notes", NOTES_SCHEMA, "n")
        database.append(df.limit(20), "notes", "n")
        assert database.append(df, "notes", "n") == 100
        stored_df = database.query("SELECT * FROM notes", split_like=df.select("n"))
        assert stored_df.rdd.getNumPartitions() == database.connections
        assert_rows_equal(collect_tuples(stored_df), notes)


def test_database_enforces_primary_key(spark):
    with embedded_database(spark) as database:
        database.create("notes", NOTES_SCHEMA, "n")
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            database.append(
                from_records(spark, [("a", 1), ("b", 1)], NOTES_SCHEMA), "notes", "n"
            )


def test_database_reads_config_from_environment_and_hides_password_in_repr(
    spark, monkeypatch
):
    monkeypatch.delenv("FILMMART_JDBC_URL", raising=False)
    assert Database.from_environment(spark) is None
    # The URL and password are dummy test values.
    monkeypatch.setenv("FILMMART_JDBC_URL", "jdbc:postgresql://db.invalid/films")
    monkeypatch.setenv("FILMMART_JDBC_PASSWORD", "made-up")
    database = Database.from_environment(spark)
    assert database.password == "made-up" and "made-up" not in repr(database)


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_work_folder(spark, "anything")
