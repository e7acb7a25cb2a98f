"""CSV and JSON readers that parse or report every record, regardless of file layout.

Each file is inspected on the executors. Files with one complete record per line are read natively
by Spark in splits. Any other file is streamed through a single task that reassembles its records.
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmmart.functions.csv_text import (
    ends_outside_quotes,
    split_fields,
    unquote,
    with_fields,
)
from filmmart.functions.json_text import with_json_object
from filmmart.operators.broadcasts import broadcast_if_small
from filmmart.session import checkpoint_rows, make_importable

# Sort keys that restore input order: file, split within the file, and line within the split.
POSITION_COLUMNS = ["file_name", "split", "line"]
MALFORMED = "malformed"
# A quoted field that is still open after this many characters is treated as unterminated.
MAX_RECORD_LENGTH = 2**26

Splitter = Callable[[Iterator[str]], Iterator[tuple[str, bool]]]

_QUOTED_TAIL_PATTERN = re.compile(r'[^"]*(?:""[^"]*)*"(?!")')
_OPENING_QUOTE_PATTERN = re.compile(r'(?:^|,)"')
_JSON_SEPARATOR_PATTERN = re.compile(r"[\s\[\],]*")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns from CSV files by header name, failing on an invalid record."""
    return _assert_well_formed(csv_records(spark, path, schema)).select(schema.names)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` fields from JSON files, failing on an invalid record."""
    parsed = F.from_json("record", schema, {"mode": "FAILFAST"}).alias("parsed")
    return (
        _assert_well_formed(read_json_records(spark, path))
        .select(parsed)
        .select("parsed.*")
    )


def csv_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: StructType | None = None,
) -> DataFrame:
    """Return each data ``record`` with its ``POSITION_COLUMNS`` and a ``problem`` or typed columns.

    Line endings and headers may differ per file, and a header may repeat within a file. Columns in
    ``optional`` are read only if every file has them. For the ``problem`` values, see
    :func:`~filmmart.functions.csv_text.with_fields`.
    """
    record = F.regexp_replace("record", r"\r\z", "")
    lines = _read_lines(spark, path).withColumn("is_whole", ends_outside_quotes(record))
    position = F.when(record != "", F.struct("split", "line"))
    header = F.transform(split_fields(F.min_by(record, position)), unquote).alias(
        "header"
    )
    files_df = _summarize_files(lines, header)

    names = schema.names + (optional.names if optional else [])
    in_all_files = files_df.agg(
        *(F.bool_and(F.array_contains("header", name)) for name in names)
    ).first()
    if missing := [
        name for name, found in zip(schema.names, in_all_files) if found is False
    ]:
        raise ValueError(f"the input lacks the columns {', '.join(missing)}")
    optional_fields = [
        field
        for field, found in zip(optional or (), in_all_files[len(schema) :])
        if found
    ]
    read_schema = StructType([*schema, *optional_fields])

    indices = F.array(
        [F.array_position("header", name).cast("int") - 1 for name in read_schema.names]
    )
    layouts_df = files_df.withColumn("columns", indices)
    records_df = _assemble_records(lines, layouts_df, _split_csv).withColumn(
        "record", record
    )
    is_header = F.col("record").contains(F.get("header", 0)) & (
        F.transform(split_fields(F.col("record")), unquote) == F.col("header")
    )
    data_df = records_df.filter((F.col("record") != "") & ~is_header)
    parsed_df = with_fields(
        data_df, "record", read_schema, F.col("columns"), F.size("header")
    )
    return parsed_df.select(*POSITION_COLUMNS, "record", "problem", *read_schema.names)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each raw ``record`` with its ``POSITION_COLUMNS``; ``problem`` flags malformed ones.

    Supports JSON Lines, multiline objects and arrays of objects, with or without indentation.
    """
    lines = _read_lines(spark, path).filter(F.col("record").rlike(r"\S"))
    parsed_df = with_json_object(lines, "object", F.col("record"), StructType())
    files_df = _summarize_files(
        parsed_df.withColumn("is_whole", F.col("object").isNotNull())
    )
    problem = F.when(~F.col("is_whole"), MALFORMED).alias("problem")
    return _assemble_records(lines, files_df, _split_json).select(
        *POSITION_COLUMNS, "record", problem
    )


def _assert_well_formed(records_df: DataFrame) -> DataFrame:
    message = F.concat_ws(
        " ", "problem", F.lit("in"), "file_name", F.left("record", F.lit(200))
    )
    return records_df.filter(F.assert_true(F.col("problem").isNull(), message).isNull())


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("record"),
    )


def _summarize_files(lines: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per file, with ``is_plain`` true if all its lines have ``is_whole``."""
    is_plain = F.bool_and("is_whole").alias("is_plain")
    return checkpoint_rows(lines.groupBy("file_name").agg(is_plain, *agg_exprs))


def _assemble_records(
    lines: DataFrame, files_df: DataFrame, splitter: Splitter
) -> DataFrame:
    """Assemble lines into records, each with its file's metadata and an ``is_whole`` flag."""

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_name, file_rows in groupby(rows, lambda row: row[0]):
            records = enumerate(
                splitter(line.decode(errors="replace") for _, line in file_rows)
            )
            while chunk := [
                (file_name, 0, n, *record) for n, record in islice(records, 256)
            ]:
                yield pa.record_batch(
                    list(zip(*chunk)), [*POSITION_COLUMNS, "record", "is_whole"]
                )

    metadata_df = broadcast_if_small(files_df)
    joined_df = lines.withColumn("is_whole", F.lit(True)).join(metadata_df, "file_name")
    if files_df.filter("NOT is_plain").isEmpty():
        return joined_df
    make_importable(lines.sparkSession)
    assembled_df = (
        joined_df.filter("NOT is_plain")
        .repartition("file_name")
        .sortWithinPartitions(POSITION_COLUMNS)
        .select("file_name", F.col("record").cast("binary"))
        .mapInArrow(
            assemble_partition,
            joined_df.select(*POSITION_COLUMNS, "record", "is_whole").schema,
        )
    )
    return joined_df.filter("is_plain").unionByName(
        assembled_df.join(metadata_df, "file_name")
    )


def _split_csv(lines: Iterator[str]) -> Iterator[tuple[str, bool]]:
    """Yield ``(record, is_valid)`` pairs, concatenating the lines of multiline quoted fields.

    If a quote isn't closed properly, the record's first line is emitted as invalid and parsing
    resumes on the next line, so that subsequent records aren't lost.
    """
    pushback: list[str] = []

    def next_line() -> str | None:
        return pushback.pop() if pushback else next(lines, None)

    while (line := next_line()) is not None:
        buffer = [line]
        size = len(line)
        in_quotes = _ends_in_quotes(line, False)
        while (
            in_quotes and size < MAX_RECORD_LENGTH and (line := next_line()) is not None
        ):
            buffer.append(line)
            size = size + len(line)
            in_quotes = _ends_in_quotes(line, True)
        if in_quotes is not False:
            pushback += reversed(buffer[1:])
            del buffer[1:]
        yield "\n".join(buffer), in_quotes is False


def _ends_in_quotes(line: str, starts_in_quotes: bool) -> bool | None:
    """Return whether a line ends inside a quoted field, or None if a quote closes mid-field."""
    position, in_quotes = 0, starts_in_quotes
    while in_quotes or (opening := _OPENING_QUOTE_PATTERN.search(line, position)):
        closing = _QUOTED_TAIL_PATTERN.match(
            line, position if in_quotes else opening.end()
        )
        if closing is None:
            return True
        position, in_quotes = closing.end(), False
        if not line.startswith(",", position) and line[position:] not in ("", "\r"):
            return None
    return False


def _split_json(lines: Iterator[str]) -> Iterator[tuple[str, bool]]:
    """Yield ``(record, is_valid)`` for each top-level object or array element.

    A malformed record extends to the next line that opens an object at the same or a lower
    indentation level, so that its nested objects aren't mistaken for records.
    """
    decoder, text, start = json.JSONDecoder(), "", 0
    while True:
        start = _JSON_SEPARATOR_PATTERN.match(text, start).end()
        try:
            end, is_valid = decoder.raw_decode(text, start)[1], text[start] == "{"
        except json.JSONDecodeError as error:
            indent = start - text.rfind("\n", 0, start) - 1
            next_object = re.compile(rf"\n[ \t]{{0,{indent}}}\{{").search(text, start)
            if error.pos >= len(text) or next_object is None:
                next_lines = list(islice(lines, 64 + text.count("\n", start)))
                if next_lines:
                    text, start = (
                        text[start - indent :] + "\n".join([*next_lines, ""]),
                        indent,
                    )
                    continue
            if start == len(text):
                return
            end, is_valid = next_object.start() if next_object else len(text) - 1, False
        yield text[start:end], is_valid
        start = end
