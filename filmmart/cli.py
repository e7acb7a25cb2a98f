"""Run the catalogue's jobs. Locations are paths or URIs on any file system that Spark can reach."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from filmmart.jobs import analysis, load, training
from filmmart.jobs.end_to_end import run_all
from filmmart.jobs.export import export_dashboard
from filmmart.jobs.ingest import ingest
from filmmart.jobs.publish import publish
from filmmart.jobs.reporting import deliver_reports
from filmmart.jobs.serve import fill_database, serve
from filmmart.ml.forest import DEFAULT_FOREST, ForestSettings
from filmmart.queries.catalog import get_all_queries
from filmmart.queries.quality import constraint_check
from filmmart.schemas import TABLE_SCHEMAS
from filmmart.session import build_session, new_work_folder
from filmmart.sources.database import Database
from filmmart.sources.files import store
from filmmart.sources.tables import read_genres, read_landed
from filmmart.streaming.enrichment import ListingIngestJob, LookupJoinJob
from filmmart.streaming.facts import ListingSessionsJob, LiveFactsJob
from filmmart.streaming.inputs import watch_folder
from filmmart.streaming.job import StreamJob
from filmmart.streaming.monitors import DailyCoverageJob, LookupFailuresJob
from filmmart.streaming.scoring import PlanScoringJob
from filmmart.streaming.totals import LiveGenresJob, YearlyTrendsJob
from filmmart.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 30
_GENRES_HELP = "a folder with genres.parquet; by default the standard list is used"

Handler = Callable[[SparkSession, Namespace], None]

# Job name -> (job class, CLI option that supplies its extra constructor argument, if any).
_STREAM_JOBS: dict[str, tuple[type[StreamJob], str | None]] = {
    "listings": (ListingIngestJob, "credits"),
    "pairing": (LookupJoinJob, "lateness"),
    "facts": (LiveFactsJob, None),
    "spells": (ListingSessionsJob, None),
    "genres": (LiveGenresJob, "genres"),
    "trends": (YearlyTrendsJob, "warehouse"),
    "coverage": (DailyCoverageJob, "lateness"),
    "failures": (LookupFailuresJob, "lateness"),
    "scores": (PlanScoringJob, "model"),
}


class _StreamOption(NamedTuple):
    help: str
    required: bool
    read: Callable[[SparkSession, str], object]


_STREAM_OPTIONS = {
    "credits": _StreamOption(
        "the folder with credit_responses",
        True,
        partial(read_landed, name="credit_responses"),
    ),
    "genres": _StreamOption(_GENRES_HELP, False, read_genres),
    "warehouse": _StreamOption(
        "the warehouse to start from",
        True,
        lambda spark, path: Warehouse.open(spark, path).facts,
    ),
    "model": _StreamOption(
        "where the model was published", True, training.published_model
    ),
    "lateness": _StreamOption(
        'bound the state by dropping rows later than "14 days" or so',
        False,
        lambda _, text: text,
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default the command-line arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("filmmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"filmmart {options.command}"
    )
    options.handler(spark, options)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest landed responses into the data lake as JSON, CSV and Parquet."""
    ingest(spark, options.landing, options.lake, options.max_pages, options.quota)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the warehouse from flat movie rows."""
    load.load(spark, options.rows, options.warehouse, options.format, options.genres)


def _update(spark: SparkSession, options: Namespace) -> None:
    """Merge the latest crawled rows into the warehouse."""
    raw_df = spark.read.schema(TABLE_SCHEMAS["raw_movies"]).parquet(options.rows)
    load.update(Warehouse.open(spark, options.warehouse), raw_df, options.warehouse)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Print the five standard reports."""
    output_dir = options.output or new_work_folder(spark, "reports")
    for name, report_df in deliver_reports(
        _open_filtered_warehouse(spark, options), output_dir
    ).items():
        print(name)
        _show(report_df.orderBy("place"))


def _run_script(spark: SparkSession, options: Namespace) -> None:
    """Run a script of SQL queries, by default the standard analysis, and save every result."""
    script = options.adapt(analysis.read_script(spark, options.script))
    _show(
        analysis.run_script(
            _open_filtered_warehouse(spark, options), script, options.output
        )
    )


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Save the result of one SQL query as CSV."""
    result_df = analysis.query(
        _open_filtered_warehouse(spark, options), options.adapt(options.statement)
    )
    dataset = analysis.export_result(result_df, options.output, options.name)
    print(f"{dataset.row_count} rows in {dataset.path}")


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the six dashboard datasets as CSV."""
    _show(export_dashboard(_open_filtered_warehouse(spark, options), options.output))


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Copy the warehouse into the database at --url or FILMMART_JDBC_URL."""
    publish(
        Warehouse.open(spark, options.warehouse),
        _get_database(spark, options),
        options.enforce,
    )


def _serve(spark: SparkSession, options: Namespace) -> None:
    """Write reports, dashboard files and a model from --url or FILMMART_JDBC_URL."""
    database = _get_database(spark, options)
    if options.fill_from:
        fill_database(
            Warehouse.open(spark, options.fill_from), database, options.output
        )
    serve(database, options.output)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train the rating model and publish it with its test results."""
    settings = ForestSettings(options.trees, options.max_depth, options.max_bins)
    training.train_rating_model(
        _open_filtered_warehouse(spark, options), options.model, settings
    )


def _score(spark: SparkSession, options: Namespace) -> None:
    """Predict the ratings of planned movies with a published model."""
    plans_df = spark.read.schema(TABLE_SCHEMAS["planned_movies"]).parquet(options.plans)
    model = training.published_model(spark, options.model)
    _show(store(model.score_plans(plans_df), options.output, "scores"))


def _run_all(spark: SparkSession, options: Namespace) -> None:
    """Ingest, load, report and export in one restartable run."""
    run_all(spark, options.landing, options.output)


def _check(spark: SparkSession, options: Namespace) -> None:
    """Count warehouse constraint violations in a data folder."""
    _show(constraint_check(spark, options.data, options.strict))


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data folder."""
    result_df = get_all_queries()[options.name](spark, options.data)
    _show(
        store(result_df, options.output, options.name) if options.output else result_df
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run or resume a streaming job on Parquet landing folders."""
    job_class, option = _STREAM_JOBS[options.job]
    extra_args = (
        [_STREAM_OPTIONS[option].read(spark, getattr(options, option))]
        if option
        else []
    )
    job = job_class(spark, options.folder, *extra_args)
    streams = [
        watch_folder(spark, getattr(options, table), schema, options.files_per_batch)
        for table, schema in job.inputs.items()
    ]
    job.start(*streams, every=options.every).awaitTermination()
    if options.output:
        store(job.result(), options.output, options.job)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="filmmart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Handler, *positional: str, filterable: bool = False
    ) -> ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for argument in positional:
            command.add_argument(argument)
        if filterable:
            command.add_argument(
                "--where", help="use only the movies that meet this SQL condition"
            )
            command.add_argument(
                "--genre",
                type=int,
                action="append",
                default=[],
                help="and have any such genre id",
            )
        return command

    command = add_command("ingest", _ingest, "landing", "lake")
    command.add_argument(
        "--max-pages", type=int, help="read no more pages of a crawl than this"
    )
    command.add_argument(
        "--quota", type=int, help="enrich no more movies of a crawl than this"
    )

    command = add_command("load", _load, "rows", "warehouse")
    command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    command.add_argument("--genres", help=_GENRES_HELP)

    add_command("update", _update, "rows", "warehouse")

    command = add_command("report", _report, "warehouse", filterable=True)
    command.add_argument("--output", help="the folder in which to keep the reports")

    command = add_command("script", _run_script, "warehouse", "output", filterable=True)
    command.add_argument("--script", help="a file of queries, separated by semicolons")
    _add_dialect_option(command)

    command = add_command(
        "sql", _run_sql, "warehouse", "statement", "output", filterable=True
    )
    command.add_argument(
        "--name", default="result", help="the dataset's name in the output folder"
    )
    _add_dialect_option(command)

    add_command("export", _export, "warehouse", "output", filterable=True)

    command = add_command("publish", _publish, "warehouse")
    command.add_argument("--url", help="a JDBC address")
    command.add_argument(
        "--enforce", action="store_true", help="add the foreign key and text sizes"
    )

    command = add_command("serve", _serve, "output")
    command.add_argument("--url", help="a JDBC address")
    command.add_argument(
        "--fill-from", help="first replace the database's tables by this warehouse"
    )

    command = add_command("train", _train, "warehouse", "model", filterable=True)
    command.add_argument("--trees", type=int, default=DEFAULT_FOREST.trees)
    command.add_argument("--max-depth", type=int, default=DEFAULT_FOREST.max_depth)
    command.add_argument("--max-bins", type=int, default=DEFAULT_FOREST.max_bins)

    add_command("score", _score, "model", "plans", "output")
    add_command("run-all", _run_all, "landing", "output")

    command = add_command("check", _check, "data")
    command.add_argument("--strict", action="store_true", help="fail on any violation")

    command = add_command("query", _query)
    command.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("data")
    command.add_argument("--output", help="the folder in which to keep the result")

    _add_stream_jobs(add_command("stream", _stream))
    return parser


def _add_dialect_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--postgres",
        dest="adapt",
        action="store_const",
        const=analysis.from_postgres,
        default=str,
        help="read casts and descending sorts as PostgreSQL does",
    )


def _add_stream_jobs(stream_parser: ArgumentParser) -> None:
    jobs = stream_parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job_class, option) in _STREAM_JOBS.items():
        command = jobs.add_parser(name, help=job_class.__doc__.splitlines()[0])
        for table in job_class.inputs:
            command.add_argument(table, help="the folder in which these rows land")
        command.add_argument(
            "folder", help="the job's own folder, for its tables and checkpoint"
        )
        if option is not None:
            help_text, required, _ = _STREAM_OPTIONS[option]
            command.add_argument(f"--{option}", help=help_text, required=required)
        command.add_argument(
            "--output", help="write the result here as a plain table at the end"
        )
        command.add_argument(
            "--every", help='keep running, with a batch every "5 minutes" or so'
        )
        command.add_argument("--files-per-batch", type=int, default=1000)


def _get_database(spark: SparkSession, options: Namespace) -> Database:
    database = Database.from_environment(spark, options.url)
    if database is None:
        raise SystemExit("give --url or set FILMMART_JDBC_URL")
    return database


def _open_filtered_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse.open(spark, options.warehouse).sliced(options.where, options.genre)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
