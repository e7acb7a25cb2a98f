"""End-to-end pipeline from landed responses to dashboard files."""

import logging
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import SparkSession

from filmmart.jobs.export import export_dashboard
from filmmart.jobs.ingest import PARQUET_COPY, ingest
from filmmart.jobs.load import load
from filmmart.jobs.reporting import deliver_reports
from filmmart.sources.folders import exists, is_finished, mark_finished
from filmmart.sources.tables import get_table_path
from filmmart.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunFolders:
    """The output directory of each stage in a pipeline run."""

    lake: str
    warehouse: str
    reports: str
    dashboard: str


def run_all(spark: SparkSession, landing_dir: str, output_dir: str) -> RunFolders:
    """Run the ingest, load, report and export stages, each reading its upstream output.

    ``output_dir`` identifies the run. A failure aborts the run, and rerunning resumes from the
    failed stage. Use a new ``output_dir`` to process new responses.
    """
    run_dirs = RunFolders(
        *(f"{output_dir}/{stage.name}" for stage in fields(RunFolders))
    )
    open_warehouse = partial(Warehouse.open, spark, run_dirs.warehouse)
    genres_dir = (
        landing_dir if exists(spark, get_table_path(landing_dir, "genres")) else None
    )
    stages = {
        run_dirs.lake: lambda: ingest(spark, landing_dir, run_dirs.lake),
        run_dirs.warehouse: lambda: load(
            spark,
            f"{run_dirs.lake}/{PARQUET_COPY}",
            run_dirs.warehouse,
            genres_folder=genres_dir,
        ),
        run_dirs.reports: lambda: deliver_reports(open_warehouse(), run_dirs.reports),
        run_dirs.dashboard: lambda: export_dashboard(
            open_warehouse(), run_dirs.dashboard
        ),
    }
    for stage_dir, run_stage in stages.items():
        if is_finished(spark, stage_dir):
            log.info("%s is finished already", stage_dir)
        else:
            run_stage()
            mark_finished(spark, stage_dir)
    return run_dirs
