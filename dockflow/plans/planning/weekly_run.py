"""Weekly planning run that generates both model inputs and the crew route reports in a single command."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.defaults import FUEL_PRICE
from dockflow.functions.clock import in_week
from dockflow.operators.documents import route_report_documents
from dockflow.operators.ordered_text import OrderedText
from dockflow.operators.periods import Period
from dockflow.operators.regions import NO_REGION
from dockflow.operators.shifts import validate_fuel_price
from dockflow.plans.demand import exports
from dockflow.plans.routing import vans
from dockflow.runtime import resolve_output_folder, run_together
from dockflow.sources import filesystem
from dockflow.sources.documents import DocumentSet
from dockflow.sources.sinks import Scope
from dockflow.sources.store import Store, Table
from dockflow.sources.tables import DataSource, load, resolve_table_path

# Maps each job name to its output document set and input tables.
JOBS = {
    "station_flow": (exports.STATION_FLOW, ("trips",)),
    "regional_demand": (exports.REGIONAL_DEMAND, ("trips", "station_regions")),
    "van_routes": (vans.ROUTE_REPORTS, ("van_stops", "stations", "router_responses")),
}

MANIFEST = Table(
    "documents",
    {
        "job": "string",
        "city_id": "bigint",
        "period_start": "date",
        "region": "int",
        "items": "bigint",
        "location": "string",
    },
)


@dataclass(frozen=True)
class _RunOptions:
    fuel_price: float
    week: int | None
    year: int | None
    region: int | None

    def __post_init__(self) -> None:
        validate_fuel_price(self.fuel_price)
        Period(self.week, self.year)
        if not isinstance(self.region, int | None):
            raise ValueError("the region must be a whole number")

    def one_region(self, document_set: DocumentSet) -> bool:
        return self.region is not None and "region" in document_set.keys

    def covers(self, document_set: DocumentSet) -> Column:
        """Return a predicate matching the manifest rows within this run's period and region."""
        in_period = (
            F.lit(True)
            if self.week is None
            else in_week("period_start", self.week, self.year)
        )
        return (
            in_period & (F.col("region") == self.region)
            if self.one_region(document_set)
            else in_period
        )


def weekly_planning_run(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    jobs: Sequence[str] = tuple(JOBS),
    fuel_price: float = FUEL_PRICE,
    week: int | None = None,
    year: int | None = None,
    region: int | None = None,
) -> DataFrame:
    """Write the flow export, demand export and route reports, and return a manifest of document locations.

    Arguments and inputs are validated before anything is written. Jobs run concurrently, and each is checkpointed
    under ``record`` once its documents are written. A rerun with the same options and inputs skips the
    completed jobs.
    """
    options, jobs = _RunOptions(fuel_price, week, year, region), list(
        dict.fromkeys(jobs)
    )
    if not jobs or not set(jobs) <= set(JOBS):
        raise ValueError(f"jobs must be among {', '.join(JOBS)}, not {jobs}")
    input_tables = sorted({table for job in jobs for table in JOBS[job][1]})
    fingerprints = run_together(
        spark,
        *(
            partial(_validate_and_fingerprint, spark, data, table)
            for table in input_tables
        ),
    )
    run_job = partial(
        _run_job,
        spark,
        data,
        resolve_output_folder(spark, output),
        options,
        dict(zip(input_tables, fingerprints)),
    )
    return reduce(
        DataFrame.union, run_together(spark, *(partial(run_job, job) for job in jobs))
    )


def _run_job(
    spark: SparkSession,
    data: DataSource,
    folder: str,
    options: _RunOptions,
    fingerprints: dict[str, str],
    job: str,
) -> DataFrame:
    """Write a job's documents unless its checkpoint is up to date, and return their manifest rows."""
    document_set, input_tables = JOBS[job]
    checkpoint = Store(spark, f"{folder}/record/{job}")
    version = json.dumps(
        {**asdict(options), **{table: fingerprints[table] for table in input_tables}}
    )
    if not checkpoint.has_applied(job, version):
        documents = _build_documents(spark, data, job, options).stored()
        document_set.replace(
            documents,
            folder,
            Scope(options.week, options.year, {"region": options.region}),
        )
        with checkpoint.update(job, version):
            out_of_scope_rows = checkpoint.read(MANIFEST).filter(
                ~options.covers(document_set)
            )
            checkpoint.replace(
                MANIFEST,
                out_of_scope_rows.union(
                    _build_manifest_rows(documents, job, document_set, folder)
                ),
            )
    return checkpoint.read(MANIFEST).filter(options.covers(document_set))


def _validate_and_fingerprint(spark: SparkSession, data: DataSource, table: str) -> str:
    """Validate that an input table is readable, and return its path with a fingerprint of its files."""
    load(spark, data, table)
    path = resolve_table_path(spark, data, table)
    return f"{path} {filesystem.fingerprint(spark, path)}"


def _build_documents(
    spark: SparkSession, data: DataSource, job: str, options: _RunOptions
) -> OrderedText:
    if job == "station_flow":
        return exports.station_flow_documents(spark, data, options.week, options.year)
    if job == "regional_demand":
        return exports.regional_demand_documents(
            spark, data, options.week, options.year, options.region
        )
    return route_report_documents(
        vans.load_hourly_routes(spark, data, **asdict(options))
    )


def _build_manifest_rows(
    documents: OrderedText, job: str, document_set: DocumentSet, folder: str
) -> DataFrame:
    region = "region" if "region" in document_set.keys else F.lit(NO_REGION)
    item_count = (
        F.max("working_hours")
        if job == "van_routes"
        else F.count_distinct("station_id")
    )
    counts = documents.rows.groupBy(*documents.by).agg(item_count.alias("items"))
    return counts.select(
        F.lit(job),
        "city_id",
        document_set.keys[0],
        region,
        "items",
        document_set.location(folder),
    )
