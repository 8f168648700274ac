"""Streaming jobs that process road router responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import SCHEDULE_HOUR_KEYS
from dockflow.operators.answers import pair_tour_results, parse_responses_by_kind
from dockflow.operators.stops import filter_hour_range
from dockflow.runtime import resolve_output_folder
from dockflow.sources.schemas import SCHEDULE_COLUMNS
from dockflow.sources.store import Store, Table
from dockflow.sources.tables import DataSource
from dockflow.streaming.runner import AVAILABLE_NOW, Pace, run_stream

READINESS = Table(
    "status",
    {
        **SCHEDULE_COLUMNS,
        "t": "int",
        "stops": "bigint",
        "attempts": "bigint",
        "ready_at": "timestamp_ntz",
        "status": "string",
    },
    "plan_date",
)

_STATUS_SQL = "CASE WHEN ready_at IS NOT NULL THEN 'ready' WHEN attempts > 0 THEN 'failed' ELSE 'waiting' END"


def stream_pair_tour_results(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append successful pair-tour responses to CSV partitioned by date received, and write failures separately.

    Spark's file sink logs the files of each batch, so a restart neither loses nor duplicates rows.
    """
    responses = parse_responses_by_kind(
        pace.follow(spark, data, "router_responses"), "pair"
    )
    results = pair_tour_results(responses)
    failures = responses.filter("status != 'ok'").select(
        "response_id", "city_id", "a_id", "b_id", "status", "body"
    )
    folder = f"{resolve_output_folder(spark, output)}/pair_tour_results"
    results_writer = results.writeStream.partitionBy("run_date")
    pace.run(
        folder,
        results=results_writer.format("csv").options(
            path=f"{folder}/results", header=True
        ),
        failures=failures.writeStream.format("json").option(
            "path", f"{folder}/failures"
        ),
    )
    # Partition discovery appends run_date after the data columns.
    read_schema = results.drop("run_date").schema.add("run_date", "date")
    return spark.read.csv(f"{folder}/results", read_schema, header=True).select(
        *results.columns
    )


def stream_route_readiness(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track which scheduled hours have a route ready, as stops and router responses arrive in any order.

    The two streams are unioned and aggregated rather than joined. An hour whose responses arrive first is stored
    with zero stops until its stops arrive.
    """
    stops = filter_hour_range(pace.follow(spark, data, "van_stops")).selectExpr(
        *SCHEDULE_HOUR_KEYS, "1 AS stops", "0 AS attempts"
    )
    responses = parse_responses_by_kind(
        pace.follow(spark, data, "router_responses"), "hourly"
    ).selectExpr(
        *SCHEDULE_HOUR_KEYS,
        "0 AS stops",
        "1 AS attempts",
        "if(status = 'ok', received_at, NULL) AS ready_at",
    )

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("stops", "attempts"))
        totals = df.groupBy(*SCHEDULE_HOUR_KEYS).agg(
            *sum_exprs, F.min("ready_at").alias("ready_at")
        )
        return totals.withColumn("status", F.expr(_STATUS_SQL))

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        store.combine(READINESS, aggregate_by_hour(batch_df), aggregate_by_hour)

    events = stops.unionByName(responses, allowMissingColumns=True)
    return (
        run_stream("route_readiness", events, merge_batch, output, pace)
        .read(READINESS)
        .filter("stops > 0")
    )
