"""Transformations for stored road router responses. Bodies are parsed in the JVM and dropped before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.router import (
    get_json_number,
    get_json_numbers,
    parse_json_object,
)
from dockflow.operators import SCHEDULE_HOUR_KEYS
from dockflow.operators.ranking import first_per_group, collect_ordered_arrays
from dockflow.operators.shifts import with_tour_units
from dockflow.operators.trips import filter_not_null

_REQUEST_KEYS = ("kind", *SCHEDULE_HOUR_KEYS, "a_id", "b_id")

_STATUS_EXPR = """
    CASE WHEN body IS NULL OR body = '' THEN 'no_body'
         WHEN json IS NULL THEN 'invalid'
         WHEN code IS DISTINCT FROM 'Ok' THEN 'error'
         WHEN distance_m IS NULL OR duration_s IS NULL THEN 'no_route'
         ELSE 'ok' END
"""


def _with_parsed_json(responses: DataFrame) -> DataFrame:
    # Predicate pushdown inlines an expression into every filter on it. A generator blocks that, so this parses once.
    parsed = responses.withColumn("json", F.explode(F.array(parse_json_object("body"))))
    return parsed.withColumn("code", F.try_variant_get("json", "$.code", "string"))


def parse_responses(
    responses: DataFrame, result_fields: Sequence[str] = ("trips", "routes")
) -> DataFrame:
    """Parse each body and add ``status``, ``code``, route totals, leg metrics and each waypoint's visit position.

    Metrics come from the first element of the first non-empty array in ``result_fields``. The router
    returns tours under ``trips`` and single legs under ``routes``.
    """
    result = F.coalesce(
        *(
            F.try_variant_get("json", f"$.{name}[0]", "variant")
            for name in result_fields
        )
    )
    return (
        _with_parsed_json(responses)
        .withColumns(
            {
                "distance_m": get_json_number(result, "$.distance"),
                "duration_s": get_json_number(result, "$.duration"),
                "leg_metres": get_json_numbers(result, "$.legs", "distance"),
                "leg_seconds": get_json_numbers(result, "$.legs", "duration"),
                "visit_positions": get_json_numbers(
                    "json", "$.waypoints", "waypoint_index", "int"
                ),
            }
        )
        .withColumn("status", F.expr(_STATUS_EXPR))
        .drop("json")
    )


def parse_responses_by_kind(responses: DataFrame, kind: str) -> DataFrame:
    """Parse the responses of one kind (``hourly``, ``pair`` or ``leg``), including failures."""
    return parse_responses(
        responses.filter(F.col("kind") == kind),
        ["routes" if kind == "leg" else "trips"],
    )


def get_latest_successful(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest successful response for each request, ignoring any later failures."""
    return first_per_group(
        filter_not_null(parsed, *keys).filter("status = 'ok'"),
        keys,
        [F.desc("response_id")],
    )


def get_latest_hourly_responses(responses: DataFrame) -> DataFrame:
    """Return the latest successful response for each scheduled hour."""
    return get_latest_successful(
        parse_responses_by_kind(responses, "hourly"), SCHEDULE_HOUR_KEYS
    ).select(
        "response_id",
        *SCHEDULE_HOUR_KEYS,
        "station_ids",
        "distance_m",
        "duration_s",
        "leg_metres",
        "leg_seconds",
        "visit_positions",
    )


def extract_visits(hourly_responses: DataFrame) -> DataFrame:
    """Explode responses into one row per station, with its visit number, inbound leg distance and elapsed time.

    Waypoints are returned in request order, depot first, and each carries its position in the route.
    """
    has_legs = "visit_no BETWEEN 1 AND size(leg_seconds)"
    elapsed_expr = """
        aggregate(slice(leg_seconds, 1, visit_no), CAST(0 AS decimal(30, 9)),
                  (total, leg) -> try_cast(total + try_cast(leg AS decimal(24, 9)) AS decimal(30, 9)))
    """
    return (
        hourly_responses.selectExpr(
            "*", "posexplode(station_ids) AS (index, station_id)"
        )
        .selectExpr(
            "*", "index + 1 AS list_no", "get(visit_positions, index + 1) AS visit_no"
        )
        .selectExpr(
            "response_id",
            "list_no",
            *SCHEDULE_HOUR_KEYS,
            "visit_no",
            "station_id",
            f"if({has_legs}, get(leg_metres, visit_no - 1), NULL) AS leg_m",
            f"if({has_legs}, double({elapsed_expr}), NULL) AS elapsed_s",
        )
    )


def extract_routes(hourly_responses: DataFrame, station_names: DataFrame) -> DataFrame:
    """Return each response's totals and ``itinerary``: its known station names in visit order, pipe-delimited.

    Null visit numbers sort last. Totals are carried on the visit rows so ``hourly_responses`` is scanned only once.
    """
    total_cols = ("distance_m", "duration_s")
    visits = (
        hourly_responses.selectExpr(
            "*", "posexplode_outer(station_ids) AS (list_no, station_id)"
        )
        .selectExpr(
            "*",
            "get(visit_positions, list_no + 1) AS visit_no",
            "visit_no IS NULL AS unplaced",
        )
        .join(station_names, "station_id", "left")
    )
    routes = collect_ordered_arrays(
        visits,
        SCHEDULE_HOUR_KEYS,
        ["unplaced", "visit_no", "list_no"],
        ["station_name", *total_cols],
    )
    itinerary_expr = "array_join(station_name, '|') AS itinerary"
    return routes.selectExpr(
        *SCHEDULE_HOUR_KEYS,
        *(f"{name}[0] AS {name}" for name in total_cols),
        itinerary_expr,
    )


def pair_tour_results(parsed: DataFrame) -> DataFrame:
    """Project successful pair responses onto the pair-tour results schema."""
    return with_tour_units(parsed.filter("status = 'ok'")).selectExpr(
        "response_id",
        "date(received_at) AS run_date",
        "city_id",
        "a_id",
        "b_id",
        "double(km) AS km",
        "double(minutes) AS minutes",
        "get(visit_positions, 1) AS a_position",
        "get(visit_positions, 2) AS b_position",
    )


def build_retry_report(responses: DataFrame) -> DataFrame:
    """Count the requests per city and kind that succeeded on the first attempt, after retries or never."""
    has_tour, has_leg = (
        F.isnotnull(
            get_json_number("json", f"$.{name}[0].distance")
            + get_json_number("json", f"$.{name}[0].duration")
        )
        for name in ("trips", "routes")
    )
    requests = (
        _with_parsed_json(responses)
        .withColumn("good", F.expr("code = 'Ok'") & (has_tour | has_leg))
        .groupBy(*_REQUEST_KEYS)
        .agg(
            F.expr("count(*) AS tries"),
            F.expr("min(response_id) AS first_id"),
            F.expr("min(response_id) FILTER (WHERE good) AS first_good_id"),
        )
    )
    return requests.groupBy("city_id", "kind").agg(
        F.expr("count(*) AS requests"),
        F.expr("sum(tries) AS attempts"),
        F.expr("count_if(first_good_id = first_id) AS first_try"),
        F.expr("count_if(first_good_id > first_id) AS recovered"),
        F.expr("count_if(first_good_id IS NULL) AS unanswered"),
        F.expr("max(tries) AS most_attempts"),
    )


def summarize_pair_attempts(responses: DataFrame) -> DataFrame:
    """Count the attempts for each unordered station pair and flag whether any succeeded."""
    return (
        filter_not_null(parse_responses_by_kind(responses, "pair"), "a_id", "b_id")
        .selectExpr(
            "least(a_id, b_id) AS a_id", "greatest(a_id, b_id) AS b_id", "status"
        )
        .groupBy("a_id", "b_id")
        .agg(F.expr("count(*) AS attempts"), F.expr("bool_or(status = 'ok') AS done"))
    )
