"""Build road router request URLs and parse its JSON responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions import ColumnOrName, as_column

# URL path and query string for each request type; the waypoints go between the two.
REQUEST_TEMPLATES = {
    "closed_tour": ("/trip/v1/driving/", "?source=first"),
    "open_route": (
        "/trip/v1/driving/",
        "?roundtrip=false&source=first&destination=last",
    ),
    "single_leg": ("/route/v1/driving/", "?overview=false"),
}

_TOTALS_SCHEMA = "distance: variant, duration: variant"
_RESULTS_SCHEMA = (
    f"array<struct<{_TOTALS_SCHEMA}, legs: array<struct<{_TOTALS_SCHEMA}>>>>"
)
# Only the response fields that are used downstream.
_RESPONSE_SCHEMA = f"code: variant, trips: {_RESULTS_SCHEMA}, routes: {_RESULTS_SCHEMA}, waypoints: array<struct<waypoint_index: variant>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def waypoints(*positions: ColumnOrName) -> Column:
    """Join ``lon,lat`` strings, or arrays of them, into a semicolon-separated waypoint list."""
    return F.concat_ws(";", *positions)


def build_route_url(
    request_type: str, waypoint_list: ColumnOrName, base_url: str = ""
) -> Column:
    path, query_string = REQUEST_TEMPLATES[request_type]
    return F.concat(
        F.lit(base_url.rstrip("/") + path), waypoint_list, F.lit(query_string)
    )


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse text as a variant, returning null unless it is exactly one complete JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an array
    with a sentinel, which must parse as the second element. The sentinel is a hash of the text, so the input cannot
    spoof it.

    JSON allows duplicate keys (the last value is used), but the variant parser rejects them unless a session-wide
    option is set. Rejected text therefore falls back to ``from_json``, which reads only the router response fields.
    """
    text = as_column(text)
    sentinel = F.hex(F.xxhash64(text))
    array_json = F.concat(F.lit("["), text, F.lit(',{"code":"'), sentinel, F.lit('"}]'))
    fallback = F.to_variant_object(
        F.from_json(
            array_json, f"array<struct<{_RESPONSE_SCHEMA}>>", _STRICT_JSON_OPTIONS
        )
    )
    parsed = F.when(
        text.rlike(r"^\s*\{"), F.coalesce(F.try_parse_json(array_json), fallback)
    )
    validated = F.filter(
        F.array(parsed),
        lambda value: F.try_variant_get(value, "$[1].code", "string") == sentinel,
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", "variant")


def get_json_number(
    variant: ColumnOrName, path: str, data_type: str = "double"
) -> Column:
    """Extract the number at ``path``. Returns null for strings and booleans, which a variant cast would coerce."""
    return F.to_json(F.try_variant_get(variant, path, "variant")).try_cast(data_type)


def get_json_numbers(
    variant: ColumnOrName, path: str, field: str, data_type: str = "double"
) -> Column:
    """Extract a numeric field from each element of the array at ``path``, with null where it is missing."""
    elements = F.try_variant_get(variant, path, "array<variant>")
    return F.transform(
        elements, lambda element: get_json_number(element, f"$.{field}", data_type)
    )
