"""Schemas for all input tables."""

from collections.abc import Mapping

RIDE_COLUMNS = {
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "start_station_id": "bigint",
    "start_station_name": "string",
    "start_station_latitude": "double",
    "start_station_longitude": "double",
    "end_station_id": "bigint",
    "end_station_name": "string",
    "end_station_latitude": "double",
    "end_station_longitude": "double",
}

# Composite key that identifies one van's shift.
SCHEDULE_COLUMNS = {"city_id": "bigint", "region": "int", "plan_date": "date"}

TABLE_SCHEMAS = {
    "trips": {
        "trip_id": "bigint",
        "city_id": "bigint",
        "received_at": "timestamp_ntz",
        **RIDE_COLUMNS,
    },
    "trip_files": {
        "file_id": "bigint",
        "city_id": "bigint",
        "file_name": "string",
        "csv_text": "string",
    },
    "cities": {
        "city_id": "bigint",
        "depot_id": "bigint",
        "depot_latitude": "double",
        "depot_longitude": "double",
    },
    "stations": {
        "coordinates": "string",
        "station_id": "bigint",
        "station_name": "string",
        "trip_count": "bigint",
        "city_id": "bigint",
    },
    "station_regions": {"station_id": "bigint", "region": "int"},
    "van_stops": {
        "stop_id": "bigint",
        **SCHEDULE_COLUMNS,
        "station_id": "bigint",
        "t": "int",
    },
    "stop_files": {"file_id": "bigint", **SCHEDULE_COLUMNS, "csv_text": "string"},
    "road_legs": {
        "from_id": "bigint",
        "to_id": "bigint",
        "distance_m": "double",
        "duration_s": "double",
    },
    "router_responses": {
        "response_id": "bigint",
        "kind": "string",
        **SCHEDULE_COLUMNS,
        "t": "int",
        "station_ids": "array<bigint>",
        "a_id": "bigint",
        "b_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "fuel_prices": {"price_date": "date", "price_per_litre": "double"},
    "station_docks": {"station_id": "bigint", "docks": "int"},
    "vans": {
        "van_id": "bigint",
        "city_id": "bigint",
        "region": "int",
        "capacity": "int",
        "first_hour": "int",
        "last_hour": "int",
    },
}

# Only live feeds have these columns; a plain ride export is enough for jobs that don't track deliveries.
DELIVERY_COLUMNS = ("trip_id", "received_at")


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
