"""Test helpers for building small input tables and comparing results."""

import math
import os
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dockflow.plans.sql import load_equivalent_sql, inline_shared_views
from dockflow.runtime import get_shared_folder
from dockflow.sources import filesystem
from dockflow.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def write_tables(folder: Path, part: str = "0", **tables: Iterable[Mapping]) -> str:
    """Write one Parquet part file to each named table under ``folder``. Omitted columns are null."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in TABLE_SCHEMAS[name].items()
            }
        )
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            folder / f"{name}.parquet" / f"{part}.parquet",
        )
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _to_sorted_tuples(records(df.select(*columns) if columns else df))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the plan and count the rows output by its file scans. The plan must have no shuffles."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    scans = plan.collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def count_shuffled_rows(df: DataFrame) -> list[tuple[str, int]]:
    """Execute the plan and return each shuffle's partitioning and row count. Adaptive execution must be disabled."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    nodes = [plan]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return [
        (
            node.outputPartitioning().toString(),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def measure_peak_memory(df: DataFrame) -> int:
    """Poll execution memory while computing ``df`` and return the peak observed increase in bytes."""
    memory_manager = (
        df.sparkSession._jvm.org.apache.spark.SparkEnv.get().memoryManager()
    )
    baseline = peak = memory_manager.executionMemoryUsed()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(df.write.format("noop").mode("overwrite").save)
        while not wait([future], timeout=0.01).done:
            peak = max(peak, memory_manager.executionMemoryUsed())
    future.result()
    return peak - baseline


def measure_scratch_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Poll for new shuffle, cache and shared files while ``action`` runs and return their total size in bytes."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    roots = [get_shared_folder(spark).removeprefix("file:"), *local_dirs]

    def list_files() -> set[str]:
        return {
            f"{folder}/{name}"
            for root in roots
            for folder, _, names in os.walk(root)
            for name in names
        }

    existing_files = list_files()
    sizes = {}
    is_done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not is_done:
            is_done = bool(wait([future], timeout=0.2).done)
            for path in list_files() - existing_files:
                # Count each file under its final name, skipping any that disappeared after the listing.
                if (
                    "temp" not in path.rpartition("/")[2]
                    and "_temporary" not in path
                    and "-attempt-" not in path
                ):
                    with suppress(FileNotFoundError):
                        sizes[path.partition(".data.")[0].removesuffix(".data")] = (
                            os.path.getsize(path)
                        )
    future.result()
    return sum(sizes.values())


def _run_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir: str, statement: str) -> list[dict]:
    """Run DuckDB SQL over the tables and the shared views."""
    return _run_duckdb(data_dir, inline_shared_views(statement)).to_pylist()


def assert_matches_sql(actual: pa.Table, job, data_dir: str) -> None:
    expected = _run_duckdb(data_dir, load_equivalent_sql(job))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    for found, wanted in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected)):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"found {found}, wanted {wanted}"
    assert len(actual) == len(expected)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _to_sorted_tuples(rows: list[dict]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(row.values()) for row in rows), key=sort_key)


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def read_folder_text(folder: Path) -> str:
    """Concatenate the contents of the data files in ``folder``, ordered by file name."""
    return "".join(path.read_text("utf-8") for path in sorted(folder.glob("[!._]*")))


def list_data_files(folder: Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of every data file under ``folder``."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in folder.rglob("[!._]*")
        if path.is_file()
    }


def haversine_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(haversine)))


@contextmanager
def stop_at(commit: int) -> Iterator[None]:
    """Fail the enclosed job at the given commit (1-based), after the data is written but before it is committed."""
    commit_numbers = iter(range(1, sys.maxsize))
    create_text = filesystem.create_text

    def create_or_fail(*args):
        if next(commit_numbers) == commit:
            raise OSError("stopped by the test")
        create_text(*args)

    with patch.object(filesystem, "create_text", create_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
