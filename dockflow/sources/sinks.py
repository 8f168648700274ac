"""Writers for the output tables consumed by users, the optimiser and the router.

Writers never clear the target folder. Spark stages the new files and then swaps in the written partitions,
so a rerun overwrites only its own week, period or run date and a failed run changes nothing.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.periods import Period
from dockflow.runtime import resolve_output_folder
from dockflow.sources import filesystem

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Date partition keys, mapped to the number of days from that date to check against the requested period.
_DAYS_BY_PARTITION_KEY = {"week_start": 7, "plan_date": 1, "period_start": 1}
_MAX_CONCURRENT_LISTINGS = 16


@dataclass(frozen=True)
class Scope:
    """The output partitions that a run overwrites, even if it produces no rows for them.

    Defined by a week or day, as in ``Period``, and by values of other partition keys. None matches any value.
    """

    week: int | None = None
    year: int | None = None
    values: Mapping[str, object] = field(default_factory=dict)
    day: int | None = None
    month: int | None = None

    def covers(self, key: str, value: str) -> bool:
        if key in _DAYS_BY_PARTITION_KEY and self.values.get(key) is None:
            period = Period(self.week, self.year, self.day, self.month)
            start_date = date.fromisoformat(value)
            return any(
                period.holds(start_date + timedelta(n))
                for n in range(_DAYS_BY_PARTITION_KEY[key])
            )
        return self.values.get(key) is None or str(self.values[key]) == value

    def partitions(
        self, spark: SparkSession, path: str, keys: Sequence[str]
    ) -> dict[str, dict[str, str]]:
        """Map each existing ``key=value`` folder in scope to its partition values. Other folders aren't traversed."""
        matched = {path: {}}
        for key in keys:
            names = _glob_in_parallel(
                spark, matched, filesystem.names_matching, f"{key}=*"
            )
            matched = {
                f"{folder}/{name}": {**values, key: name.removeprefix(f"{key}=")}
                for folder, values in matched.items()
                for name in names[folder]
                if self.covers(key, name.removeprefix(f"{key}="))
            }
        return matched


FULL_SCOPE = Scope()


def _glob_in_parallel[T](
    spark: SparkSession,
    folders: Collection[str],
    glob_fn: Callable[..., T],
    pattern: str,
) -> dict[str, T]:
    """Glob several folders concurrently, because listing a remote file system is I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
        map_fn = pool.map if len(folders) > 1 else map
        return dict(
            zip(
                folders,
                map_fn(lambda folder: glob_fn(spark, f"{folder}/{pattern}"), folders),
            )
        )


def partition_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite. An unpartitioned write fails if the path exists."""
    if not partition_by:
        return df.write.mode("errorifexists")
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    header: bool = True,
) -> None:
    """Write CSV, preserving string values exactly. Without ``partition_by`` the path must not exist.

    ``sort_by`` sorts the rows within each task. If ``df`` is range-partitioned on those columns, each output
    partition is sorted when read in file name order, and several tables can reuse the same partitioning.
    """
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    partition_writer(df, partition_by).options(**_CSV_OPTIONS).csv(path, header=header)


@contextmanager
def replacing(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    scope: Scope,
    line_if_empty: str,
) -> Iterator[None]:
    """After the wrapped write, truncate the stale partitions in ``scope`` for which it had no rows."""
    in_scope = scope.partitions(spark, path, keys)
    before = _glob_in_parallel(spark, in_scope, filesystem.last_name_matching, "part-*")
    yield
    after = _glob_in_parallel(spark, in_scope, filesystem.last_name_matching, "part-*")
    stale = [
        values for folder, values in in_scope.items() if after[folder] == before[folder]
    ]
    partition_spec = {
        key: str(scope.values[key]) for key in keys if scope.values.get(key) is not None
    }
    if len(partition_spec) == len(keys) and not scope.partitions(spark, path, keys):
        stale.append(partition_spec)
    if stale:
        placeholder_df = spark.createDataFrame(pa.Table.from_pylist(stale)).withColumn(
            "line", F.lit(line_if_empty)
        )
        partition_writer(placeholder_df, keys).text(path)


def overwrite_csv(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    scope: Scope,
    sort_by: Sequence[str] = (),
) -> None:
    """Write CSV with a header, partitioned by ``keys``, overwriting every partition in ``scope``."""
    with replacing(
        df.sparkSession, path, keys, scope, ",".join(df.drop(*keys).columns)
    ):
        write_csv(df, path, keys, sort_by)


@dataclass(frozen=True)
class RunOutput:
    """The result tables of one run, each under ``FOLDER/NAME/run_date=DATE``. Earlier run dates are retained."""

    spark: SparkSession
    folder: str
    run_date: date
    keys: tuple[str, ...] = ("run_date",)
    scope: Scope = FULL_SCOPE

    @classmethod
    def at(
        cls, spark: SparkSession, output: str | None, run_date: date | None = None
    ) -> "RunOutput":
        return cls(
            spark, resolve_output_folder(spark, output), run_date or date.today()
        )

    def narrowed(self, scope: Scope, *keys: str) -> "RunOutput":
        """Also partition by the keys the run can be filtered on, preserving other results for the same run date."""
        return replace(self, keys=(*self.keys, *keys), scope=scope)

    def selected(self, **options: int | None) -> "RunOutput":
        """Add a ``selection`` partition named after the given options, preserving other selections."""
        selection = (
            "-".join(
                f"{key}{value}" for key, value in options.items() if value is not None
            )
            or "all"
        )
        return self.narrowed(Scope(values={"selection": selection}), "selection")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}/run_date={self.run_date}"

    def csv(
        self, name: str, df: DataFrame, sort_by: Sequence[str] = (), header: bool = True
    ) -> None:
        with self._replacing(
            name, ",".join(df.drop(*self.keys).columns) if header else ""
        ) as table_path:
            write_csv(self._keyed(df), table_path, self.keys, sort_by, header)

    def json(self, name: str, df: DataFrame) -> None:
        """Write JSON Lines, for rows that contain arrays or multiline strings."""
        with self._replacing(name, "") as table_path:
            partition_writer(self._keyed(df), self.keys).json(
                table_path, ignoreNullFields=False
            )

    @contextmanager
    def _replacing(self, name: str, line_if_empty: str) -> Iterator[str]:
        table_path = f"{self.folder}/{name}"
        with replacing(
            self.spark,
            table_path,
            self.keys,
            replace(self.scope, values=self._values()),
            line_if_empty,
        ):
            yield table_path

    def _values(self) -> dict[str, object]:
        return {**self.scope.values, "run_date": self.run_date}

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add the run-level partition columns as literals."""
        return df.withColumns(
            {
                key: F.lit(str(self._values()[key]))
                for key in self.keys
                if key not in df.columns
            }
        )
