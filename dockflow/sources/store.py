"""Incrementally updated Parquet tables, with a commit log of the source versions applied to them.

An update writes the changed partitions to new folders and then adds one small commit file that lists the
current folders of every table. Readers use the latest commit, so an interrupted job leaves the previous
snapshot readable, and multi-table updates become visible atomically. A store supports one writer at a
time. A long-running writer deletes the folders it wrote itself once no retained snapshot references them.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.runtime import materialize
from dockflow.sources import filesystem
from dockflow.sources.schemas import to_ddl

# Default partition for null partition values and for unpartitioned tables.
UNDATED_PARTITION = "undated"
MAX_FOLDERS_PER_PARTITION = 100
# A snapshot stays readable until this many newer ones have been committed.
READABLE_STATES = 20


@dataclass(frozen=True)
class Table:
    """A table definition. ``period`` is SQL for a row's day, week or month, which bounds the partition count.

    ``options`` are passed to the Parquet writer.
    """

    name: str
    columns: dict[str, str]
    period: str = "NULL"
    options: dict[str, str] = field(default_factory=dict)

    def partition(self) -> Column:
        return F.expr(
            f"coalesce(CAST({self.period} AS STRING), '{UNDATED_PARTITION}') AS period"
        )

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Cast rows and rebalance by partition, so a small partition gets one file and a large one many tasks."""
        typed_df = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )
        return typed_df.select("*", self.partition()).hint("rebalance", "period")

    def partitions_of(self, rows: DataFrame) -> set[str]:
        return {
            row.period for row in rows.select(self.partition()).distinct().collect()
        }


class Store:
    """The tables under one root folder, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, str(root)
        self._own_paths: set[str] = set()
        self._recent_paths: deque[set[str]] = deque(maxlen=READABLE_STATES)
        self._open_last_commit()

    def has_applied(self, source: str, version: str) -> bool:
        return self._applied.get(source) == version

    def applied(self) -> dict[str, str]:
        """Return the last version applied from each source."""
        return dict(self._applied)

    def partitions(self, table: Table) -> set[str]:
        return set(self._folders.get(table.name, {}))

    def paths(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's data folders in the current snapshot."""
        return [
            f"{self.root}/{table.name}/{folder}/period={partition}"
            for partition, folders in self._folders.get(table.name, {}).items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def unused_paths(self, table: Table) -> list[str]:
        """Return folders left by old snapshots and aborted updates. They are safe to delete while no job runs."""
        table_path = f"{self.root}/{table.name}"
        all_paths = {
            f"{table_path}/{folder}/{partition}"
            for folder in filesystem.names_matching(self.spark, f"{table_path}/*")
            for partition in filesystem.names_matching(
                self.spark, f"{table_path}/{folder}/period=*"
            )
        }
        return sorted(all_paths - set(self.paths(table)))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        paths = self.paths(table, partitions)
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in table.columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        return (
            self.spark.read.schema(to_ddl(table.columns))
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    @contextmanager
    def update(self, source: str, version: str) -> Iterator[None]:
        """Atomically commit the changes made in the block, recording that ``source`` is at ``version``."""
        try:
            yield
            self._applied[source] = version
            manifest = json.dumps(
                {"applied": self._applied, "folders": self._folders},
                indent=1,
                sort_keys=True,
            )
            filesystem.create_text(
                self.spark, self._commit_path(self._commits + 1), manifest
            )
            self._commits += 1
        except BaseException:
            self._open_last_commit()
            raise
        self._reclaim()

    def append(self, table: Table, rows: DataFrame) -> None:
        self.revise(table, rows)

    def revise(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[str] = (),
        delete_keys: DataFrame | None = None,
    ) -> None:
        """Insert ``rows`` and delete existing rows matching ``delete_keys``, which must all be in ``partitions``.

        Only those partitions are rewritten, without a shuffle. Any partition fragmented by many updates is also
        compacted into one folder.
        """
        current = self._folders.get(table.name, {})
        to_rewrite = {
            *partitions,
            *(
                name
                for name, folders in current.items()
                if len(folders) >= MAX_FOLDERS_PER_PARTITION
            ),
        }
        retained_df = self.read(table, to_rewrite)
        if delete_keys is not None:
            retained_df = retained_df.join(
                delete_keys, delete_keys.columns, "left_anti"
            )
        self._write(
            table,
            table.laid_out(rows).union(
                retained_df.select(*table.columns, table.partition())
            ),
            to_rewrite,
        )

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``."""
        self._write(table, table.laid_out(rows), partitions)

    def combine(
        self, table: Table, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        """Merge ``rows`` into their partitions using ``merge_fn``, and return the affected partition names."""
        rows = materialize(rows.select(*table.columns))
        affected_partitions = table.partitions_of(rows)
        self.replace(
            table,
            merge_fn(self.read(table, affected_partitions).union(rows)),
            affected_partitions,
        )
        return affected_partitions

    def replace_matching(self, table: Table, keys: DataFrame, rows: DataFrame) -> None:
        """Delete existing rows matching ``keys`` from any partition, and insert ``rows``."""
        matched_df = self.read(table).join(keys, keys.columns, "left_semi")
        self.revise(
            table,
            rows,
            table.partitions_of(matched_df) if self.partitions(table) else (),
            keys,
        )

    def _write(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None
    ) -> None:
        folder = f"{self._commits + 1:010d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{table.name}/{folder}"
        rows.write.options(**table.options).partitionBy("period").parquet(path)
        existing = {} if partitions is None else self._folders.get(table.name, {})
        folders = {
            partition: list(names)
            for partition, names in existing.items()
            if partition not in partitions
        }
        for name in filesystem.names_matching(self.spark, f"{path}/period=*"):
            folders.setdefault(name.removeprefix("period="), []).append(folder)
            self._own_paths.add(f"{path}/{name}")
        self._folders[table.name] = folders

    def _reclaim(self) -> None:
        self._recent_paths.append(
            {path for name in self._folders for path in self.paths(Table(name, {}))}
        )
        for path in self._own_paths.difference(*self._recent_paths):
            fs, fs_path = filesystem.locate(self.spark, path)
            fs.delete(fs_path, True)
            self._own_paths.remove(path)

    def _commit_path(self, commit_id: int) -> str:
        return f"{self.root}/commits/{commit_id:010d}.json"

    def _open_last_commit(self) -> None:
        last_commit = filesystem.last_name_matching(
            self.spark, f"{self.root}/commits/*.json"
        )
        self._commits = int(last_commit.removesuffix(".json")) if last_commit else 0
        manifest = (
            json.loads(
                filesystem.read_text(self.spark, self._commit_path(self._commits))
            )
            if last_commit
            else {}
        )
        self._applied: dict[str, str] = manifest.get("applied", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})
