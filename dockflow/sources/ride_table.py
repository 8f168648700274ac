"""A table of each ride's latest version, whose upsert cost scales with the delivery size rather than the table size.

Rides are partitioned by start week, and large weeks are bucketed by a hash of ``trip_id``. A week's bucket count
doubles as it grows, so updating a ride rewrites a bounded number of rows. Lookups of delivered ids are pruned in three
ways: by each week's id range, by hash bucket, and by each row group's Bloom filter. The last two work regardless of
how the ids are distributed.

Duplicate rides are rare. They are detected by id alone, so all other rides are shuffled only once, into their buckets.
"""

from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.trips import get_latest_versions
from dockflow.runtime import broadcast_if_small, materialize
from dockflow.sources.store import UNDATED_PARTITION, Store, Table

RIDES_PER_BUCKET = 1_000_000
# Maximum number of ids to push down to the Parquet reader, which checks them against the Bloom filters.
_PROBED_IDS = 10_000
# Maximum number of duplicate ride ids to broadcast. Larger sets use a shuffle join.
_BROADCAST_IDS = 2_000_000
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#trip_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#trip_id": "8",
    "parquet.bloom.filter.max.bytes": str(8 * 2**20),
    # Keep the rate low, since every probed id is another chance of a false positive.
    "parquet.bloom.filter.fpp#trip_id": "0.00001",
    "parquet.enable.dictionary#trip_id": "false",
}


@dataclass(frozen=True)
class _WeekMetadata:
    least_id: int
    greatest_id: int
    rides: int = 0
    buckets: int = 1


class RideTable:
    """Maintains ``table``, which is partitioned by ride week, during a single update of its store."""

    def __init__(
        self, store: Store, table: Table, bucket_rides: int = RIDES_PER_BUCKET
    ):
        if bucket_rides < 1:
            raise ValueError("a bucket must hold at least one ride")
        self._store = store
        self._table = table
        self._bucket_rides = bucket_rides
        stats_columns = dict.fromkeys(
            ("least_id", "greatest_id", "rides", "buckets"), "bigint"
        )
        self._summary = Table(
            f"{table.name}_weeks", {"week": "string", **stats_columns}
        )
        # One row per week, so this table is small enough to collect.
        self._weeks = {
            week: _WeekMetadata(*stats)
            for week, *stats in store.read(self._summary).collect()
        }
        if store.partitions(table) and not self._weeks:
            self._count(store.read(table).withColumn("change", F.lit(1)))

    def merge(self, delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Upsert rides that are new or newer than their stored version. Return the upserted and the replaced rows."""
        latest = _deduplicate_delivery(delivery.select(*self._table.columns))
        if not self._weeks:
            upserts, replaced = latest, latest.limit(0)
        else:
            existing = materialize(self.find(delivery))
            versions = broadcast_if_small(
                existing.selectExpr("trip_id AS held_id", "received_at AS held_at"),
                _BROADCAST_IDS,
            )
            is_stale = F.expr(
                "trip_id = held_id AND (received_at <= held_at OR received_at IS NULL)"
            )
            upserts = latest.join(versions, is_stale, "anti")
            updated_ids = upserts.select("trip_id").join(
                versions, F.expr("trip_id = held_id"), "semi"
            )
            replaced = materialize(
                existing.join(updated_ids, "trip_id", "semi").select(*upserts.columns)
            )
        self._count(
            upserts.withColumn("change", F.lit(1)).union(
                replaced.withColumn("change", F.lit(-1))
            )
        )
        table = self._bucketed()
        self._store.revise(
            table, upserts, table.partitions_of(replaced), select_ride_ids(replaced)
        )
        summary = pa.Table.from_pylist(
            [{"week": week, **asdict(stats)} for week, stats in self._weeks.items()]
        )
        self._store.replace(self._summary, self._store.spark.createDataFrame(summary))
        return upserts, replaced

    def find(self, lookup: DataFrame) -> DataFrame:
        """Return the stored rides whose ``trip_id`` is in ``lookup``. The input is evaluated more than once."""
        max_buckets = max((stats.buckets for stats in self._weeks.values()), default=1)
        trip_id = F.col("trip_id")
        in_range = (
            F.bool_or(trip_id.between(stats.least_id, stats.greatest_id))
            for stats in self._weeks.values()
        )
        id_count, hashes, *range_matches = lookup.agg(
            F.count(trip_id), F.collect_set(F.expr(_bucket_sql(max_buckets))), *in_range
        ).first()
        candidate_partitions = {
            _partition_name(week, id_hash % stats.buckets)
            for (week, stats), is_candidate in zip(self._weeks.items(), range_matches)
            if is_candidate
            for id_hash in hashes
        }
        stored = self._store.read(self._table, candidate_partitions)
        if not 0 < id_count <= _PROBED_IDS:
            matched_ids = select_ride_ids(
                stored.select("trip_id").join(lookup, "trip_id", "semi")
            )
            return stored.join(matched_ids, "trip_id", "semi").select(*stored.columns)
        ids = lookup.select("trip_id").dropna().toArrow()["trip_id"].to_pylist()
        return stored.filter(
            f"trip_id IN ({', '.join(f'{ride_id}L' for ride_id in ids)})"
        )

    def _count(self, changes: DataFrame) -> None:
        """Update each week's statistics and rebucket the weeks that exceed their bucket capacity."""
        totals = changes.groupBy(self._table.partition()).agg(
            F.min("trip_id"), F.max("trip_id"), F.sum("change")
        )
        partitions_to_split = set()
        for week, min_id, max_id, delta in totals.fillna(0).collect():
            previous = self._weeks.get(week, _WeekMetadata(min_id, max_id))
            num_rides = previous.rides + delta
            num_buckets = max(
                previous.buckets,
                1 << (max(num_rides - 1, 0) // self._bucket_rides).bit_length(),
            )
            self._weeks[week] = _WeekMetadata(
                min(previous.least_id, min_id),
                max(previous.greatest_id, max_id),
                num_rides,
                num_buckets,
            )
            if num_buckets > previous.buckets:
                partitions_to_split |= {
                    _partition_name(week, bucket) for bucket in range(previous.buckets)
                }
        if partitions_to_split := partitions_to_split & self._store.partitions(
            self._table
        ):
            self._store.replace(
                self._bucketed(),
                self._store.read(self._table, partitions_to_split),
                partitions_to_split,
            )

    def _bucketed(self) -> Table:
        """Return the table with its current bucket layout, using the SQL equivalent of ``_partition_name``."""
        week_sql = f"coalesce(string({self._table.period}), '{UNDATED_PARTITION}')"
        bucket_counts = "".join(
            f", '{week}', {stats.buckets}"
            for week, stats in self._weeks.items()
            if stats.buckets > 1
        )
        bucket_sql = _bucket_sql(
            f"coalesce(try_element_at(map('', 1{bucket_counts}), {week_sql}), 1)"
        )
        return replace(
            self._table,
            period=f"concat_ws('_', {week_sql}, nullif({bucket_sql}, 0))",
            options=_BLOOM_FILTER_OPTIONS,
        )


def select_ride_ids(rides: DataFrame) -> DataFrame:
    """Select ``trip_id`` as a join key for filtering a large table, broadcast if small enough to avoid a shuffle."""
    return broadcast_if_small(rides.select("trip_id"), _BROADCAST_IDS)


def _deduplicate_delivery(delivery: DataFrame) -> DataFrame:
    """Deduplicate a delivery with ``get_latest_versions`` for repeated reads. Unique rides are read from the source."""
    duplicate_ids = materialize(delivery.groupBy("trip_id").count().filter("count > 1"))
    if duplicate_ids.count() > _BROADCAST_IDS:
        return materialize(get_latest_versions(delivery))
    with_counts = delivery.join(F.broadcast(duplicate_ids), "trip_id", "left")
    is_unique = F.expr("count IS NULL AND trip_id IS NOT NULL")
    unique, duplicates = (
        with_counts.filter(predicate).select(*delivery.columns)
        for predicate in (is_unique, ~is_unique)
    )
    return unique.union(materialize(get_latest_versions(duplicates)))


def _bucket_sql(num_buckets: int | str) -> str:
    return f"pmod(xxhash64(trip_id), {num_buckets})"


def _partition_name(week: str, bucket: int) -> str:
    return f"{week}_{bucket}" if bucket else week
