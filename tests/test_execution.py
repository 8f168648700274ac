"""Tests for physical query plans and the location of intermediate results."""

import importlib
import pkgutil
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import dockflow
from dockflow import runtime
from dockflow.catalog import JOBS
from dockflow.operators.groups import WHOLE_GROUP_LIMIT_SETTING
from dockflow.operators.ranking import with_row_numbers
from dockflow.plans.demand import flow
from dockflow.plans.popularity.counts import top_hotspots
from dockflow.plans.routing import roads, router
from tests.support import read_table_rows, collect_tuples, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_net_flow_uses_one_pruned_scan_and_one_shuffle(spark, sample, plan_of):
    net_flow_df = flow.hourly_net_flow(spark, sample, week=2, year=2021)
    assert (
        plan_of(net_flow_df).count("FileScan"),
        plan_of(net_flow_df).count("Exchange"),
    ) == (1, 1)
    formatted_plan = plan_of(net_flow_df, "formatted")
    assert "GreaterThanOrEqual(started_at,2021-01-11" in formatted_plan
    assert "station_name" not in formatted_plan and "latitude" not in formatted_plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert "10, Partial" in plan_of(top_hotspots(spark, sample))


def test_router_responses_are_parsed_once_in_jvm(spark, sample, plan_of):
    plan = plan_of(router.route_itineraries(spark, sample))
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_station_pairs_use_equi_joins(spark, sample, plan_of):
    plan = plan_of(roads.travel_cost_matrix(spark, sample))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_large_group_is_numbered_across_partitions(spark, limit_groups):
    limit_groups(1000)
    df = spark.range(300_000).selectExpr(
        "nullif(id % 3 div 2, 0) AS g", "id", "sha2(string(id), 256) AS filler"
    )
    numbered_df = with_row_numbers(df, ["g"], position=[F.desc("id")])
    assert numbered_df.rdd.getNumPartitions() > 1
    check_df = numbered_df.selectExpr(
        "position + 1 = row_number() OVER (PARTITION BY g ORDER BY id DESC) AS agrees"
    )
    assert collect_tuples(check_df.groupBy("agrees").count()) == [(True, 300_000)]


@pytest.mark.parametrize(
    "name",
    [
        "station_usage_clusters",
        "geographic_regions",
        "flow_communities",
        "optimise_city_division",
    ],
)
def test_results_are_independent_of_row_order_and_partitioning(
    spark, sample, tmp_path, name
):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    reordered = write_tables(
        tmp_path,
        **{
            table: read_table_rows(sample, table)[::-1]
            for table in ("trips", "stations")
        },
    )
    assert collect_tuples(JOBS[name](other_session, reordered)) == collect_tuples(
        JOBS[name](spark, sample)
    )


@pytest.mark.parametrize(
    "name",
    [
        "station_flow_export",
        "optimise_city_division",
        "rebalancing_transfers",
        "reconcile_stations",
        "hourly_van_routes",
    ],
)
def test_oversized_unsplittable_group_raises_with_group_key(spark, odd, name):
    session = spark.newSession()
    session.conf.set(WHOLE_GROUP_LIMIT_SETTING, "1")
    with pytest.raises(
        Exception, match=f'_id":.* has more rows than {WHOLE_GROUP_LIMIT_SETTING}'
    ):
        JOBS[name](session, odd).collect()


def test_scratch_data_uses_configured_shared_folder(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert checkpoint_dir in runtime.get_shared_folder(spark)
    assert (
        checkpoint_dir
        in runtime.resolve_output_folder(spark, None)
        != runtime.resolve_output_folder(spark, None)
    )


def test_cluster_without_shared_folder_raises():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(cluster)


def test_helpers_deserialize_on_executor_without_package(tmp_path):
    module_names = (
        module_info.name
        for module_info in pkgutil.walk_packages(dockflow.__path__, "dockflow.")
    )
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("__main__")
    ]
    helpers = [
        value
        for module in modules
        for value in vars(module).values()
        if callable(value)
    ]
    script = "import pickle, sys; sys.modules['dockflow'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(helpers),
        cwd=tmp_path,
        check=True,
    )
