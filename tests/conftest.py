import os
import uuid
from pathlib import Path

import pytest

from dockflow.operators.groups import GROUP_LIMIT_SETTING
from dockflow.session import build_session
from dockflow.sources import filesystem
from dockflow.sources.schemas import TABLE_SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Some edge-case rides start in this time zone's DST gap, 02:00 to 03:00 on 2021-03-14.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def limit_groups(spark):
    """Yield a setter for the per-task row limit, so small inputs can exercise the large-group code path."""
    yield lambda max_rows: spark.conf.set(GROUP_LIMIT_SETTING, str(max_rows))
    spark.conf.unset(GROUP_LIMIT_SETTING)


@pytest.fixture(params=["tasks", "spark"])
def either_file_access(request, monkeypatch):
    """Run the test twice: with direct file access from tasks, and simulating a file system only Spark can access."""
    if request.param == "spark":
        monkeypatch.setattr(filesystem, "task_uri", lambda spark, path: None)


@pytest.fixture
def mount_table(spark, tmp_path):
    """Mount ``tmp_path`` in Hadoop ViewFS and return its non-local URI."""
    name = f"table{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{name}.link./plans", tmp_path.as_uri()
    )
    return f"viewfs://{name}/plans"
