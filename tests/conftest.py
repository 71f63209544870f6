from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.warehouse.store import Warehouse
from tests.awkward import write_edge_case_extracts
from tests.runs import JobRuns, record_plans
from tests.support import data_folder, local_session, write_extracts


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def sample_extracts():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_extracts(spark, tmp_path_factory):
    return write_edge_case_extracts(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_extracts(spark, tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    scope="module", params=["awkward_extracts", "sample_extracts", "empty_extracts"]
)
def any_extracts(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def job_runs(spark):
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as patch:
        record_plans(patch)
        yield JobRuns(spark, pool)
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def unmounted_folder(spark, tmp_path):
    """Return a directory URI accessible only through the Hadoop FileSystem API, like one on HDFS or S3."""
    mount_table = f"store{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    spark.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture(scope="session")
def derby_url(spark, tmp_path_factory):
    """Return a function that builds a JDBC URL from a database name. Derby ships with Spark and runs in its JVM."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    return "jdbc:derby:memory:{};create=true".format


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable auto-broadcast joins and partition coalescing so small test data is planned like a large dataset."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
