import os
import re
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from innmart.model.tables import Table
from innmart.operators import lookup, sizes
from innmart.session import build_session
from innmart.sources.scratch import create_scratch_warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a time zone far from UTC to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny queries, on which the JVM's optimising compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        }
    )


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark):
    return create_scratch_warehouse(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session configs for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-table code paths by disabling broadcast joins and shuffle partition coalescing."""
    monkeypatch.setattr(sizes, "ALWAYS_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "SAMPLE_FRACTION", 1.0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def shuffles(configure, monkeypatch):
    """Return a list that records the row and byte counts of every shuffle required by a Parquet write."""
    shuffle_metrics = []
    original_write = DataFrameWriter.parquet

    def collect_metrics(node) -> None:
        if node.nodeName() == "Exchange":
            metrics = {"rows": "shuffleRecordsWritten", "bytes": "shuffleBytesWritten"}
            shuffle_metrics.append(
                {
                    name: node.metrics().apply(metric).value()
                    for name, metric in metrics.items()
                }
            )
        for index in range(node.children().size()):
            collect_metrics(node.children().apply(index))

    def measure_and_write(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        collect_metrics(execution.executedPlan())
        original_write(writer, *args, **kwargs)

    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return shuffle_metrics


@pytest.fixture
def scans(configure, monkeypatch):
    """Return a list that records the location of every scan in the query plan of a Parquet write."""
    locations = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        locations.extend(re.findall(r"Location: .*?\[(.*?)\]", plan))
        original_write(writer, *args, **kwargs)

    configure("spark.sql.maxMetadataStringLength", 10_000)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    return locations


@pytest.fixture
def stop_before():
    """Return a context manager that fails the first warehouse write to a table and yields the unwritten DataFrames."""

    @contextmanager
    def inject_write_failure(warehouse, method_name: str, target_table: Table):
        original_write = getattr(warehouse, method_name)
        unwritten_dfs = []

        def write_or_fail(table, df, *args, **kwargs):
            if table.name == target_table.name:
                unwritten_dfs.append(df)
                raise RuntimeError("stopped by the test")
            return original_write(table, df, *args, **kwargs)

        with (
            patch.object(warehouse, method_name, write_or_fail),
            pytest.raises(Exception, match="stopped by the test"),
        ):
            yield unwritten_dfs

    return inject_write_failure
