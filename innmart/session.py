"""SparkSession setup for the CLI. The library produces the same results with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.app.name": "innmart",
    "spark.ui.enabled": "false",
    # A load generates more classes than the default codegen cache holds, which would force a recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Exports are read as whole lines, so this logger would warn about a header/schema mismatch for every file.
HEADER_LOGGER = "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker"


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return the active session or create one, leaving all sizing to `overrides` and the spark-submit config."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = SparkSession.builder.config(map=SETTINGS | (overrides or {})).getOrCreate()
    # By default, partition discovery starts one task per directory, and the fact table has one partition per hotel.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    log4j = spark.sparkContext._jvm.org.apache.logging.log4j
    log4j.core.config.Configurator.setLevel(HEADER_LOGGER, log4j.Level.ERROR)
    return spark
