"""Replays stored tables through streaming jobs like a backfill: batch by batch, restarting after each one."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds, width_bucket
from pyspark.sql.streaming import StreamingQuery

from innmart.sources.folders import ManagedFileSystem
from innmart.sources.landing import land_exports
from innmart.sources.scratch import scratch_folder

REPLAY_BATCHES = 3


class StreamReplay:
    """Stages copies of tables in a scratch directory and moves them into streaming input directories in batches."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self._spark = spark
        self._folders = ManagedFileSystem(spark, root_dir)
        self._feeds: list[tuple[str, str]] = []

    def export_folder(self, lines_df: DataFrame) -> str:
        """Stage the export lines as CSV files and return the input directory they will be delivered to."""
        staging_dir, input_dir = self._new_feed()
        land_exports(lines_df, staging_dir)
        return input_dir

    def stream(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Return a streaming DataFrame that replays all of `df` in equal-width intervals of `timestamp_col`."""
        staging_dir, input_dir = self._new_feed()
        epoch_seconds = unix_seconds(timestamp_col)
        min_ts, max_ts = (
            bound or 0
            for bound in df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
        )
        time_bucket = width_bucket(
            epoch_seconds, lit(min_ts), lit(max_ts + 1), REPLAY_BATCHES
        )
        df.withColumn("span", time_bucket).write.partitionBy("span").parquet(
            staging_dir
        )
        return (
            self._spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(input_dir)
        )

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Deliver all staged files in batches. After each batch the job catches up and stops, like a scheduled run."""
        for remaining_batches in range(REPLAY_BATCHES, 0, -1):
            for staging_dir, input_dir in self._feeds:
                pending = self._folders.names(staging_dir)
                for name in pending[: math.ceil(len(pending) / remaining_batches)]:
                    self._folders.move(f"{staging_dir}/{name}", f"{input_dir}/{name}")
            query = start_query()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def _new_feed(self) -> tuple[str, str]:
        staging_dir, input_dir = (
            f"{self._folders.root}/{prefix}-{len(self._feeds)}"
            for prefix in ("queue", "inbox")
        )
        self._folders.make(input_dir)
        self._feeds.append((staging_dir, input_dir))
        return staging_dir, input_dir


@contextmanager
def replaying(spark: SparkSession) -> Iterator[StreamReplay]:
    """Yield a StreamReplay and delete its temporary files on exit."""
    with scratch_folder(spark) as root_dir:
        yield StreamReplay(spark, root_dir)
