"""A catalog database of external Parquet tables with atomic writes.

Every write goes to a new directory and is then published atomically, either by updating the table location
or by moving the directory into the table. Failed writes and lost executors therefore never leave partial data,
concurrent readers never see it, and a job can read the table it is overwriting.

Files from previous runs are never deleted. Each table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from innmart.functions.text import sql_literal
from innmart.model.fields import Field
from innmart.model.tables import Table
from innmart.operators.sizes import get_shuffle_partitions
from innmart.sources.definitions import DefinitionStore
from innmart.sources.folders import ManagedFileSystem, is_local, generate_unique_name
from innmart.sources.layout import write_table

# Partition column identifying the batch that loaded each row. A full load writes the base batch.
BATCH_COLUMN = "load_batch"
BASE_BATCH = "base"

# Table subdirectory for key high-water marks. Spark's readers skip names that start with an underscore.
KEY_HIGH_WATER_MARKS = "_marks"

Validator = Callable[[DataFrame], None]


def new_batch_name() -> str:
    """Return a unique name for a batch that will not be replayed. Names sort by creation time."""
    return f"load_{generate_unique_name().replace('-', '_')}"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must start with a letter and hold only letters, digits and underscores"
        )
    return name


def _infer_fields(df: DataFrame) -> tuple[Field, ...]:
    return tuple(
        Field(name, dtype) for name, dtype in df.dtypes if name != BATCH_COLUMN
    )


def _resolve_table_schema(table: Table, df: DataFrame) -> Table:
    return table if table.fields else replace(table, fields=_infer_fields(df))


def _advance_high_water_marks(
    max_keys: dict[str, int], df: DataFrame
) -> dict[str, int]:
    max_row = df.agg(*map(F.max, max_keys)).first()
    return {
        name: max(current, observed or 0)
        for (name, current), observed in zip(max_keys.items(), max_row)
    }


def _partition_spec(partition_dir: str) -> str:
    column, _, value = partition_dir.partition("=")
    return f"PARTITION ({column} = {sql_literal(unquote(value))})"


class Warehouse:
    """Manages the tables of `database`, stored under `root` (Spark's warehouse directory by default).

    Table and view DDL is persisted alongside the data. If the session's catalog does not contain the database,
    as with Spark's default in-memory catalog, opening the warehouse restores its tables and views.
    """

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = _validate_name(database).lower()
        self.folders = ManagedFileSystem(
            spark, root or spark.conf.get("spark.sql.warehouse.dir")
        )
        if not root and self.folders.root.startswith("file:") and not is_local(spark):
            raise ValueError(
                "spark.sql.warehouse.dir is local to this machine; give a root on shared storage"
            )
        self._home = f"{self.folders.root}/{self.database}"
        self._catalog_folder = f"{self._home}/catalog"
        if spark.catalog.databaseExists(self.database) and not self.folders.exists(
            self._catalog_folder
        ):
            raise ValueError(
                f"the database {self.database} exists, but is no warehouse under {self.folders.root}"
            )
        build_ids = self.folders.names(f"{self._home}/builds")
        self._enter_build(build_ids[-1] if build_ids else generate_unique_name())

    def reset(self) -> None:
        """Drop the database and recreate it empty in a new build directory. Existing data files are retained."""
        if not self.folders.is_empty(self._catalog_folder):
            raise ValueError(
                f"{self.database} holds managed tables, whose files a reset would destroy"
            )
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
        self._enter_build(generate_unique_name())

    def settings(self, namespace: str) -> dict:
        """Return the build settings that previous jobs saved under `namespace`, such as a table name."""
        return self.folders.read_note(
            f"{self.folder}/settings/{_validate_name(namespace)}"
        )

    def save_settings(self, namespace: str, settings: dict) -> None:
        self.folders.update_note(
            f"{self.folder}/settings/{_validate_name(namespace)}", settings
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.database}`.`{_validate_name(name)}`"

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table.name))

    def relation(self, name: str) -> DataFrame:
        """Read a table or view with all the columns it exposes in SQL."""
        return self.spark.table(self.qualified(name))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared columns."""
        df = self.relation(table.name)
        return df.selectExpr(*table.columns) if table.fields else df.drop(BATCH_COLUMN)

    def as_stored(self, table: Table) -> Table:
        """Return the table definition with its schema from the catalog, without triggering a file listing."""
        columns = self.spark.sql(f"DESCRIBE {self.qualified(table.name)}").collect()
        return replace(
            table,
            fields=tuple(
                Field(name, dtype) for name, dtype, _ in columns if name != BATCH_COLUMN
            ),
        )

    def read_batch(self, table: Table, batch: str) -> DataFrame:
        """Read the rows of a single batch using the table's stored schema."""
        return self._read_folder(
            self.as_stored(table), self._batch_folder(table, batch)
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        validate: Validator | None = None,
        ranges: int | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with `df` and return the stored rows.

        `validate` is called on the written data before it is published, and can raise to abort the write.
        `ranges` sets the number of range partitions, and therefore write tasks, for a sorted table.
        """
        table = _resolve_table_schema(table, df)
        with self._new_version(table) as version_dir:
            base_dir = f"{version_dir}/{BATCH_COLUMN}={BASE_BATCH}"
            write_table(table, df, base_dir, ranges=ranges)
            if validate:
                validate(self._read_folder(table, base_dir))
        return self.read(table)

    def rewrite(
        self, table: Table, df: DataFrame, retained_df: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the table like `replace`, but preserve its batch history so batches still count as loaded.

        All rows go to the first batch, and the other batches remain as empty directories. High-water marks are
        carried over so that keys are not reused.
        `retained_df` holds additional rows, filtered from the table itself, that are copied without a shuffle.
        """
        table = _resolve_table_schema(table, df)
        first_batch, *other_batches = self.batches(table) or [BASE_BATCH]
        max_keys = (
            self.folders.read_note(f"{self.location(table)}/{KEY_HIGH_WATER_MARKS}")
            if self.exists(table)
            else {}
        )
        with self._new_version(table) as version_dir:
            write_table(
                table,
                df,
                f"{version_dir}/{BATCH_COLUMN}={first_batch}",
                kept=retained_df,
            )
            self.folders.update_note(f"{version_dir}/{KEY_HIGH_WATER_MARKS}", max_keys)
            for batch in other_batches:
                self.folders.make(f"{version_dir}/{BATCH_COLUMN}={batch}")
        return self.read(table)

    def remove_superseded(self, table: Table) -> None:
        """Delete old table versions written by this instance. Call this only once no query is reading them."""
        self.folders.discard_superseded(self._table_folder(table))

    def create_empty(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            with self._new_version(table) as version_dir:
                self.folders.make(version_dir)

    def has_batch(self, table: Table, batch: str) -> bool:
        """Return whether the batch has been loaded. The table must exist."""
        return self.folders.exists(self._batch_folder(table, batch))

    def batches(self, table: Table) -> list[str]:
        """Return the sorted names of the batches loaded into the table."""
        batch_dirs = (
            self.folders.names(self.location(table)) if self.exists(table) else []
        )
        return [name.removeprefix(f"{BATCH_COLUMN}=") for name in batch_dirs]

    def largest_keys(self, table: Table) -> dict[str, int]:
        """Return the high-water marks of the table's key and foreign keys, defaulting to 0.

        Every append persists these, so only the first append after a full load has to scan the table.
        """
        if max_keys := self.folders.read_note(
            f"{self.location(table)}/{KEY_HIGH_WATER_MARKS}"
        ):
            return max_keys
        max_keys = dict.fromkeys(filter(None, (table.key, *table.references)), 0)
        return (
            _advance_high_water_marks(max_keys, self.relation(table.name))
            if max_keys and self.batches(table)
            else max_keys
        )

    def append(
        self, table: Table, df: DataFrame, batch: str, keys_above: int = 0
    ) -> None:
        """Idempotently append `df` to an existing table as `batch`. A batch that is already loaded is skipped.

        Rows are written with the table's stored schema and layout. Generated keys are greater than both the existing
        keys and `keys_above`. Cost depends only on the batch size: existing data files are not listed or opened.
        """
        batch_dir = self._batch_folder(table, batch)
        if self.folders.exists(batch_dir):
            return
        table, max_keys = self.as_stored(table), self.largest_keys(table)
        with self.folders.attempt(self._table_folder(table)) as temp_dir:
            write_table(
                table, df, temp_dir, max(keys_above, max_keys.get(table.key, 0))
            )
            self._commit(table, max_keys, temp_dir, {temp_dir: batch_dir})

    def append_batches(self, table: Table, df: DataFrame) -> list[str]:
        """Append multiple batches, identified by `load_batch`, in one pass. Return the names of the new batches."""
        table, max_keys, location = (
            self.as_stored(table),
            self.largest_keys(table),
            self.location(table),
        )
        fields = (*table.fields, Field(BATCH_COLUMN, "string"))
        partition_cols = (BATCH_COLUMN, *table.folders)
        sort_order = (BATCH_COLUMN, *table.order)
        batched_table = replace(
            table, fields=fields, folders=partition_cols, order=sort_order
        )
        new_df = df.where(~col(BATCH_COLUMN).isin(self.batches(table)))
        with self.folders.attempt(self._table_folder(table)) as temp_dir:
            write_table(
                batched_table,
                new_df,
                temp_dir,
                max_keys.get(table.key, 0),
                get_shuffle_partitions(self.spark),
            )
            new_batches = [
                _validate_name(name.removeprefix(f"{BATCH_COLUMN}="))
                for name in self.folders.names(temp_dir)
            ]
            moves = {
                f"{temp_dir}/{BATCH_COLUMN}={batch}": f"{location}/{BATCH_COLUMN}={batch}"
                for batch in new_batches
            }
            self._commit(table, max_keys, temp_dir, moves)
        self.folders.discard(temp_dir)
        return new_batches

    def record(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to a history table as a new batch, creating the table if needed, and return the stored batch."""
        table = _resolve_table_schema(table, df)
        batch = new_batch_name()
        self.create_empty(table)
        self.append(table, df, batch)
        return self.read_batch(table, batch)

    def create_swappable(self, table: Table) -> None:
        """Create a table for `swap_partitions` if it does not exist. It must have one non-null partition column."""
        if not self.exists(table):
            (partition_col,) = table.folders
            create_sql = (
                f"CREATE TABLE {self.qualified(table.name)} ({table.schema}) USING parquet PARTITIONED BY ({partition_col})"
                f" LOCATION {sql_literal(f'{self._table_folder(table)}/catalog')}"
            )
            self.spark.sql(create_sql)
            self._definitions.save_table(table.name, {table.name: create_sql})

    def swap_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`. Each partition is swapped atomically."""
        table, name = _resolve_table_schema(table, df), self.qualified(table.name)
        with self.folders.attempt(self._table_folder(table)) as version_dir:
            write_table(table, df, version_dir)
        self.create_swappable(table)
        existing_partitions = {
            row.partition for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        locations = {
            partition: f"LOCATION {sql_literal(f'{version_dir}/{partition}')}"
            for partition in self.folders.names(version_dir)
        }
        add_clauses = {
            partition: f"{_partition_spec(partition)} {location}"
            for partition, location in locations.items()
        }
        for partition in locations.keys() & existing_partitions:
            self.spark.sql(
                f"ALTER TABLE {name} {_partition_spec(partition)} SET {locations[partition]}"
            )
        if new_partitions := locations.keys() - existing_partitions:
            self.spark.sql(
                f"ALTER TABLE {name} ADD {' '.join(add_clauses[partition] for partition in new_partitions)}"
            )
        self._definitions.save_table(
            table.name,
            {
                partition: f"ALTER TABLE {name} ADD {add_clauses[partition]}"
                for partition in locations
            },
        )
        for partition in locations:
            self.folders.supersede(
                f"{self._table_folder(table)}/{partition}", f"{version_dir}/{partition}"
            )

    def publish_views(self, queries: dict[str, str]) -> None:
        """Create or replace views from a mapping of name to query. A view may depend on earlier entries."""
        statements = {
            name: f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {sql}"
            for name, sql in queries.items()
        }
        for statement in statements.values():
            self.spark.sql(statement)
        self._definitions.save_views(statements)

    def location(self, table: Table) -> str:
        """Return the table's current storage location."""
        (description,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table.name)} AS JSON"
        ).first()
        return json.loads(description)["location"]

    def _commit(
        self,
        table: Table,
        max_keys: dict[str, int],
        temp_dir: str,
        moves: dict[str, str],
    ) -> None:
        """Advance the high-water marks, then move the files in. A crash in between causes key gaps, not duplicates."""
        if max_keys:
            new_max_keys = _advance_high_water_marks(
                max_keys, self._read_folder(table, temp_dir)
            )
            self.folders.update_note(
                f"{self.location(table)}/{KEY_HIGH_WATER_MARKS}", new_max_keys
            )
        for source, target in moves.items():
            self.folders.move(source, target)
        # Unlike `catalog.refreshTable`, this only invalidates the cached file listing; the next read rebuilds it.
        session_state = self.spark._jsparkSession.sessionState()
        session_state.catalog().refreshTable(
            session_state.sqlParser().parseTableIdentifier(self.qualified(table.name))
        )

    def _table_folder(self, table: Table) -> str:
        return f"{self.tables_folder}/{_validate_name(table.name)}"

    def _batch_folder(self, table: Table, batch: str) -> str:
        return f"{self.location(table)}/{BATCH_COLUMN}={_validate_name(batch)}"

    def _enter_build(self, build_id: str) -> None:
        """Switch to the build's directory, and restore its database if it is missing from the catalog."""
        self.folder = f"{self._home}/builds/{build_id}"
        self.tables_folder, self.streams_folder = (
            f"{self.folder}/tables",
            f"{self.folder}/streams",
        )
        self._definitions = DefinitionStore(self.folders, f"{self.folder}/definitions")
        self.folders.make(self.folder)
        if not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(
                f"CREATE DATABASE `{self.database}` LOCATION {sql_literal(self._catalog_folder)}"
            )
            for statement in self._definitions.statements():
                self.spark.sql(statement)

    def _read_folder(self, table: Table, path: str) -> DataFrame:
        return (
            self.spark.read.schema(table.schema)
            .parquet(path)
            .selectExpr(*table.columns)
        )

    @contextmanager
    def _new_version(self, table: Table) -> Iterator[str]:
        """Yield a directory for a new table version, and make it the table location if the block succeeds.

        Partitions are not registered in the catalog, which could not switch them all atomically. Spark finds them
        through partition discovery instead.
        """
        name = self.qualified(table.name)
        table_exists = self.exists(table)
        if table_exists and dict(
            self.relation(table.name).drop(BATCH_COLUMN).dtypes
        ) != {f.name: f.dtype for f in table.fields}:
            raise ValueError(
                f"{name} exists with other columns; reset the warehouse to change them"
            )
        with self.folders.attempt(self._table_folder(table)) as version_dir:
            yield version_dir
        location_clause = f"LOCATION {sql_literal(version_dir)}"
        create_sql = f"CREATE TABLE {name} ({table.schema}, {BATCH_COLUMN} string) USING parquet {location_clause}"
        self.spark.sql(
            f"ALTER TABLE {name} SET {location_clause}" if table_exists else create_sql
        )
        self._definitions.save_table(table.name, {table.name: create_sql})
        self.folders.supersede(self._table_folder(table), version_dir)
