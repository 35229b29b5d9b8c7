"""A storage-independent star schema: a fact table and its dimensions as DataFrames."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from innmart.functions.dates import UNKNOWN_DATE
from innmart.model.dimensions import BOOKING_ATTR, DATE, DIMENSIONS, Dimension
from innmart.model.fields import Field
from innmart.model.tables import FACT, Table
from innmart.operators.lookup import distinct_rows, lookup_join

Members = Mapping[Dimension, DataFrame]


def has_member(dimension: Dimension) -> Column:
    """Return whether a row's foreign key exists in the dimension. Use on the output of `Star.with_membership`."""
    return col(f"has_{dimension.subject}").isNotNull()


def fact_table_for(fact_df: DataFrame) -> Table:
    """Return the fact table definition extended with the lineage columns present in `fact_df`."""
    lineage_fields = (
        Field(name, "bigint")
        for name in ("psa_row_id", "file_id")
        if name in fact_df.columns
    )
    return replace(FACT, fields=(*FACT.fields, *lineage_fields))


def get_unknown_date_key(calendar_df: DataFrame) -> int | None:
    """Return the smallest surrogate key of the unknown date, or None if it is not in the date dimension."""
    return (
        calendar_df.where(col("full_date") == UNKNOWN_DATE)
        .agg(F.min(DATE.key))
        .first()[0]
    )


@dataclass(frozen=True)
class Star:
    """The tables of a star schema. `fact_name` and `names` are the table names shown in reports.

    If set, `sample_from` is used for hot key detection in joins. It should have a key distribution similar to the
    fact table's and be cheaper to scan.
    """

    fact: DataFrame
    members: Members
    fact_name: str = FACT.name
    names: Mapping[Dimension, str] = field(
        default_factory=lambda: {dim: dim.table.name for dim in DIMENSIONS}
    )
    sample_from: DataFrame | None = None

    def where(self, condition: Column | str) -> "Star":
        """Return a copy with the fact table filtered by `condition`."""
        return replace(self, fact=self.fact.where(condition))

    def active(self) -> "Star":
        """Return a copy with only non-canceled bookings. An `is_canceled` that is null or above 1 is not active."""
        return self.where("is_canceled = 0")

    def dated(self) -> "Star":
        """Return a copy without the unknown date member, so joining the date dimension excludes undated bookings."""
        known_dates_df = self.members[DATE].where(col("full_date") != UNKNOWN_DATE)
        return replace(self, members={**self.members, DATE: known_dates_df})

    def without_copies(self) -> "Star":
        """Return a copy with the fact table deduplicated. Retried writes repeat whole rows, so duplicates are exact."""
        return replace(
            self, fact=distinct_rows(self.fact, FACT.key), sample_from=self.fact
        )

    def resolve(self, *dimensions: Dimension, how: str = "inner") -> DataFrame:
        """Join the dimensions' natural key columns onto the fact table. An "inner" join drops orphaned fact rows."""
        return self._joined(
            {
                dim: self.members[dim].select(dim.key, *dim.natural)
                for dim in dimensions
            },
            how,
        )

    def with_membership(self) -> DataFrame:
        """Return all fact rows with a match flag per dimension, for use with `has_member`."""
        flag_dfs = {
            dim: self.members[dim].selectExpr(dim.key, f"true AS has_{dim.subject}")
            for dim in DIMENSIONS
        }
        return self._joined(flag_dfs, "left")

    def _joined(self, members: Members, how: str) -> DataFrame:
        """Join the dimension that may be too large to broadcast first, so the fact is shuffled while still narrow."""
        joined_df = self.fact
        sample_df = self.fact if self.sample_from is None else self.sample_from
        for dimension in sorted(members, key=lambda dim: dim != BOOKING_ATTR):
            lookup_df = members[dimension].withColumnRenamed(
                dimension.key, dimension.fact_key
            )
            joined_df = lookup_join(
                joined_df, lookup_df, [dimension.fact_key], how, sample_from=sample_df
            )
        return joined_df
