"""Validate primary keys, unique keys, foreign keys and column domains, which Parquet tables do not enforce."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from innmart.functions.dates import iso_weekday
from innmart.functions.measures import sum_or_zero
from innmart.model.dimensions import (
    DATE,
    DIMENSIONS,
    HOTEL,
    MEMBER_KEY_BOUNDS,
    Dimension,
)
from innmart.model.fields import LOAD_TS, Field
from innmart.model.rules import CLASSIC_RULES
from innmart.model.tables import FACT, STAGING
from innmart.operators.bookings import conform_bookings
from innmart.operators.frames import run_concurrently, union_all
from innmart.operators.members import extract_natural_keys, with_derived_attributes
from innmart.operators.star import Members, Star, has_member
from innmart.sources.datasets import read_mart, read_staged


class LoadValidationError(Exception):
    """Raised when a load fails validation. The target table is left unchanged."""


def find_duplicate_keys(
    df: DataFrame, key_columns: list[str], id_column: str
) -> DataFrame:
    """Return the minimum `id_column` value and the row count for each duplicated key. Nulls compare as equal."""
    key_counts_df = df.groupBy(key_columns).agg(
        F.min(id_column).alias("first_key"), F.count("*").alias("copies")
    )
    return key_counts_df.where("copies > 1").select("first_key", "copies")


def unique_key_violations(star: Star) -> DataFrame:
    """Find duplicate primary and natural keys. As with a unique index, keys containing a null are ignored."""
    checks = [(star.fact_name, "primary", star.fact, [FACT.key], FACT.key)]
    for dimension, members in star.members.items():
        checks.append(
            (star.names[dimension], "primary", members, [dimension.key], dimension.key)
        )
        checks.append(
            (
                star.names[dimension],
                "natural",
                members,
                dimension.natural,
                dimension.key,
            )
        )
    return union_all(
        find_duplicate_keys(
            df.dropna(subset=key_columns), key_columns, id_column
        ).select(
            lit(table_name).alias("table_name"), lit(key_kind).alias("key_kind"), "*"
        )
        for table_name, key_kind, df, key_columns, id_column in checks
    )


def count_foreign_key_usage(star: Star, dimension: Dimension) -> DataFrame:
    """Count fact rows per foreign key value and flag whether the key exists in the dimension.

    Aggregating before the join leaves one row per key, so a hot key cannot skew the join.
    """
    key_counts_df = star.fact.groupBy(col(dimension.fact_key).alias("key")).agg(
        F.count("*").alias("bookings")
    )
    joined_df = key_counts_df.join(
        star.members[dimension], col("key") == col(dimension.key), "left"
    )
    return joined_df.select(
        "key", "bookings", col(dimension.key).isNotNull().alias("has_member")
    )


def foreign_key_violations(star: Star) -> DataFrame:
    """Count orphan rows, distinct unmatched keys and null keys for each foreign key column of the fact table."""
    is_orphan = col("key").isNotNull() & ~col("has_member")
    return union_all(
        count_foreign_key_usage(star, dimension).select(
            lit(dimension.fact_key).alias("key_column"),
            sum_or_zero(when(is_orphan, col("bookings"))).alias("orphans"),
            count_if(is_orphan).alias("missing_members"),
            sum_or_zero(when(col("key").isNull(), col("bookings"))).alias("null_keys"),
        )
        for dimension in star.members
    )


def _build_violation_conditions(field: Field) -> dict[str, Column]:
    """Map each rule name to its violation condition. Decimals need no range rule because their type enforces it."""
    value, conditions = col(field.name), {}
    if field.required:
        conditions["not_null"] = value.isNull()
    if field.bounds and not field.scale:
        conditions["range"] = ~value.between(*field.bounds)
    if field.length:
        conditions["length"] = length(value) > field.length
    return conditions


def _count_violations(
    df: DataFrame, table_name: str, rules: Iterable[tuple[str, str, Column]]
) -> DataFrame:
    """Count checked rows and violations for each (column name, rule name, violation condition) in a single pass."""
    count_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(rule).alias("rule"),
            count_if(condition).alias("violations"),
        )
        for name, rule, condition in rules
    ]
    counts_df = df.agg(
        F.count("*").alias("checked_rows"), array(*count_structs).alias("counts")
    )
    exploded_df = counts_df.select(
        lit(table_name).alias("table_name"), "checked_rows", inline("counts")
    )
    return exploded_df.select(
        "table_name", "column_name", "rule", "checked_rows", "violations"
    )


def _build_domain_rules(fields: Iterable[Field]) -> list[tuple[str, str, Column]]:
    return [
        (field.name, *rule)
        for field in fields
        for rule in _build_violation_conditions(field).items()
    ]


def domain_violations(
    df: DataFrame, table_name: str, fields: Iterable[Field]
) -> DataFrame:
    """Count the rows that violate each declared field rule in a single pass."""
    return _count_violations(df, table_name, _build_domain_rules(fields)).drop(
        "checked_rows"
    )


def member_rule_violations(star: Star) -> DataFrame:
    """Validate the surrogate keys, load timestamps and required natural key columns that the domain checks skip."""
    results = []
    for dimension, members in star.members.items():
        required_fields = [
            field
            for field in dimension.natural_fields
            if field.required or dimension in (HOTEL, DATE)
        ]
        fields = (
            Field(dimension.key, "bigint", bounds=MEMBER_KEY_BOUNDS),
            LOAD_TS,
            *required_fields,
        )
        rules = _build_domain_rules(
            replace(field, required=True, length=None) for field in fields
        )
        results.append(_count_violations(members, star.names[dimension], rules))
    return union_all(results)


def calendar_violations(calendar_df: DataFrame) -> DataFrame:
    """Validate that calendar attributes are non-null and within their domains, and the weekday matches the date."""
    rules = _build_domain_rules(
        replace(field, required=True)
        for field in (*DATE.natural_fields, *DATE.attributes)
    )
    weekday_rule = (
        "day_of_week",
        "weekday",
        col("day_of_week") != iso_weekday(col("full_date")),
    )
    return _count_violations(calendar_df, DATE.table.name, [*rules, weekday_rule])


def star_domain_violations(star: Star) -> DataFrame:
    """Count domain violations in fact foreign keys and measures, and in dimension text and account number columns."""
    results = [
        domain_violations(
            star.fact,
            star.fact_name,
            [field for field in FACT.fields if field.name != FACT.key],
        )
    ]
    for dimension, members in star.members.items():
        if dimension != DATE:
            fields = [field for field in dimension.natural_fields if not field.required]
            results.append(domain_violations(members, star.names[dimension], fields))
    return union_all(results)


def staging_violations(staged_df: DataFrame) -> DataFrame:
    """Count domain violations for every staging column, and rows with a duplicate primary key."""
    duplicates_df = find_duplicate_keys(
        staged_df.dropna(subset=STAGING.key), [STAGING.key], STAGING.key
    )
    uniqueness_df = duplicates_df.select(
        lit(STAGING.key), lit("unique"), sum_or_zero(col("copies") - 1)
    )
    return (
        domain_violations(staged_df, STAGING.name, STAGING.fields)
        .drop("table_name")
        .union(uniqueness_df)
    )


def require_sound_keys(
    fact: DataFrame,
    members: Members,
    unique: str = FACT.key,
    expected_rows: int | None = None,
) -> None:
    """Raise `LoadValidationError` on duplicate `unique` values, unmatched foreign keys or an unexpected row count."""
    counts_df = fact.agg(F.count("*"), count_distinct(unique))
    orphans_df = (
        Star(fact, members)
        .with_membership()
        .agg(*(count_if(~has_member(d)) for d in DIMENSIONS))
    )
    (row_count, key_count), orphan_counts = run_concurrently(
        fact.sparkSession, [counts_df.first, orphans_df.first]
    )
    errors = [
        f"{count} rows have no member for {d.fact_key}"
        for d, count in zip(DIMENSIONS, orphan_counts)
        if count
    ]
    if key_count != row_count:
        errors.append(f"{row_count} rows have only {key_count} values of {unique}")
    if expected_rows not in (None, row_count):
        errors.append(f"{row_count} rows were written instead of {expected_rows}")
    if errors:
        raise LoadValidationError("; ".join(errors))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary and natural keys in the mart."""
    return unique_key_violations(read_mart(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mart's fact rows whose foreign keys are null or have no matching dimension member."""
    return foreign_key_violations(read_mart(spark, data_dir))


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mart's values that violate a declared not-null, range or length constraint."""
    return star_domain_violations(read_mart(spark, data_dir))


def check_dimension_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the mart dimensions' keys and required columns, and the calendar derived from staged bookings."""
    dates_df = extract_natural_keys(
        conform_bookings(read_staged(spark, data_dir)), DATE, CLASSIC_RULES
    )
    calendar_df = with_derived_attributes(dates_df, DATE, CLASSIC_RULES.true_weekdays)
    return member_rule_violations(read_mart(spark, data_dir)).unionByName(
        calendar_violations(calendar_df)
    )


def check_staging_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the primary key and declared domains of staged bookings, which all downstream jobs rely on."""
    return staging_violations(read_staged(spark, data_dir))
