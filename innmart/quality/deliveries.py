"""Quality checks for raw CSV deliveries: malformed lines, type coercion, header drift and duplicate files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    conv,
    count,
    get,
    length,
    lit,
    nullif,
    sha2,
    size,
    substring,
    when,
)

from innmart.functions.coercion import number_warning
from innmart.functions.csv_lines import (
    NULL_MARKERS,
    parse_header,
    is_blank,
    split_fields,
    strip_carriage_return,
)
from innmart.functions.text import keyword, sql_literal
from innmart.model.fields import (
    BOOKING_FIELDS,
    FIELD_NAMES,
    FREE_TEXT_COUNT_COLUMN,
    Field,
)
from innmart.model.tables import Table
from innmart.operators.lookup import lookup_join
from innmart.operators.sizes import repartition_small_scan
from innmart.sources.datasets import read_export_lines
from innmart.sources.scratch import materialize, create_scratch_warehouse
from innmart.sources.warehouse import Warehouse

# A single write routes each line to exactly one of two partitions, each of which is published as a view.
SCREENED_LINES = Table("screened_lines", folders=("verdict",))
ACCEPTED_LINES = "accepted_lines"
QUARANTINED_LINES = "quarantined_lines"


def _is_data_line() -> Column:
    return (col("line_no") != 1) & ~is_blank(col("raw_line"))


def diagnose_lines(lines_df: DataFrame) -> DataFrame:
    """Drop each file's header line and add `field_count` and a rejection `reason`, which is null for valid lines."""
    line = col("raw_line")
    fields = col("fields")
    field_count = col("field_count")
    first_is_header, second_is_header = (
        keyword(get(fields, index)) == FIELD_NAMES[index] for index in (0, 1)
    )
    reason = (
        when(field_count == 0, "blank")
        .when(second_is_header & first_is_header, "repeated_header")
        .when(field_count < len(FIELD_NAMES), "too_few_fields")
        .when(field_count > len(FIELD_NAMES), "too_many_fields")
    )
    return (
        lines_df.where("line_no <> 1")
        .withColumn("fields", split_fields(line))
        .withColumn("field_count", when(is_blank(line), 0).otherwise(size(fields)))
        .withColumn("reason", reason)
        .drop("fields")
    )


def quarantine_malformed_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Write valid and malformed lines, with their raw text, to separate partitions and return the malformed ones."""
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    warehouse.replace(
        SCREENED_LINES, diagnose_lines(lines_df).withColumn("verdict", verdict)
    )
    query_prefix = (
        f"SELECT * FROM {warehouse.qualified(SCREENED_LINES.name)} WHERE verdict ="
    )
    warehouse.publish_views(
        {
            ACCEPTED_LINES: f"{query_prefix} 'accepted'",
            QUARANTINED_LINES: f"{query_prefix} 'quarantined'",
        }
    )
    return warehouse.relation(QUARANTINED_LINES)


def _build_suspect_field_sql(index: int, field: Field) -> str:
    """Build SQL for a struct of a field's text and domain, or null if a cheap check shows it loads unchanged."""
    text_sql, (min_value, max_value) = f"get(fields, {index})", field.bounds or (
        "NULL",
        "NULL",
    )
    if field.is_text:
        is_safe_sql = f"octet_length({text_sql}) <= {field.length}"
    else:
        fraction_pattern = f"([.][0-9]{{1,{field.scale}}})?" if field.scale else ""
        safe_number_pattern = (
            f"^[0-9]{{1,{len(str(int(max_value))) - 1}}}{fraction_pattern}\\z"
        )
        is_safe_sql = f"{text_sql} RLIKE {sql_literal(safe_number_pattern)}"
    return (
        f"IF({is_safe_sql}, NULL, named_struct('text', {text_sql}, 'column_name', '{field.name}',"
        f" 'required', {field.required}, 'max_length', {field.length or 'NULL'},"
        f" 'scale', {field.scale}, 'low', {min_value}, 'high', {max_value}))"
    )


def coercion_warnings(lines_df: DataFrame) -> DataFrame:
    """Count the values a lenient load would alter per column and warning type, with the first affected line.

    The children column is skipped because it is free text by design, so any value is valid.
    """
    text = col("text")
    warning = (
        when(text.isNull(), "missing")
        .when(text.isin(*NULL_MARKERS), when(col("required"), "null_to_zero"))
        .when(
            col("max_length").isNotNull(),
            when(length(text) > col("max_length"), "truncated"),
        )
    )
    for scale in sorted({field.scale for field in BOOKING_FIELDS}):
        warning = warning.when(
            col("scale") == scale, number_warning(text, scale, col("low"), col("high"))
        )
    suspect_exprs = (
        _build_suspect_field_sql(index, field)
        for index, field in enumerate(BOOKING_FIELDS)
        if field.name != FREE_TEXT_COUNT_COLUMN
    )
    return (
        lines_df.where(_is_data_line())
        .select("line_id", split_fields(col("raw_line")).alias("fields"))
        .selectExpr(
            "line_id", f"inline(array_compact(array({', '.join(suspect_exprs)})))"
        )
        .groupBy("column_name", warning.alias("warning"))
        .agg(count("*").alias("fields"), F.min("line_id").alias("first_line_id"))
        .where(col("warning").isNotNull())
    )


def audit_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return each file's data line count, whether its header is valid, and the earliest file it duplicates, if any.

    Files are fingerprinted by their data line count and sums over 120 bits of each line's SHA-256 digest. The sums
    are order-independent, reflect duplicate lines and are aggregated map-side, so raw text is never shuffled.
    """
    line = col("raw_line")
    is_valid_header = when(
        col("line_no") == 1, parse_header(line) == lit(list(FIELD_NAMES))
    ).otherwise(False)
    digest = when(_is_data_line(), sha2(strip_carriage_return(line), 256))

    def sum_digest_slice(start: int) -> Column:
        return F.sum(conv(substring("digest", start, 15), 16, 10).cast("decimal(28,0)"))

    file_stats_df = materialize(
        lines_df.select(
            "file_id", is_valid_header.alias("standard"), digest.alias("digest")
        )
        .groupBy("file_id")
        .agg(
            count("digest").alias("data_lines"),
            bool_or("standard").alias("header_ok"),
            sum_digest_slice(1).alias("high_sum"),
            sum_digest_slice(16).alias("low_sum"),
        )
    )
    fingerprint_columns = ["data_lines", "high_sum", "low_sum"]
    originals_df = (
        file_stats_df.where("data_lines > 0")
        .groupBy(fingerprint_columns)
        .agg(F.min("file_id").alias("original"))
    )
    return lookup_join(file_stats_df, originals_df, fingerprint_columns).select(
        "file_id",
        "data_lines",
        "header_ok",
        nullif("original", "file_id").alias("copy_of"),
    )


def csv_quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines before staging and list each with its location and rejection reason."""
    malformed_df = quarantine_malformed_lines(
        create_scratch_warehouse(spark),
        repartition_small_scan(read_export_lines(spark, data_dir)),
    )
    return malformed_df.select("line_id", "file_id", "line_no", "reason", "field_count")


def csv_coercion_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the lenient CSV load silently coerces, per column and warning type."""
    return coercion_warnings(repartition_small_scan(read_export_lines(spark, data_dir)))


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivered files whose header drifted from the standard layout or that duplicate an earlier file."""
    return audit_deliveries(repartition_small_scan(read_export_lines(spark, data_dir)))
