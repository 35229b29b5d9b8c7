"""Tests comparing the distributed operators with brute-force results on the code paths used for large tables."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, row_number, spark_partition_id

from innmart.operators import components, sizes
from innmart.operators.components import connected_components
from innmart.operators.lookup import (
    lookup_join,
    prefilter_by_keys,
    with_group_aggregates,
)
from innmart.operators.numbering import with_position, with_row_number_and_lead
from innmart.operators.quantiles import exact_quantiles
from innmart.sources.datasets import read_staged
from tests.compare import get_executed_plan, collect_row_counts


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 7 and another third have a null key."""
    return spark.range(0, 6000, numPartitions=16).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def names(spark):
    return spark.range(3000).selectExpr("nullif(id, 0) AS key", "string(id) AS name")


def test_small_lookup_table_is_broadcast(skewed, names):
    assert "BroadcastHashJoin" in get_executed_plan(lookup_join(skewed, names, ["key"]))


@pytest.mark.parametrize("null_safe", [[], ["key"]])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, skewed, names, how, null_safe):
    join_condition = expr(f"key {'<=>' if null_safe else '='} theirs")
    expected_df = skewed.join(
        names.withColumnRenamed("key", "theirs"), join_condition, how
    ).drop("theirs")
    salted_df = lookup_join(skewed, names, ["key"], how, null_safe)
    assert "_salt" in get_executed_plan(salted_df)
    assert collect_row_counts(salted_df) == collect_row_counts(expected_df)


def test_salted_join_spreads_hot_keys_across_partitions(as_if_large, skewed, names):
    rows_per_partition = collect_row_counts(
        lookup_join(skewed, names, ["key"]).select(spark_partition_id())
    )
    assert max(rows_per_partition.values()) < 6000 / 4


def test_sampling_hot_keys_from_another_dataframe_does_not_change_result(
    as_if_large, skewed, names
):
    unrepresentative_df = skewed.selectExpr("id % 2 AS key")
    assert collect_row_counts(
        lookup_join(skewed, names, ["key"], sample_from=unrepresentative_df)
    ) == collect_row_counts(lookup_join(skewed, names, ["key"]))


def test_mismatched_join_key_types_raise_type_error(as_if_large, skewed, names):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(skewed, names.withColumn("key", col("key").cast("int")), ["key"])


def test_single_column_projection_of_large_table_is_not_small(
    spark, test_data, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ids_df = read_staged(spark, str(test_data / "sf0.1")).select("psa_row_id")
    assert sizes.estimate_size_bytes(ids_df) < sizes.ALWAYS_BROADCAST_BYTES
    assert not sizes.is_small(ids_df)


def test_prefilter_applies_only_to_large_table_with_small_batch(
    spark, as_if_large, monkeypatch, names
):
    batch_df = spark.range(3).selectExpr("nullif(id, 0) AS key")
    assert prefilter_by_keys(names, batch_df, ["key"]) is names
    monkeypatch.setattr(
        sizes, "ALWAYS_BROADCAST_BYTES", sizes.estimate_size_bytes(batch_df)
    )
    assert collect_row_counts(prefilter_by_keys(names, batch_df, ["key"])) == {
        (None, "0"): 1,
        (1, "1"): 1,
        (2, "2"): 1,
    }


def test_positions_are_consecutive_regardless_of_input_partitioning(
    as_if_large, skewed
):
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.orderBy("key", "id"))
    )
    assert collect_row_counts(
        with_position(skewed.repartition(5), ["key", "id"], "place")
    ) == collect_row_counts(expected_df)


def test_row_number_and_lead_match_window_functions_when_hot_key_spans_partitions(
    as_if_large, skewed
):
    df = skewed.selectExpr("coalesce(key % 50, -1) AS booking", "id % 11 AS time", "id")
    window = Window.partitionBy("booking").orderBy("time", "id")
    expected_df = df.select("*", row_number().over(window), lead("time").over(window))
    actual_df = with_row_number_and_lead(
        df, "booking", ["time", "id"], place="version", next_of="time", next_as="until"
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_exact_quantiles_match_sort_based_reference(spark, as_if_large):
    rng = random.Random(0)
    group_sizes = {None: 500, "hot": 3000, "": 3, "single": 1}
    values = {
        name: sorted(Decimal(rng.randrange(-300, 900)) / 100 for _ in range(size))
        for name, size in group_sizes.items()
    }
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [{"g": name, "v": v} for name in group_sizes for v in values[name]]
        )
    )
    probabilities = {
        "low": Fraction(1, 4),
        "near_low": Fraction(26, 100),
        "top": Fraction(1),
    }
    expected = [
        (
            name,
            size,
            *(values[name][math.ceil(size * p) - 1] for p in probabilities.values()),
        )
        for name, size in group_sizes.items()
    ]
    assert collect_row_counts(
        exact_quantiles(df, ["g"], "v", probabilities)
    ) == Counter(expected)


@pytest.mark.parametrize("edges_per_chunk", [2, 10_000])
def test_connected_components_of_path_star_cycle_and_pair(
    spark, configure, monkeypatch, edges_per_chunk
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_chunk)
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    subgraphs = [
        [(n, n + 1) for n in range(300)],
        [(-1, n) for n in range(1000, 1500)],
        [(2000 + n, 2000 + (n + 1) % 9) for n in range(9)],
        [(-5, 2**40), (2**40, -5)],
    ]
    edges_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [{"a": a, "b": b} for subgraph in subgraphs for a, b in subgraph]
        )
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    )


def test_group_aggregates_are_correct_for_hot_and_regular_keys(spark, as_if_large):
    df = spark.range(900, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 3) AS key"
    )
    result_df = with_group_aggregates(
        df, "key", {"first": F.min("id"), "size": count("*")}
    )
    assert "Broadcast" in get_executed_plan(result_df)
    assert set(collect_row_counts(result_df, "id", "first", "size")) == {
        (n, n - n % 3 + 1, 2) if n % 3 else (n, 0, 300) for n in range(900)
    }
