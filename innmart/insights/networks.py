"""Account networks: connected components of travel agents and companies linked by shared bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from innmart.functions.measures import is_valid_account
from innmart.operators.components import connected_components
from innmart.operators.lookup import lookup_join
from innmart.sources.datasets import read_staged
from innmart.sources.scratch import materialize


def find_account_networks(staged: DataFrame) -> DataFrame:
    """Return each linked agent and company with its network's id (the lowest agent id) and size."""
    # Account numbers are positive, so negating company ids avoids node id collisions with agents.
    edges = materialize(
        staged.where(is_valid_account("agent") & is_valid_account("company"))
        .groupBy(col("agent").alias("a"), (-col("company")).alias("b"))
        .count()
    )
    node_components = connected_components(edges.select("a", "b"))
    is_agent = col("node") > 0
    agent_bookings = edges.groupBy(col("a").alias("node")).agg(
        F.sum("count").alias("bookings")
    )
    networks = materialize(
        node_components.join(agent_bookings, "node", "left")
        .groupBy("component")
        .agg(
            F.min(when(is_agent, col("node"))).alias("network_id"),
            count("*").alias("network_parties"),
            F.sum("bookings").alias("network_bookings"),
        )
    )
    return lookup_join(node_components, networks, ["component"], "inner").select(
        when(is_agent, "agent").otherwise("company").alias("party_type"),
        F.abs("node").alias("party_id"),
        "network_id",
        "network_parties",
        "network_bookings",
    )


def agent_company_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group travel agents and companies into networks linked directly or transitively by shared bookings."""
    return find_account_networks(read_staged(spark, data_dir))
