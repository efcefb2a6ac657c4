"""Customer identity clusters across CRM and ERP.

Customer numbers from all three customer sources are normalised to one spelling; a CRM
row links its customer id to its number. Clusters are the connected components of that
graph, so chains of any length are followed to the end. Nodes are numbered first, so the
search works on long ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rules import normalise_customer_number
from strata.operators.components import component_labels
from strata.operators.keys import dense_key
from strata.session import ensure_checkpoint_dir
from strata.sources.tables import read_sources

_NUMBER, _ID = "N:", "I:"


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has one string column ``node``; ``edges`` has ``src`` and ``dst``. Returns
    ``node``, ``node_id`` and ``component_id``, where ids number the nodes 1..N in
    ascending text order, so the smallest id of a component is its smallest node and
    the propagation aggregates long values only.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    all_nodes = (nodes.select("node").unionByName(edges.select(F.col("src").alias("node")))
                 .unionByName(edges.select(F.col("dst").alias("node"))).where(F.col("node").isNotNull()).distinct())
    ids = dense_key(all_nodes, "node_id", [F.col("node").asc()]).df.checkpoint(eager=True)
    src_ids = ids.select(F.col("node").alias("src"), F.col("node_id").alias("s"))
    dst_ids = ids.select(F.col("node").alias("dst"), F.col("node_id").alias("d"))
    pairs = edges.join(src_ids, "src").join(dst_ids, "dst").select("s", "d")
    labels, _ = component_labels(pairs.select(F.col("s").alias("src"), F.col("d").alias("dst")))
    linked = labels.select(F.col("node").alias("node_id"), F.col("label").alias("component_id"))
    return (ids.join(linked, "node_id", "left")
            .select("node", "node_id", F.coalesce("component_id", "node_id").alias("component_id")))


def identity_clusters_from(cust_info: DataFrame, cust_az12: DataFrame, loc_a101: DataFrame) -> DataFrame:
    """One row per normalised customer number with its cluster key and cluster sizes."""
    numbers = reduce(DataFrame.unionByName, [
        df.select(normalise_customer_number(c).alias("number"))
        for df, c in ((cust_info, "cst_key"), (cust_az12, "CID"), (loc_a101, "CID"))
    ]).where(F.col("number").isNotNull())
    ids = cust_info.where(F.col("cst_id").isNotNull()).select(F.col("cst_id").cast("string").alias("id"))
    nodes = (numbers.select(F.concat(F.lit(_NUMBER), "number").alias("node"))
             .unionByName(ids.select(F.concat(F.lit(_ID), "id").alias("node"))))
    edges = (cust_info.where(F.col("cst_id").isNotNull())
             .select(F.concat(F.lit(_ID), F.col("cst_id").cast("string")).alias("src"),
                     F.concat(F.lit(_NUMBER), normalise_customer_number("cst_key")).alias("dst"))
             .where(F.col("dst").isNotNull()))
    comp = connected_components(nodes, edges)
    is_number = F.col("node").startswith(_NUMBER)
    number = F.col("node").substr(F.lit(len(_NUMBER) + 1), F.lit(2**31 - 1))
    # Node ids follow text order and every number shares one prefix, so the smallest
    # number id of a component names its smallest customer number.
    sizes = comp.groupBy("component_id").agg(
        F.min(F.when(is_number, F.col("node_id"))).alias("__key_id"),
        F.count(F.when(~is_number, 1)).alias("cluster_ids"),
        F.count(F.when(is_number, 1)).alias("cluster_numbers"))
    names = comp.where(is_number).select(F.col("node_id").alias("__key_id"), number.alias("cluster_key"))
    numbers = comp.where(is_number).select(number.alias("customer_number"), "component_id")
    return (numbers.join(sizes, "component_id").join(names, "__key_id")
            .select("customer_number", "cluster_key", F.col("cluster_ids").cast("long"),
                    F.col("cluster_numbers").cast("long")))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer numbers and ids of CRM and ERP linked into identity clusters."""
    src = read_sources(spark, root, ["cust_info", "cust_az12", "loc_a101"])
    return identity_clusters_from(src["cust_info"], src["cust_az12"], src["loc_a101"])
