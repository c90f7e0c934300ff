"""Brand identity clusters: brands linked by a shared barcode or brand code.

Brands that share a barcode, or share a non-NULL brand code, are the same
product line under different documents; chains of such links form one
cluster.  The cluster id is the least brand id in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.operators.components import connected_components
from rewardlens.session import checkpoint_dir
from rewardlens.sources.exports import default_output_root, read_export


def brand_clusters(brands: DataFrame) -> DataFrame:
    """(brand_id, cluster_id, cluster_size) for every brand document."""
    nodes = brands.select(F.col("_id").alias("node"))
    keys = brands.select(F.col("_id").alias("node"), F.explode(F.array(
        F.when(F.col("barcode").isNotNull(), F.concat(F.lit("barcode:"), F.col("barcode"))),
        F.when(F.col("brandCode").isNotNull(), F.concat(F.lit("code:"), F.col("brandCode"))),
    )).alias("key"))
    comps = connected_components(nodes, keys)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("brand_id"), F.col("component").alias("cluster_id"), "cluster_size")


def brand_identity_clusters(spark: SparkSession, export_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Cluster brand documents by shared barcodes and brand codes."""
    checkpoint_dir(spark)
    return brand_clusters(read_export(spark, export_dir, "brand_docs"))
