"""Publishing a warehouse model in which the declared keys and relationships hold.

The exports repeat users, name users that they lack, and hold items whose brand
code no brand carries.  The published model has one row per user, stands in for
missing users and brands with rows that hold only their key, and gives each
item the brand that it most likely belongs to.

The four tables are written to a folder of their own and checked there.  Only
then is that folder named in the small table ``published_model``, which readers
follow, so all four tables change at once or not at all.
"""

from __future__ import annotations

import posixpath
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.operators.items import ITEM_LIST, items_column
from rewardlens.operators.relational import orphans
from rewardlens.plans import model
from rewardlens.plans.links import resolve_brands
from rewardlens.session import checkpoint_dir, remove_folder, scratch_folder
from rewardlens.sources.exports import default_output_root, read_export
from rewardlens.sources.sinks import read_table, save_table

PUBLISHED = "published_model"
KEYS = {"brand": "brand_id", "user": "user_id", "receipt": "receipt_id", "receiptitem": "receipt_item_id"}
REFERENCES = (("receipt", "user_id", "user"), ("receiptitem", "receipt_id", "receipt"), ("receiptitem", "brand_id", "brand"))
LINKS = {"receipt": "user_id", "receiptitem": "brand_id"}


def code_id() -> Column:
    """The id of a brand that is known by its code alone.  Exported ids have no colon."""
    return F.concat(F.lit("code:"), "brand_code")


def violations(tables: dict[str, DataFrame]) -> list[str]:
    """The keys that are NULL or repeated, and the references without a parent, in words."""
    found = []
    for name, key in KEYS.items():
        repeated = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNull() | (F.col("n") > 1))
        if not repeated.isEmpty():
            found.append(f"{name}.{key} is NULL or repeated")
    for child, key, parent in REFERENCES:
        # Distinct first: a very active user is then one row.
        named = tables[child].select(key).where(F.col(key).isNotNull()).distinct()
        if not orphans(named, tables[parent], key, KEYS[parent]).isEmpty():
            found.append(f"{child}.{key} names a missing {parent}")
    return found


def write_tables(brands: DataFrame, users: DataFrame, receipts: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the four repaired tables under ``folder`` and return them as saved."""
    spark, tables = brands.sparkSession, {}

    def save(name: str, rows: DataFrame) -> None:
        save_table(rows, folder, name)
        tables[name] = read_table(spark, folder, name)

    with scratch_folder(spark, "parsed-receipts") as parsed:
        receipts.withColumn(ITEM_LIST, items_column(receipts)).write.parquet(parsed)
        receipts = spark.read.parquet(parsed)
        save("receipt", model.receipt_table(receipts))
        items = resolve_brands(model.receipt_item_table(receipts), brands)
        save("receiptitem", items.withColumn("brand_id", F.coalesce("brand_id", code_id()))
             .select(*model.RECEIPT_ITEM_COLUMNS, "brand_id"))
    exported = model.brand_table(brands)
    codes = tables["receiptitem"].select("brand_code").where("brand_code IS NOT NULL").distinct()
    coded = orphans(codes, exported, "brand_code", "brand_code").withColumn("brand_id", code_id())
    save("brand", exported.unionByName(coded, allowMissingColumns=True))
    known = model.user_table(users.dropDuplicates(["_id"]))
    named = tables["receipt"].select("user_id").where("user_id IS NOT NULL").distinct()
    save("user", known.unionByName(orphans(named, known, "user_id", "user_id"), allowMissingColumns=True))
    return tables


def publish_model(brands: DataFrame, users: DataFrame, receipts: DataFrame, root: str) -> DataFrame:
    """Build, check and publish the model under ``root``; return how each table's rows came about.

    Raises ValueError if a check fails.  The model published before then stays.
    """
    spark = brands.sparkSession
    folder = posixpath.join(root, "clean_model", uuid.uuid4().hex)
    try:
        tables = write_tables(brands, users, receipts, folder)
        if broken := violations(tables):
            raise ValueError("not published: " + "; ".join(broken))
        user_ids = users.agg(F.count(F.lit(1)).alias("source_rows"),
                             (F.count(F.lit(1)) - F.count_distinct("_id")).alias("removed"))
        sources = {"brand": brands.agg(F.count(F.lit(1)).alias("source_rows")), "user": user_ids}
        counts = []
        for name, table in tables.items():
            linked = F.count(LINKS[name]) if name in LINKS else F.lit(None).cast("bigint")
            own = table.agg(F.count(F.lit(1)).alias("rows"), linked.alias("linked"))
            # Receipts and items are neither left out nor added.
            source = sources.get(name, own.select(F.col("rows").alias("source_rows")))
            removed = F.col("removed") if name == "user" else F.lit(0).cast("bigint")
            counts.append(source.crossJoin(own).select(  # one row each
                F.lit(name).alias("table_name"), "source_rows", removed.alias("removed"),
                (F.col("rows") - F.col("source_rows") + removed).alias("added"), "rows", "linked",
                F.lit(folder).alias("folder")))
        save_table(reduce(DataFrame.unionByName, counts).coalesce(1), root, PUBLISHED)
    except Exception:
        remove_folder(spark, folder)
        raise
    return read_table(spark, root, PUBLISHED).drop("folder")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the model last published under ``root``."""
    folder = read_table(spark, root, PUBLISHED).where(F.col("table_name") == name).first().folder
    return read_table(spark, folder, name)


def publish_clean_model(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the repaired model of an export folder; one row per table with its source, removed, added and linked rows."""
    checkpoint_dir(spark)
    exports = [read_export(spark, export_dir, name) for name in ("brand_docs", "user_docs", "receipt_docs")]
    return publish_model(*exports, out_dir or default_output_root(spark, export_dir))
