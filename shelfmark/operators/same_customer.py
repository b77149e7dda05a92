"""Customer records that are likely the same person.

Records meet by id without regard to case, or by a shared postal code and names that agree. Only the best record of each group of
equal keys is looked up, so a frequent name never gives all its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.signups import full_postal_code


def suggest_merges(lines: DataFrame, signups: DataFrame) -> DataFrame:
    """customer_id, keep_id, matched_by for records that match one with more orders.

    Names agree if their last words are equal and their first words are equal or one is the other's initial, ignoring
    case, full stops and white space. ``keep_id`` is the match with most orders, then the smallest id.
    """
    seen = lines.select("customer_id", "customer_name", "postal_code").union(signups.select("customer_id", "customer_name", "postal_code"))
    orders = lines.groupBy("customer_id").agg(F.countDistinct("order_id").alias("_orders"))
    records = (
        seen.select("customer_id")
        .distinct()
        .join(orders, "customer_id", "left")
        .select("customer_id", F.struct((-F.coalesce("_orders", F.lit(0))).alias("less"), F.col("customer_id").alias("id")).alias("rank"))
    )
    words = F.filter(F.split(F.lower(F.replace("customer_name", F.lit("."), F.lit(""))), r"[\s ]+"), lambda w: w != "")
    names = (
        seen.select("customer_id", words.alias("_w"))
        .where(F.size("_w") > 0)
        .select("customer_id", F.get("_w", F.lit(0)).alias("first"), F.element_at("_w", -1).alias("last"))
        .distinct()
    )
    codes = seen.where("postal_code IS NOT NULL").select("customer_id", full_postal_code("postal_code").alias("code")).distinct()
    placed = names.join(codes, "customer_id").join(records, "customer_id")

    # Best record of each name at a code, then of all names with the same initial and of the initial alone.
    best = placed.groupBy("code", "last", "first").agg(F.min("rank").alias("best")).withColumn("initial", F.substring("first", 1, 1))
    is_initial = F.col("first") == F.col("initial")
    wider = best.groupBy("code", "last", "initial").agg(
        F.min("best").alias("any_first"), F.min(F.when(is_initial, F.col("best"))).alias("initial_only")
    )
    reached = best.join(wider, ["code", "last", "initial"]).select(
        "code", "last", "first", F.when(is_initial, F.col("any_first")).otherwise(F.least("best", "initial_only")).alias("by_name")
    )
    by_name = placed.join(reached, ["code", "last", "first"]).groupBy("customer_id").agg(F.min("by_name").alias("by_name"))
    by_id = records.groupBy(F.lower("customer_id").alias("lower_id")).agg(F.min("rank").alias("by_id"))
    found = (
        records.withColumn("lower_id", F.lower("customer_id"))
        .join(by_id, "lower_id")
        .join(by_name, "customer_id", "left")
        .select("customer_id", "lower_id", F.least("by_id", "by_name")["id"].alias("keep_id"))
    )
    return found.where(F.col("keep_id") != F.col("customer_id")).select(
        "customer_id", "keep_id", F.when(F.lower("keep_id") == F.col("lower_id"), "id").otherwise("name").alias("matched_by")
    )
