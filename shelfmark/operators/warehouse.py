"""Normalizing clean lines into the eight warehouse tables, and checking them.

Surrogate ids of ship modes, categories and sub-categories follow first
appearance: the smallest ``row_id`` among clean lines carrying the value.
Those three dimensions are vocabularies (a handful of rows), so they are
numbered with a single small window after aggregation. Order lines are
numbered 1..n in ``row_id`` order with the range-partitioned numbering of
:mod:`shelfmark.operators.numbering`, which never gathers the fact table in
one task.

Dimensions built with ``distinct`` do not need resent copies removed first,
so only ``order_details`` pays for that shuffle. Joins to dimensions are left
to adaptive execution, which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.numbering import number_rows, number_small

WAREHOUSE_TABLES = (
    "ship_modes",
    "categories",
    "sub_categories",
    "customers",
    "locations",
    "products",
    "orders",
    "order_details",
)


def _first_appearance(lines: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    firsts = (
        lines.where(F.col(cols[-1]).isNotNull())
        .groupBy(*cols)
        .agg(F.min("row_id").alias("_first"))
    )
    return number_small(firsts, ["_first"], id_col).drop("_first")


def dim_ship_modes(lines: DataFrame) -> DataFrame:
    """ship_mode_id (1.. by first appearance), ship_mode_name; null modes are not modes."""
    return _first_appearance(lines, ["ship_mode"], "ship_mode_id").select(
        "ship_mode_id", F.col("ship_mode").alias("ship_mode_name")
    )


def dim_categories(lines: DataFrame) -> DataFrame:
    return _first_appearance(lines, ["category"], "category_id").select(
        "category_id", F.col("category").alias("category_name")
    )


def dim_sub_categories(lines: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """(category, sub-category) pairs numbered by first appearance, with the parent id."""
    cats = categories if categories is not None else dim_categories(lines)
    pairs = _first_appearance(lines, ["category", "sub_category"], "sub_category_id")
    return pairs.join(cats, pairs["category"] == cats["category_name"], "left").select(
        "sub_category_id", "category_id", F.col("sub_category").alias("sub_category_name")
    )


def dim_customers(lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, segment); ids compared case-sensitively."""
    return lines.select("customer_id", "customer_name", "segment").distinct()


def dim_locations(lines: DataFrame) -> DataFrame:
    """Distinct addresses; a postal code may appear in several rows."""
    return lines.select("postal_code", "city", "state", "country", "region").distinct()


def dim_products(lines: DataFrame, sub_categories: DataFrame | None = None) -> DataFrame:
    """Distinct (product_id, product_name, sub_category_id), names kept exactly.

    The sub-category id is found by sub-category name, so an id can carry
    several names and therefore several rows.
    """
    subs = sub_categories if sub_categories is not None else dim_sub_categories(lines)
    named = lines.select("product_id", "product_name", "sub_category").distinct()
    return (
        named.join(subs, named["sub_category"] == subs["sub_category_name"], "left")
        .select("product_id", "product_name", "sub_category_id")
        .distinct()
    )


def fact_orders(lines: DataFrame, ship_modes: DataFrame | None = None) -> DataFrame:
    """Distinct order headers with the ship-mode id; disagreeing lines give several rows."""
    modes = ship_modes if ship_modes is not None else dim_ship_modes(lines)
    headers = lines.select("order_id", "order_date", "ship_date", "ship_mode", "customer_id", "postal_code").distinct()
    return headers.join(modes, headers["ship_mode"] == modes["ship_mode_name"], "left").select(
        "order_id", "order_date", "ship_date", "ship_mode_id", "customer_id", "postal_code"
    )


def fact_order_details(deduped_lines: DataFrame) -> DataFrame:
    """One row per clean line, order_detail_id 1..n by ascending row_id, sales as given."""
    numbered = number_rows(deduped_lines.select("row_id", "order_id", "product_id", "sales"), ["row_id"], "order_detail_id")
    return numbered.select("order_detail_id", "order_id", "product_id", "sales")


def build_warehouse(lines: DataFrame, deduped_lines: DataFrame) -> dict[str, DataFrame]:
    """The eight tables. ``lines`` may hold resent copies; ``deduped_lines`` may not."""
    ship_modes = dim_ship_modes(lines)
    categories = dim_categories(lines)
    sub_categories = dim_sub_categories(lines, categories)
    return {
        "ship_modes": ship_modes,
        "categories": categories,
        "sub_categories": sub_categories,
        "customers": dim_customers(lines),
        "locations": dim_locations(lines),
        "products": dim_products(lines, sub_categories),
        "orders": fact_orders(lines, ship_modes),
        "order_details": fact_order_details(deduped_lines),
    }


def sales_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Order details joined back to their headers, customers, products and categories.

    Analytics read one product name per id (the smallest) and one address per
    postal code (the smallest city and state), so ids with several names or
    codes with several cities do not multiply lines.
    """
    products = tables["products"].groupBy("product_id").agg(
        F.min(F.struct("product_name", "sub_category_id")).alias("_p")
    ).select("product_id", "_p.*")
    locations = tables["locations"].groupBy("postal_code").agg(
        F.min(F.struct("city", "state", "country", "region")).alias("_l")
    ).select("postal_code", "_l.*")
    orders = tables["orders"].groupBy("order_id").agg(
        F.min(F.struct("order_date", "ship_date", "ship_mode_id", "customer_id", "postal_code")).alias("_o")
    ).select("order_id", "_o.*")
    customers = tables["customers"].groupBy("customer_id").agg(
        F.min(F.struct("customer_name", "segment")).alias("_c")
    ).select("customer_id", "_c.*")
    subs = tables["sub_categories"]
    cats = tables["categories"]
    return (
        tables["order_details"]
        .join(orders, "order_id", "left")
        .join(customers, "customer_id", "left")
        .join(locations, "postal_code", "left")
        .join(products, "product_id", "left")
        .join(subs, "sub_category_id", "left")
        .join(cats, "category_id", "left")
    )


# ---------------------------------------------------------------------------
# Constraint report
# ---------------------------------------------------------------------------


# Columns that must be unique, and whether nulls are forbidden too.
UNIQUE = (
    ("ship_modes", "ship_mode_id", True),
    ("categories", "category_id", True),
    ("sub_categories", "sub_category_id", True),
    ("customers", "customer_id", True),
    ("orders", "order_id", True),
    ("order_details", "order_detail_id", True),
    ("ship_modes", "ship_mode_name", False),
    ("categories", "category_name", False),
)
REFERENCES = (
    ("orders", "customer_id", "customers"),
    ("orders", "ship_mode_id", "ship_modes"),
    ("order_details", "order_id", "orders"),
    ("order_details", "product_id", "products"),
    ("products", "sub_category_id", "sub_categories"),
)


def _rows_by_value(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def _report(counts: DataFrame, table: str, violations: dict[str, Column]) -> DataFrame:
    """One row per constraint: the rows whose value meets the condition."""
    sums = F.array(
        *[
            F.struct(F.lit(name).alias("constraint_name"), F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("violations"))
            for name, bad in violations.items()
        ]
    )
    return counts.agg(sums.alias("_c")).select(F.lit(table).alias("table_name"), F.explode("_c").alias("_c")).select("table_name", "_c.*")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, constraint) with the number of violating rows (zero rows listed too).

    Duplicate keys count every row that shares the key. Each column is read once and reduced to rows per value, which is all
    that its constraints need. Meant for stored tables: computed ones would be computed again for each column.
    """
    value, checks = F.col("value"), []
    for table, col, required in UNIQUE:
        tests = {f"unique({col})": value.isNotNull() & (F.col("n") > 1)}
        if required:
            tests[f"not_null({col})"] = value.isNull()
        checks.append(_report(_rows_by_value(tables[table], col), table, tests))
    for table, col, parent in REFERENCES:
        known = tables[parent].select(F.col(col).alias("value")).distinct()
        orphans = _rows_by_value(tables[table], col).join(known, "value", "left_anti")
        checks.append(_report(orphans, table, {f"foreign_key({col} -> {parent}.{col})": value.isNotNull()}))
    return reduce(DataFrame.unionByName, checks)


class ConstraintViolation(Exception):
    """Raised when a load is asked to fail on any violated constraint."""


def enforce(report: DataFrame) -> None:
    """Fail when any constraint has violations (the report has one row per constraint)."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.constraint_name}={r.violations}" for r in bad)
        raise ConstraintViolation(f"constraint violations: {detail}")
