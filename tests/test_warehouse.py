import os

import pytest

from shelfmark.operators.warehouse import REFERENCES, UNIQUE, WAREHOUSE_TABLES, ConstraintViolation, check_constraints, enforce
from shelfmark.plans import warehouse as WH
from tests.oracle import assert_same, duck

TABLE_KEYS = {
    "ship_modes": ["ship_mode_id", "ship_mode_name"],
    "categories": ["category_id", "category_name"],
    "sub_categories": ["sub_category_id"],
    "customers": ["customer_id"],
    "products": ["product_id", "sub_category_id"],
    "order_details": ["order_detail_id", "order_id", "product_id"],
}

CASES = [
    ("parse_dates", WH.parse_dates, WH.PARSE_DATES_SQL),
    ("drop_missing_postal", WH.drop_missing_postal, WH.DROP_MISSING_POSTAL_SQL),
    ("dim_ship_modes", WH.dim_ship_modes, WH.DIM_SHIP_MODES_SQL),
    ("dim_categories", WH.dim_categories, WH.DIM_CATEGORIES_SQL),
    ("dim_sub_categories", WH.dim_sub_categories, WH.DIM_SUB_CATEGORIES_SQL),
    ("dim_customers", WH.dim_customers, WH.DIM_CUSTOMERS_SQL),
    ("dim_locations", WH.dim_locations, WH.DIM_LOCATIONS_SQL),
    ("dim_products", WH.dim_products, WH.DIM_PRODUCTS_SQL),
    ("fact_orders", WH.fact_orders, WH.FACT_ORDERS_SQL),
    ("fact_order_details", WH.fact_order_details, WH.FACT_ORDER_DETAILS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_table_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_load_warehouse_writes_eight_tables(spark, sf001, tmp_folder):
    out = os.path.join(tmp_folder, "wh")
    report = WH.load_warehouse(spark, sf001, out)
    assert_same(report, duck(sf001), WH.LOAD_WAREHOUSE_SQL)
    # orders are stored by order year
    current = WH.latest_load(spark, out)
    assert any(d.startswith("order_year=") for d in os.listdir(os.path.join(current, "orders")))
    tables = WH.read_warehouse(spark, out)
    assert set(tables["orders"].columns) == {"order_id", "order_date", "ship_date", "ship_mode_id", "customer_id", "postal_code"}


def test_a_second_load_replaces_the_first_for_readers(spark, sf001, tmp_folder):
    out = os.path.join(tmp_folder, "wh-twice")
    WH.load_warehouse(spark, sf001, out)
    first = WH.latest_load(spark, out)
    WH.load_warehouse(spark, sf001, out)
    second = WH.latest_load(spark, out)
    assert second > first and os.path.isdir(first)
    # a load that never finished (no manifest) is not read
    os.makedirs(os.path.join(out, "load=99999999T999999999999-unfinished", "customers"))
    assert WH.latest_load(spark, out) == second


def test_order_detail_ids_are_gap_free(spark, sf01):
    df = WH.fact_order_details(spark, sf01)
    stats = df.selectExpr("min(order_detail_id)", "max(order_detail_id)", "count(*)", "count(distinct order_detail_id)").first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_constraints_report_and_fail(spark, sf001, tmp_folder):
    stored = os.path.join(tmp_folder, "wh-checked")
    WH.load_warehouse(spark, sf001, stored)
    t = {name: df.toPandas() for name, df in WH.read_warehouse(spark, stored).items()}
    expected = {}
    for table, col, required in UNIQUE:
        expected[table, f"unique({col})"] = int(t[table][col].dropna().duplicated(keep=False).sum())
        if required:
            expected[table, f"not_null({col})"] = int(t[table][col].isna().sum())
    for table, col, parent in REFERENCES:
        expected[table, f"foreign_key({col} -> {parent}.{col})"] = int((~t[table][col].dropna().isin(t[parent][col])).sum())
    report = WH.check_constraints(spark, sf001, warehouse_dir=stored)
    assert {(r.table_name, r.constraint_name): r.violations for r in report.collect()} == expected
    assert len(expected) == 19


def test_broken_references_are_counted(spark):
    tables = {name: spark.createDataFrame([], ", ".join(f"{c} int" for c in cols)) for name, cols in TABLE_KEYS.items()}
    tables["orders"] = spark.createDataFrame([(1, 7, 1), (1, 7, None), (None, None, 1)], "order_id int, customer_id int, ship_mode_id int")
    report = check_constraints(tables)
    with pytest.raises(ConstraintViolation):
        enforce(report)
    got = {(r.table_name, r.constraint_name): r.violations for r in report.collect()}
    assert {k: v for k, v in got.items() if v} == {
        ("orders", "unique(order_id)"): 2,
        ("orders", "not_null(order_id)"): 1,
        ("orders", "foreign_key(customer_id -> customers.customer_id)"): 2,
        ("orders", "foreign_key(ship_mode_id -> ship_modes.ship_mode_id)"): 2,
    }


def test_csv_round_trip_is_lossless(spark, sf001, tmp_folder):
    back = WH.export_tables(spark, sf001, os.path.join(tmp_folder, "csv"))
    assert set(os.listdir(os.path.join(tmp_folder, "csv"))) == set(WAREHOUSE_TABLES)
    original = WH.fact_order_details(spark, sf001)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in original.schema]
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_sales_sql_binds_parameters(spark, sf001):
    df = WH.sales_sql(spark, sf001, args={"start_date": "2016-01-01", "end_date": "2016-12-31"})
    assert df.count() > 0
