import datetime as dt

import pytest
from shelfmark.plans import reports as RP
from shelfmark.plans.common import load_clean
from tests.oracle import assert_same, duck

CASES = [
    ("customer_value", RP.customer_value, RP.CUSTOMER_VALUE_SQL),
    ("customer_lifetime", RP.customer_lifetime, RP.CUSTOMER_LIFETIME_SQL),
    ("purchase_frequency", RP.purchase_frequency, RP.PURCHASE_FREQUENCY_SQL),
    ("customer_quartile_tier", RP.customer_quartile_tier, RP.CUSTOMER_QUARTILE_TIER_SQL),
    ("shipping_features", RP.shipping_features, RP.SHIPPING_FEATURES_SQL),
    ("calendar_features", RP.calendar_features, RP.CALENDAR_FEATURES_SQL),
    ("line_features", RP.line_features, RP.LINE_FEATURES_SQL),
    ("product_features", RP.product_features, RP.PRODUCT_FEATURES_SQL),
    ("customer_profile_table", RP.customer_profile_table, RP.CUSTOMER_PROFILE_TABLE_SQL),
    ("customer_subcategory_stats", RP.customer_subcategory_stats, RP.CUSTOMER_SUBCATEGORY_STATS_SQL),
    ("filter_domains", RP.filter_domains, RP.FILTER_DOMAINS_SQL),
    ("kpis", RP.kpis, RP.KPIS_SQL),
    ("monthly_revenue", RP.monthly_revenue, RP.MONTHLY_REVENUE_SQL),
    ("revenue_by_category", RP.revenue_by_category, RP.REVENUE_BY_CATEGORY_SQL),
    ("revenue_by_segment", RP.revenue_by_segment, RP.REVENUE_BY_SEGMENT_SQL),
    ("top_sub_categories", RP.top_sub_categories, RP.TOP_SUB_CATEGORIES_SQL),
    ("clv_by_segment", RP.clv_by_segment, RP.CLV_BY_SEGMENT_SQL),
    ("sales_by_state", RP.sales_by_state, RP.SALES_BY_STATE_SQL),
    ("top_states", RP.top_states, RP.TOP_STATES_SQL),
    ("top_cities", RP.top_cities, RP.TOP_CITIES_SQL),
    ("top_customers", RP.top_customers, RP.TOP_CUSTOMERS_SQL),
    ("item_buyers", RP.item_buyers, RP.ITEM_BUYERS_SQL),
    ("top_products_by_sales", RP.top_products_by_sales, RP.TOP_PRODUCTS_BY_SALES_SQL),
    ("customer_product_stats", RP.customer_product_stats, RP.CUSTOMER_PRODUCT_STATS_SQL),
    ("ship_mode_usage", RP.ship_mode_usage, RP.SHIP_MODE_USAGE_SQL),
    ("top_sales_lines", RP.top_sales_lines, RP.TOP_SALES_LINES_SQL),
    ("warehouse_status", RP.warehouse_status, RP.WAREHOUSE_STATUS_SQL),
    ("carrier_status", RP.carrier_status, RP.CARRIER_STATUS_SQL),
    ("inventory_levels", RP.inventory_levels, RP.INVENTORY_LEVELS_SQL),
    ("delay_diagnosis", RP.delay_diagnosis, RP.DELAY_DIAGNOSIS_SQL),
    ("warehouse_routing", RP.warehouse_routing, RP.WAREHOUSE_ROUTING_SQL),
    ("stock_coverage", RP.stock_coverage, RP.STOCK_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)
