import datetime as dt

import os
from decimal import Decimal

import pytest

from shelfmark.operators import quality as Q
from shelfmark.operators.profile import duplicate_rows
from shelfmark.plans import quality as QP
from tests.oracle import assert_same, duck

CASES = [
    ("dq_zip_leading_zero", QP.dq_zip_leading_zero, QP.DQ_ZIP_LEADING_ZERO_SQL),
    ("dq_nbsp", QP.dq_nbsp, QP.DQ_NBSP_SQL),
    ("dq_product_name_conflict", QP.dq_product_name_conflict, QP.DQ_PRODUCT_NAME_CONFLICT_SQL),
    ("dq_id_case", QP.dq_id_case, QP.DQ_ID_CASE_SQL),
    ("dq_same_day_late", QP.dq_same_day_late, QP.DQ_SAME_DAY_LATE_SQL),
    ("dq_ambiguous_city", QP.dq_ambiguous_city, QP.DQ_AMBIGUOUS_CITY_SQL),
    ("dq_double_space", QP.dq_double_space, QP.DQ_DOUBLE_SPACE_SQL),
    ("dq_missing_postal", QP.dq_missing_postal, QP.DQ_MISSING_POSTAL_SQL),
    ("dq_tiny_sale", QP.dq_tiny_sale, QP.DQ_TINY_SALE_SQL),
    ("dq_order_prefix", QP.dq_order_prefix, QP.DQ_ORDER_PREFIX_SQL),
    ("issue_summary", QP.issue_summary, QP.ISSUE_SUMMARY_SQL),
    ("short_postal_codes", QP.short_postal_codes, QP.SHORT_POSTAL_CODES_SQL),
    ("duplicate_product_ids", QP.duplicate_product_ids, QP.DUPLICATE_PRODUCT_IDS_SQL),
    ("numeric_summary", QP.numeric_summary, QP.NUMERIC_SUMMARY_SQL),
    ("sales_histogram", QP.sales_histogram, QP.SALES_HISTOGRAM_SQL),
    ("value_counts", QP.value_counts, QP.VALUE_COUNTS_SQL),
    ("distinct_values", QP.distinct_values, QP.DISTINCT_VALUES_SQL),
    ("duplicate_rows", QP.duplicate_rows, QP.DUPLICATE_ROWS_SQL),
    ("null_profile", QP.null_profile, QP.NULL_PROFILE_SQL),
    ("iqr_outliers", QP.iqr_outliers, QP.IQR_OUTLIERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", CASES[:10], ids=[c[0] for c in CASES[:10]])
def test_checks_on_odd_rows(spark, name, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duck(odd), sql, require_rows=False)


def test_audit_writes_findings_and_summary(spark, sf001, tmp_folder):
    out = os.path.join(tmp_folder, "audit")
    findings = QP.data_quality_audit(spark, sf001, out)
    assert_same(findings, duck(sf001), QP.DATA_QUALITY_AUDIT_SQL)
    assert spark.read.parquet(os.path.join(out, "summary")).count() > 0


def test_each_check_flags_its_defect_and_spares_near_misses(spark):
    # Made-up lines for the test: one defect and one clean near-miss per check.
    rows = [
        (1, "US-2016-1", "1/2/2016", "3/2/2016", "Same Day", "AB-1", "N", "Consumer", "United States", "X", "Ohio",
         "1234", "East", "P-1", "C", "S", "a\u00a0b", Decimal("0.5")),
        (2, "US-2016-2", "1/2/2016", "1/2/2016", "Same Day", "AB-2", "N", "Consumer", "United States", "Y", "Ohio",
         "12345", "East", "P-2", "C", "S", "a b", Decimal("1.0")),
        (3, "CA-2016-3", "1/2/2016", "2/2/2016", "First Class", "Ab-3", "N", "Consumer", "United States", "X", "Utah",
         None, "West", "P-3", "C", "S", "a  b", Decimal("2.0")),
    ]
    schema = ("row_id long, order_id string, order_date string, ship_date string, ship_mode string, customer_id string, "
              "customer_name string, segment string, country string, city string, state string, postal_code string, "
              "region string, product_id string, category string, sub_category string, product_name string, "
              "sales decimal(18,4)")
    from shelfmark.operators.cleaning import audit_lines
    from pyspark.sql import functions as F
    lines = audit_lines(spark.createDataFrame(rows, schema).withColumn("received_at", F.current_timestamp()))
    got = {(r.issue, r.row_id) for r in Q.all_findings(lines).collect()}
    assert ("zip_leading_zero", 1) in got and ("zip_leading_zero", 2) not in got
    assert ("nbsp", 1) in got and ("nbsp", 2) not in got
    assert ("same_day_late", 1) in got and ("same_day_late", 2) not in got
    assert ("tiny_sale", 1) in got and ("tiny_sale", 2) not in got
    assert ("id_case", 3) in got and ("id_case", 1) not in got
    assert ("double_space", 3) in got
    assert ("missing_postal", 3) in got
    assert ("ambiguous_city", 1) in got and ("ambiguous_city", 3) in got and ("ambiguous_city", 2) not in got
    assert ("order_prefix", None) in got


def test_duplicate_rows_tells_values_apart_and_shuffles_digests_only(spark):
    t = dt.datetime(2020, 1, 1, 0, 0, 0, 1)
    rows = [
        ("a", "bc", t), ("ab", "c", t), ("a", "bc", t), (None, "", t), ("", None, t), ("-", "", t), (None, None, None), (None, None, None),
        ("a", "bc", t + dt.timedelta(microseconds=1)), ("1:a", "", t), ("", "1:a", t),
    ]
    counts = duplicate_rows(spark.createDataFrame(rows, "x string, y string, at timestamp"))
    plan = counts._jdf.queryExecution().toString()
    assert "hashpartitioning(_row" in plan and "hashpartitioning(x" not in plan
    assert tuple(counts.first()) == (11, 2)
