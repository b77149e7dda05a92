"""Results other than fitted models do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from shelfmark.operators import affinity as A
from shelfmark.operators import features as FT
from shelfmark.operators import quality as Q
from shelfmark.operators import reports as R
from shelfmark.operators import warehouse as W
from shelfmark.operators.cleaning import audit_lines, clean_lines
from shelfmark.sources.tables import read_order_lines

JOBS = {
    "kpis": lambda raw: R.kpis(clean_lines(raw)),
    "monthly_revenue": lambda raw: R.monthly_revenue(clean_lines(raw)),
    "customer_value": lambda raw: FT.customer_value(clean_lines(raw)),
    "segment_subcategory": lambda raw: A.segment_subcategory(clean_lines(raw, dedupe=False)),
    "product_cooccurrence": lambda raw: A.product_cooccurrence(clean_lines(raw, dedupe=False)),
    "order_details": lambda raw: W.fact_order_details(clean_lines(raw)),
    "issue_summary": lambda raw: Q.issue_summary(Q.all_findings(audit_lines(raw))),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_under_other_partitioning(spark, sf001, name):
    raw = read_order_lines(spark, sf001)
    first = sorted(tuple(r) for r in JOBS[name](raw).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        spread = raw.repartition(7, "customer_id")
        second = sorted(tuple(r) for r in JOBS[name](spread).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first and first == second
