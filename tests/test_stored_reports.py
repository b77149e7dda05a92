"""Reports and catalogs that are read back from stored tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfmark.plans import mining, warehouse
from shelfmark.plans.common import load_clean
from tests.oracle import assert_same, duck


def test_reports_read_the_newest_finished_load(spark, sf001, tmp_folder):
    folder = os.path.join(tmp_folder, "reports")
    warehouse.load_warehouse(spark, sf001, folder)
    assert_same(warehouse.warehouse_reports(spark, sf001, folder), duck(sf001), warehouse.WAREHOUSE_REPORTS_SQL)


def test_readable_catalog_survives_csv(spark, sf001):
    rows = mining.readable_rule_catalog(spark, sf001).collect()
    assert rows and len({r.rule_id for r in rows}) == len(rows)
    lines = load_clean(spark, sf001)
    names = {r[0]: r[1] for r in lines.groupBy("product_id").agg(F.min("product_name")).collect()}
    for r in rows:
        for side, name in ((r.antecedent, r.antecedent_product), (r.consequent, r.consequent_product)):
            kind, _, key = side.partition(":")
            assert name == (names[key] or key if kind in ("Product", "Bought") else None)
        assert str(r.lift) in r.explanation
