"""Removing resent copies of order lines without shuffling the lines that have none."""

from __future__ import annotations

from shelfmark.operators import cleaning
from shelfmark.plans.common import load_clean, store_clean
from shelfmark.plans.quality import data_quality_audit
from shelfmark.sources.tables import read_order_lines


def test_every_row_id_stays_once(spark, monkeypatch):
    # Made-up lines: some row ids come two or three times, and two lines without an id are copies of each other.
    ids = [*range(500), *range(0, 500, 7), *range(0, 500, 21), None, None]
    lines = spark.createDataFrame([(i, f"name {i}") for i in ids], "row_id long, product_name string").repartition(5)
    expected = sorted(map(tuple, cleaning.dedupe_lines(lines).collect()), key=str)
    assert sorted(map(tuple, cleaning.drop_copies(lines).collect()), key=str) == expected
    monkeypatch.setattr(cleaning, "COPY_MARKS", 64)  # so few marks that most lines share one with a repeated line
    assert sorted(map(tuple, cleaning.drop_copies(lines).collect()), key=str) == expected


def test_lines_without_copies_stay_in_place(spark):
    lines = spark.range(1000, numPartitions=4).selectExpr("id AS row_id", "concat('name ', id) AS product_name")
    assert [r.row_id for r in cleaning.drop_copies(lines).collect()] == list(range(1000))


def test_stored_lines_keep_the_order_of_the_export(spark, sf001):
    stored = [r.row_id for r in store_clean(spark, sf001, ["row_id", "order_id"]).coalesce(1).collect()]
    once = [r.row_id for r in load_clean(spark, sf001, dedupe=False).groupBy("row_id").count().where("count = 1").collect()]
    given = [r.row_id for r in load_clean(spark, sf001, dedupe=False).select("row_id").coalesce(1).collect()]
    assert sorted(stored) == sorted(set(given))
    assert [i for i in stored if i in set(once)] == [i for i in given if i in set(once)]


def test_audit_stores_the_lines_once_for_all_checks(spark, sf001, tmp_path):
    data_quality_audit(spark, sf001, str(tmp_path / "audit"))
    lines = spark.read.parquet(str(tmp_path / "audit" / "lines"))
    assert lines.count() == lines.select("row_id").distinct().count() == read_order_lines(spark, sf001).select("row_id").distinct().count()
