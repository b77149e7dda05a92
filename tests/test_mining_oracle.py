import pytest

from shelfmark.plans import mining
from tests.oracle import assert_same, duck

CASES = [
    ("segment_subcategory", mining.segment_subcategory, mining.SEGMENT_SUBCATEGORY_SQL),
    ("region_subcategory", mining.region_subcategory, mining.REGION_SUBCATEGORY_SQL),
    ("clv_subcategory", mining.clv_subcategory, mining.CLV_SUBCATEGORY_SQL),
    ("segment_region_subcategory", mining.segment_region_subcategory, mining.SEGMENT_REGION_SUBCATEGORY_SQL),
    ("category_subcategory", mining.category_subcategory, mining.CATEGORY_SUBCATEGORY_SQL),
    ("seasonal", mining.seasonal, mining.SEASONAL_SQL),
    ("recency_subcategory", mining.recency_subcategory, mining.RECENCY_SUBCATEGORY_SQL),
    ("combo_product", mining.combo_product, mining.COMBO_PRODUCT_SQL),
    ("segment_pricetier", mining.segment_pricetier, mining.SEGMENT_PRICETIER_SQL),
    ("pricetier_subcategory", mining.pricetier_subcategory, mining.PRICETIER_SUBCATEGORY_SQL),
    ("subcategory_product", mining.subcategory_product, mining.SUBCATEGORY_PRODUCT_SQL),
    ("product_cooccurrence", mining.product_cooccurrence, mining.PRODUCT_COOCCURRENCE_SQL),
    ("customer_similarity", mining.customer_similarity, mining.CUSTOMER_SIMILARITY_SQL),
    ("subcategory_complement", mining.subcategory_complement, mining.SUBCATEGORY_COMPLEMENT_SQL),
    ("subcat_cross_recommend", mining.subcat_cross_recommend, mining.SUBCAT_CROSS_RECOMMEND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_miner_matches_sql(spark, sf001, name, job, sql):
    con = duck(sf001)
    # Some miners legitimately find nothing at this scale; the statement must still agree.
    assert_same(job(spark, sf001), con, sql, require_rows=False)
