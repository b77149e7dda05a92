"""Writers create new folders and refuse to replace existing ones."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from shelfmark.sources.writers import write_csv, write_json_record, write_parquet


@pytest.mark.parametrize("writer", [write_parquet, write_csv, write_json_record])
def test_existing_path_is_never_replaced(spark, writer):
    path = os.path.join(tempfile.mkdtemp(prefix="writers-"), "table")
    writer(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    before = sorted(os.listdir(path))
    with pytest.raises(AnalysisException):
        writer(spark.createDataFrame([(2, "b")], "k int, v string"), path)
    assert sorted(os.listdir(path)) == before
