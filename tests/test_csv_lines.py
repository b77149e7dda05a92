"""CSV export of order lines and the typed reader: exact round trip and word-style headers."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from shelfmark.sources.tables import ORDER_LINES_SCHEMA, read_order_lines_csv
from shelfmark.sources.writers import ROWS_PER_CSV_FILE, read_csv, write_csv


def _row(row_id, name, postal, ship_date, sales):
    values = {
        "row_id": row_id, "order_id": "US-2017-1", "order_date": "3/1/2017", "ship_date": ship_date,
        "ship_mode": "First Class", "customer_id": "AB-10000", "customer_name": "Made Up", "segment": "Consumer",
        "country": "United States", "city": "Springfield", "state": "Ohio", "postal_code": postal,
        "region": "East", "product_id": "OFF-PA-1", "category": "Office Supplies", "sub_category": "Paper",
        "product_name": name, "sales": sales, "received_at": dt.datetime(2017, 1, 4, 5, 6, 7, 123456),
    }
    return tuple(values[f.name] for f in ORDER_LINES_SCHEMA.fields)


# Made-up product names with the awkward characters an export holds.
ROWS = [
    _row(1, 'Desk 34" Wide, Oak', "43001", "5/1/2017", decimal.Decimal("10.5000")),
    _row(2, "Paper Pad  ", None, "", decimal.Decimal("-3.1250")),
    _row(3, " Chair\nTwo Lines", "1001", None, None),
    _row(4, "", "", "5/1/2017", decimal.Decimal("0.0100")),
]


def test_round_trip_is_exact(spark):
    src = spark.createDataFrame(ROWS, ORDER_LINES_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-lines-"), "lines")
    write_csv(src, path)
    got = sorted(read_order_lines_csv(spark, path).collect())
    assert got == sorted(src.collect())


def test_word_headers_and_bad_values(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-words-"), "export.csv")
    header = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,"
              "State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Received At")
    line = ('7,US-2016-9,1/2/2016,3/2/2016,Same Day,AB-1,"O\'Made, Up",Consumer,United States,Springfield,Ohio,,'
            'East,OFF-PA-1,Office Supplies,Paper,"Pad ""Deluxe""",not a number,2016-02-01T10:00:00Z')
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + line + "\n")
    (r,) = read_order_lines_csv(spark, path).collect()
    assert r.row_id == 7 and r.sub_category == "Paper" and r.customer_name == "O'Made, Up"
    assert r.product_name == 'Pad "Deluxe"' and r.postal_code is None and r.sales is None
    assert r.received_at == dt.datetime(2016, 2, 1, 10, 0, 0)


def test_one_task_writes_several_files(spark):
    rows = ROWS_PER_CSV_FILE + 1
    src = spark.range(0, rows, 1, 1)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-files-"), "numbers")
    write_csv(src, path)
    back = read_csv(spark, path, src.schema, multi_line=True)
    assert len(back.inputFiles()) == 2
    assert back.distinct().count() == back.count() == rows
