"""shelfmark: retail order analytics on Spark DataFrames.

The library cleans and normalizes flat order-line exports into a star-schema
warehouse, audits data quality, reports on sales, customers, geography and
supply chain, mines affinity and market-basket rules, builds a customer and
product graph as vertex and edge tables, scores rule-based recommendations for
every customer in one job, and segments customers and predicts sales and
shipping times with MLlib.

Layout:

* ``shelfmark.functions`` - Column-expression helpers (date parsing, tiers,
  exact half-up rounding, filters).
* ``shelfmark.sources`` - table readers and writers (Parquet, CSV, JSON).
* ``shelfmark.operators`` - DataFrame-to-DataFrame operators.
* ``shelfmark.plans`` - end-to-end jobs of the form ``job(spark, data_dir)``
  that read the input tables from a folder and compose operators.
* ``shelfmark.streaming`` - Structured Streaming ingestion and rollups.
"""

__version__ = "0.1.0"
