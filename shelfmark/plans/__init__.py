"""End-to-end jobs: ``job(spark, data_dir, ...)`` reads the input tables in
``data_dir`` and returns (and, for jobs with outputs, writes) the result."""
