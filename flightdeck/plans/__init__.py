"""The queries. Each module offers pure DataFrame functions plus ``run_*`` jobs of
(spark, data_dir) that read the input tables from ``data_dir`` and return the result."""
