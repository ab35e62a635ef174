"""Jobs that apply operators and models to specific tables.

Every job takes a SparkSession and `data_dir`, the directory of its `<table>.parquet` inputs, and returns a DataFrame.
Jobs that also write files accept an `output_dir`, which defaults to a new directory in the cluster's shared directory.
Jobs that can be expressed in SQL have an equivalent DuckDB query in an adjacent `<job>.sql`; the tests compare the two.
"""
