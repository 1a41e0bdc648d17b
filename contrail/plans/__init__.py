"""Named jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
The DataFrame-level building blocks next to each job take DataFrames, so they
can be reused on other inputs (a stream batch, a test table).
"""
