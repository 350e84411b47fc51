"""Built-in reports and jobs over a folder of fleet tables, each a function taking `(spark, data_dir)`.

Queries that write output use a new folder under `spark.checkpoint.dir`; to choose the path, call the job
in `hangarcast.plans` or `hangarcast.streaming` directly. Where the result can be expressed in plain SQL,
the function has a matching `*_SQL` constant (DuckDB dialect), and the tests compare the two.
"""
