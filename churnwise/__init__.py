"""churnwise: subscriber retention analytics on Apache Spark.

The package is organised by role:

* ``functions``  -- column expressions (text-to-number coercion, label rules, bands).
* ``operators``  -- DataFrame-to-DataFrame building blocks (cleaning, quality checks,
  aggregates, exact and approximate quantiles, distributions, evaluation metrics,
  sampling, feature encoding, distributed logistic regression, change-feed logic).
* ``sources``    -- readers and writers (Parquet tables, CSV files, landed CSV
  extract lines, file selection by glob).
* ``plans``      -- the end-to-end jobs: each takes ``(spark, data_dir)`` and returns
  a DataFrame; reference SQL for the jobs that have a fixed answer sits beside them.
* ``streaming``  -- Structured Streaming jobs over the subscriber change feed.
"""

__version__ = "0.1.0"
