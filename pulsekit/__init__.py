"""pulsekit: product and marketing analytics as Spark DataFrame jobs.

The package is organised in layers:

* ``sources``   – readers and writers (Parquet, delimited text, JDBC, partitioned tables, outboxes);
* ``functions`` – column expressions (time grains, rounding, ratios, p-values, text helpers);
* ``operators`` – reusable DataFrame -> DataFrame building blocks (cleaning, profiling, windows,
  funnels, statistical tests, HTML extraction);
* ``plans``     – the analyses themselves, one module per domain, each exposing operators that take
  DataFrames and ``*_job(spark, tables_dir)`` entry points that read the raw tables;
* ``streaming`` – Structured Streaming versions of the monitoring jobs.

Every operator returns a lazy DataFrame; nothing collects data to the driver.
"""

__version__ = "0.1.0"
