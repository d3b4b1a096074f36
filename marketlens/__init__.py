"""Marketplace analytics on Spark.

Business reports over sellers, orders and listing price snapshots, a listing job that turns collected search and
item API responses into flat tables and price statistics, and table-quality checks. Every job is a Spark
DataFrame plan, so the same code runs on a laptop and on a cluster.

Layout:

* ``marketlens.schemas``      declared table schemas, not-null columns and text length limits
* ``marketlens.session``      session settings and the shared working folder for checkpoints and streams
* ``marketlens.sources``      table readers and writers (saved tables, views, CSV export)
* ``marketlens.functions``    column expressions: dates, category keys, JSON fields
* ``marketlens.operators``    reusable DataFrame operators: dedup, top-k, row index, histograms, sketches
* ``marketlens.plans``        the queries themselves, DataFrame in and DataFrame out
* ``marketlens.streaming``    Structured Streaming versions of the incremental jobs
* ``marketlens.jobs``         one function per query taking ``(spark, base_dir)``
"""

__version__ = "0.3.0"
