"""vetted: audited analytical tables on Apache Spark.

The library materialises models as full, incremental or history-keeping
tables, stops bad data with blocking audits, watches it with non-blocking
checks and profiles, and answers measure, dimension and metric questions
over the validated tables.  Every operator is an ordinary DataFrame, Spark
SQL or Structured Streaming job, so Catalyst plans it and the cluster runs it.

Packages:

* ``vetted.sources``   - reading declared tables, seeds and databases.
* ``vetted.functions`` - column expressions shared by many models.
* ``vetted.operators`` - reusable operators: deduplication, audits, checks,
  profiling, measures, history, incremental writes, comparison.
* ``vetted.plans``     - the sales and subscription data product built from
  those operators (one function per model or report).
* ``vetted.streaming`` - the same models kept current from streams.
"""

__version__ = "0.1.0"
