"""The sales and subscription data product, built from the library's operators.

Each public function takes ``(spark, base)`` - ``base`` is the folder holding
the raw Parquet tables - and returns a lazy DataFrame, except the jobs that
must write tables, which write under the session's shared folder and return
what they wrote, read back.
"""
