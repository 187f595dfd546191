"""Models kept current from streams of landed files (Structured Streaming).

Each job reads a folder of Parquet files as a stream with a fixed schema and
processes it with ``foreachBatch``.  Every micro-batch merges into a state
table with an order-independent, idempotent rule and writes a new version;
a log of committed epochs makes a replayed epoch a no-op, and the stream's
checkpoint makes a restarted job resume where it stopped.
"""
