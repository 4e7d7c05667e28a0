"""Structured Streaming jobs over arriving GPS messages.

Every job reads Parquet files landing in a folder (one file per delivery), keeps
its progress in a checkpoint under the shared ``spark.checkpoint.dir`` and
writes through an exactly-once sink, so it can be stopped or lose executors and
be restarted without loss or repeats.
"""
