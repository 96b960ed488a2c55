"""Structured Streaming jobs over landed files.

Each stream reads a landing directory with Spark's file source (new files
only, durable progress in the checkpoint location) and handles every
micro-batch with ``foreachBatch``. State that must survive restarts (seen
keys, winners, the running maximum event time) lives in small Parquet tables
written per epoch: a replayed epoch overwrites its own folders, and state is
always read from earlier epochs only, so a restart neither loses nor repeats
anything.
"""
