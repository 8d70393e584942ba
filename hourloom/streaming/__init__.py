"""Structured Streaming jobs that update tables as records, corrections and marks arrive.

Each job takes streaming DataFrames and its target tables, and returns a `DataStreamWriter` on
which the caller sets a checkpoint location and a trigger.

Time sheets can arrive months late and must still be counted, so no job uses a watermark. Running
totals are kept in Spark's state store. Each batch writes rows only for the keys it changed, and
readers select the latest row per key, so a batch's cost depends on its size, not on the history.

Every sink is idempotent when Spark replays a batch after a restart. Sinks identify batches by
batch ID, so a job's tables must always be used with the same checkpoint location.
"""
