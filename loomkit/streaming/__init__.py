"""Structured Streaming versions of the jobs.

Stateless jobs (tokens, links) write with the Parquet file sink, which is
exactly-once through its own commit log. Stateful jobs run each micro-batch
through ``foreachBatch`` and record what changed under ``batch_id=<n>`` of a
changelog table, overwriting that partition: a micro-batch replayed after a
failure rewrites the same partition, so nothing is lost or counted twice.
The current table is the newest row per key across partitions.
"""
