"""Structured Streaming jobs: request scoring and live volume and RFM tables.

Every stream writes through ``foreachBatch`` into a folder per micro-batch
id, overwritten when a batch is replayed after a failure, so a restart from
the checkpoint neither loses nor duplicates rows.  Aggregating streams run
in update mode: the state store keeps the running aggregates and each batch
writes the new values of the keys it changed; readers take the latest
version of every key.
"""
