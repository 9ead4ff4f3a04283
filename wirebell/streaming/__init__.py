"""Structured Streaming versions of the ingest, status, screen and notify jobs.

Every stream writes through ``foreachBatch`` into an append-only log table
partitioned by micro-batch id, and the maintained table is the log merged by
key on read with an idempotent rule.  The receipts stream keeps its running per-message
status in Spark's checkpointed state store (a streaming aggregation in update
mode), so each batch stores only the messages it changed.  A batch replayed after a failure appends rows equal
to the ones it wrote before, which the merge ignores, and the stream's
checkpoint skips batches already committed, so stopping and restarting never
changes the result.
"""
