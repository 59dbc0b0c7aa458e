"""Incremental jobs on Structured Streaming.

Each job reads a folder of Parquet files as a stream, saves its progress in a
checkpoint folder, and writes idempotently per micro-batch (a replayed batch
overwrites its own output), so a stopped job restarted from its checkpoint
loses nothing and applies nothing twice.  Results never depend on how rows
were cut into batches: every job keeps state that converges to the batch job
over all rows.
"""
