"""Structured Streaming jobs over the rating topic and landing log files.

Every job keeps a checkpoint: a restart resumes after the last committed
micro-batch.  Batch outputs are written with dynamic partition overwrite keyed by
the micro-batch id, so a retried batch rewrites exactly its own rows.
"""
