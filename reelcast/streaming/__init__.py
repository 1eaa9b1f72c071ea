"""Structured Streaming jobs over the application log topic.

Every job reads the log as a stream, keeps its progress in a checkpoint and
writes idempotently per micro-batch, so a stop and restart from the
checkpoint neither loses nor repeats a record, and the final result does not
depend on how the stream was cut into batches.
"""
