"""Incremental and streaming variants of the jobs, on Structured Streaming.

Each job keeps its progress in a checkpoint folder: the file sources record which files
earlier runs committed, so a run takes only new files, and ``trigger(availableNow=True)``
processes what is there and stops. Writes made from ``foreachBatch`` are keyed by the batch
id, so a batch retried after a failure replaces its own output instead of adding to it.
"""
