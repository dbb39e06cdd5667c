"""Structured Streaming versions of the jobs: files arrive in a folder and are processed incrementally.

Every job keeps its progress in a checkpoint folder and writes with an exactly-once sink: either
Spark's file sink, whose commit log lists only the files of completed batches, or ``foreachBatch``
writing each batch into its own folder with overwrite, so a replayed batch replaces its own output.
"""
