"""Structured Streaming jobs that incrementally update tables as files arrive in a landing directory.

Each job stores its tables and checkpoints under one output directory. Writes are keyed by batch ID, so a job
can be stopped at any point and restarted without losing or duplicating input.

Results must not depend on how late a row arrives, which rules out watermarks. Jobs that only need a running
aggregate use Spark's state store. Where the state would have to hold the full history, each batch instead reads
only the affected days or months of the stored table.
"""
