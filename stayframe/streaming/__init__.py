"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Corrections may arrive a year late and must still be applied, so no stream uses a watermark.
State is kept in stored tables, where it can grow without filling executor memory. Spark retries
a micro-batch after a failure, so every batch handler is idempotent.

Each job's builder function returns a stream writer, to be run with the :mod:`runner` module.
Only one stream or job may write to a table at a time.
"""
