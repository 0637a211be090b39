"""Structured Streaming jobs over sources that arrive as files.

Each job reads its sources with ``readStream``, keeps its progress in a
checkpoint folder and applies every micro-batch with ``foreachBatch`` to
tables whose updates are idempotent per batch id, so a restart after a stop
neither loses nor double-counts rows.
"""
