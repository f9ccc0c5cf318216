"""Structured Streaming versions of the ingest and indicator jobs.

Inputs are read as file streams; progress is kept in a checkpoint folder, so
a stopped query restarts where it left off.  Each query can run continuously
(``trigger(processingTime=...)``) or catch up and stop (``availableNow``),
which is what the table-level entry points do.
"""
