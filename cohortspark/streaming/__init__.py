"""Streaming sources: none.

Clinical extracts arrive as dated snapshots and every job here is a bounded batch computation over
a release folder; no query needs watermarks, windows over event time or streaming state. Incremental
re-loads are handled by the extract loader's idempotent, overwrite-per-table writes.
"""
