"""Structured Streaming jobs that update tables incrementally as records arrive.

Each stream stores its checkpoint and output tables in one directory, and resumes from the
checkpoint when restarted on that directory. No stream uses a watermark: ledger records can be
restated months later, and late data must never be dropped.
"""
