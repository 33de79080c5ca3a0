"""Continuous jobs on Structured Streaming.

Each job reads a landing folder as a file stream, keeps its progress in a
checkpoint folder (so a stopped job resumes where it left off), and accepts
late rows with no lateness limit: the state it keeps is bounded by the
calendar (hours) or by the blocks touched, never by a watermark that would
drop a backfill.  Results are written per micro-batch (epoch) and a replayed
epoch rewrites its own output, so a restart never duplicates rows.
"""
