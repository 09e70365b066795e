"""Structured Streaming jobs that update tables incrementally.

Station data can arrive months late, and a correction can lower a maximum or retract an alert. A
watermark would drop such rows, and a state store without one would grow without bound. These jobs
therefore keep their state in Parquet tables: each micro-batch identifies the affected station-days,
recomputes only those with the batch operators, and upserts the results.
"""
