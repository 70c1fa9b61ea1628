"""Structured Streaming jobs that read Parquet files as they arrive in source directories.

Vendors correct bars weeks later, so no job uses a watermark or drops late data. State that grows
with data volume is kept in each job's own Parquet table; Spark's state store holds only windowed
aggregates. Each job keeps its checkpoint in its output directory and can be stopped and restarted
at any point.
"""
