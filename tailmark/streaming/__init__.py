"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late and duplicate rows can arrive with unbounded delay on every feed, so no watermark applies. History is
therefore kept in stored tables rather than in operator state, and each micro-batch rewrites only the
affected partitions. Batch processing is idempotent, which makes restarts safe.
"""
