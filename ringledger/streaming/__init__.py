"""Structured Streaming jobs that incrementally update warehouse tables as files land.

Records can arrive weeks late and none may be dropped, so no watermark could close a window and the
state store would grow without bound. The jobs keep their state in date-partitioned warehouse
tables instead: each micro-batch reads and rewrites only the affected partitions.
"""
