"""Structured Streaming jobs that update tables as samples, metrics and models arrive.

Late data is always processed, so no job sets a watermark. Each job stores its checkpoint and tables
in one folder, and restarting it on the same folder preserves exactly-once semantics.
"""
