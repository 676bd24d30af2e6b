"""Incremental table updates from incoming log files, using Structured Streaming.

Every micro-batch handler is idempotent. Combined with the stream's checkpoint, this gives
exactly-once semantics.
"""
