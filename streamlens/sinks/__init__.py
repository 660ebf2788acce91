"""Sinks: checkpointed delivery of streaming results.

Every sink takes the checkpoint folder of its own query (two queries must never
share one) and returns the started ``StreamingQuery`` without blocking.
"""
