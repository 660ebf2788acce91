"""streamlens: event-stream analytics on Spark DataFrames and Structured Streaming.

Every transformation takes and returns a DataFrame and works the same on a bounded
(batch) table and on a streaming DataFrame. Sources turn tables or files into
streams, sinks deliver streaming results to tables, topics, databases and keyed
stores with checkpointed, retry-safe semantics, and ``streamlens.plans`` wires
them into ready-to-run jobs.
"""

__version__ = "0.1.0"
