"""eventtally: an exactly-once event counter on Spark DataFrames and Structured Streaming.

Events arrive as JSON bodies, are validated and normalized, published to a keyed log and
folded into per-minute, per-type rollups so that every accepted event id counts once,
however often it is resubmitted, redelivered or retried.
"""

__version__ = "0.1.0"
