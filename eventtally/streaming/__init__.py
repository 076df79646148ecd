"""Structured Streaming jobs: the log applied as a stream, exactly once across restarts.

Two routes are offered. The table route applies every micro-batch to the commit store
inside ``foreachBatch`` under a commit id made of the checkpoint's identity and the batch
id, so a replayed batch is skipped and a failed one leaves nothing behind. The state route
keeps first copies in Spark's checkpointed state store (keyed point lookups, RocksDB at
scale) and emits absolute values that sinks replace by key.
"""
