"""Tables maintained incrementally with Structured Streaming.

Market data can arrive days late, out of order or duplicated, and no row may be lost. A watermark
would drop late rows, and streaming state would grow unbounded without one. These jobs therefore
store their state in tables partitioned by date or hour. Each micro-batch reads only the affected
partitions and appends the changed rows. Batch updates are idempotent, which together with
checkpointing gives exactly-once results across restarts.
"""
