"""Streaming jobs for ingestion, trip segmentation and collection monitoring.

Responses can arrive hours late, duplicated or out of order, and all must be processed. A watermark
would drop late data, so these jobs keep state in time-partitioned tables instead of Spark's state
store. Each micro-batch reads only the affected partitions, regardless of history size, and
rewrites them with one row per key so that files do not accumulate. Retention purges old partitions.
Every batch handler is idempotent, so Spark can safely replay batches after a restart.
"""
