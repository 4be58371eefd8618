"""Streaming queries that update tables from landed files.

Readings can arrive months late and must not be dropped, so no stream uses a watermark. Without
one, Spark's state store would retain a second copy of the full history indefinitely. Most streams
therefore use the target table as their state: each micro-batch is aggregated and merged into the
affected partitions, in a single commit that also records the batch ID. Flow sessions and survey
stations have no partitioning that would limit what a batch affects, so they are append-only and
are merged on read by ``catalog.read_merged_table`` or periodically by ``catalog.compact``.

Each function returns a ``DataStreamWriter``; ``runner.start`` sets its checkpoint and starts it.
"""
