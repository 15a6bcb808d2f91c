"""orderlane: order-lifecycle analytics on Spark.

The library turns a marketplace's order exports into a time-ordered event log,
folds order events into current per-order state and timelines, and derives
delivery reports (by day, seller and region) from that state. Every step is a
DataFrame-to-DataFrame function, so the same code serves batch jobs and
Structured Streaming micro-batches.

Subpackages:

* ``functions``  column expressions (time parsing, payload decoding, statuses, labels)
* ``sources``    readers and writers for export tables, event messages and event logs
* ``operators``  the relational building blocks (ids, summaries, events, state, reports, views)
* ``plans``      end-to-end jobs that read a folder of tables and return a result
* ``streaming``  replay, ingestion and report refresh as Structured Streaming queries
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
