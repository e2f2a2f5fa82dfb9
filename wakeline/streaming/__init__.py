"""Structured Streaming jobs whose final results equal the batch jobs.

Two patterns are used:

* Counting jobs keep Spark's own streaming aggregation state (per day, or per
  port and vessel) and publish the complete aggregate after each micro-batch.
* Sequence jobs (clusters, tracks, port tracks), where one late report can
  renumber everything after it for its vessel, keep every report in a store
  partitioned by vessel bucket and, after each micro-batch, rerun the batch
  job for the vessels that received reports, rewriting only the buckets they
  fall in. Writes are keyed by batch id and bucket, so a micro-batch replayed
  after a failure overwrites its own output instead of adding to it.
"""
