"""keystride: ordered, resumable processing of large tables on Spark.

The library cuts a table into chunks of distinct composite keys, runs a handler
over them, writes the output idempotently and keeps an append-only checkpoint
log, so that a crawl can stop at any point and continue later.  Around that core
it offers composite-key range filters and keyset paging, equal-width and
balanced shards, progress and audit reports over the checkpoint log, running
arg-max and counters that reset on NULL, JSON array to rows and columns, and
integer sequence generators.  Everything is expressed with the DataFrame and
Structured Streaming APIs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs", "session"]
