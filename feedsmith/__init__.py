"""feedsmith: clean, deduplicate and summarise video viewing-event feeds on Spark.

The package turns delivered viewing feeds (typed Parquet extracts or raw CSV
lines, including malformed files) into a cleaned fact table with one row per
user, device and title, plus distinct-viewer summaries.  Everything is
expressed with built-in DataFrame operations so Catalyst can prune, push down
and fuse the work.

Layout:

* ``functions`` - column expressions (null tokens, time parsing, number
  coercion, clamping, title case, location).
* ``sources`` - readers and writers (typed feed, CSV lines, tables, JDBC).
* ``operators`` - DataFrame-to-DataFrame steps (cleaning, deduplication,
  dense ids, quality checks, packed-record recovery, summaries, graph).
* ``plans`` - whole jobs composed from the operators (the four load profiles,
  incremental loads and delivery reports).
* ``streaming`` - Structured Streaming versions of the ingest and summary jobs.
* ``jobs`` - one runnable entry per job, taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
