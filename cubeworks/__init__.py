"""cubeworks: merge and query pre-aggregated count cubes uploaded by many sites, on Spark.

Sites upload already aggregated count cubes (the output of ``GROUP BY CUBE`` over a
few dimensions) per study. This package routes and validates those uploads, merges
each package version into one aggregate with per-site and all-sites rows, answers
dashboard chart queries straight from the stored subtotals, and keeps column
profiles, upload status, study periods and catalogs as ordinary tables, in batch or
with Structured Streaming.

Layout:

* ``sources``   -- table readers with explicit schemas, manifest decoding
* ``functions`` -- column expressions: path parsing, routing, predicates, type rules
* ``operators``  -- DataFrame-to-DataFrame building blocks (merge, chart, ledger, ...)
* ``sinks``     -- table, CSV, pipe, JSON and nested-JSON writers
* ``plans``     -- whole jobs over a folder of input tables
* ``streaming`` -- Structured Streaming twins of the batch jobs
"""

SENTINEL = "<none>"
"""Text a site writes for a missing source value; NULL in a cube means rolled up."""

__all__ = ["SENTINEL"]
