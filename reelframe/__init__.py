"""reelframe: shaping and analysis of collected short-video data on Spark.

The package turns archived API responses, saved web pages, flat CSV exports,
research-API rows and cloud-scraper items into typed video and comment
tables, assembles paged feeds, deduplicates and merges in batch or with
Structured Streaming, answers lookups for many targets at once and computes
engagement and comment statistics.  Every operator is a function from
DataFrames to a DataFrame, so operators compose with ``DataFrame.transform``
and Catalyst plans the whole job.

Layout:

* ``functions``  column expressions (JSON, time, text, target parsing,
  response classes, user blobs)
* ``sources``    declared-schema readers, CSV export and scratch storage
* ``operators``  reusable DataFrame operators (dedup, ranking, histograms,
  flattening, page extraction, feed assembly, search, lookups)
* ``plans``      end-to-end jobs over a folder of input tables, one per query
* ``streaming``  Structured Streaming ingest jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
