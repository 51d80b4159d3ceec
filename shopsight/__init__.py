"""shopsight: customer analytics for retail invoice lines on Apache Spark.

The package turns a table of invoice lines into cohort retention tables,
recency / frequency / monetary (RFM) scores and tiers, k-means customer
segments with elbow curves and profiles, and table profiles.  Every function
takes and returns Spark DataFrames (or Columns), so the work runs on the
cluster and the results are tables ready to store or chart.

Sub-packages:

* ``functions``  - Column expressions (months, elapsed days, rounding, logs).
* ``sources``    - readers with explicit schemas, sinks and the workbook reader.
* ``operators``  - reusable table operators (exact quantiles, binning,
  scaling, k-means, reshaping, densities, sampling, profiling).
* ``plans``      - the analyses themselves, one function per report, plus
  ``*_job(spark, data_dir)`` entry points that read the tables from a folder.
* ``streaming``  - Structured Streaming ingest and incrementally kept reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
