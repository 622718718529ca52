"""ratepanel: indicator panels on Apache Spark.

An indicator panel holds one measurement per place and year, such as a disease
incidence rate per 100 000 people by country. This package ingests the raw
feed (landed records, paged JSON responses or saved CSV extracts), joins it to
the place dimension, cleans it into a typed panel and returns the numbers
behind every dashboard view -- headline figures, rankings, trends, pivots,
distribution statistics, data-quality reports -- as Spark DataFrames.

Layout:

* ``functions``  column expressions (parsing, labels, text matching)
* ``sources``    readers and writers (tables, feed pages, CSV, snapshots)
* ``operators``  reusable DataFrame-to-DataFrame building blocks
* ``plans``      the jobs: each takes ``(spark, data_dir, **params)``
* ``streaming``  Structured Streaming versions of the ingest and summaries
"""

__version__ = "0.1.0"
