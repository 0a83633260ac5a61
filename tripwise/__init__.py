"""tripwise: travel-visit recommendations as Spark DataFrame jobs.

The package turns a raw survey log of place visits into ratings, fits a
biased matrix-factorization model per travel region, evaluates it on a
seeded holdout and ranks the best unvisited places for every traveller.

Layout:

* ``functions`` - column expressions (ratings, ids, provinces, hashing).
* ``sources``   - readers and writers for the visit log, ratings and models.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of ingest and serving.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
