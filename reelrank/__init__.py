"""reelrank: catalog charts and similar-title recommendations as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  -- Column expressions (parsing dirty text, scores, tokens).
* ``sources``    -- reading the catalog, cross-reference, ratings and request
                    tables; writing result tables.
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning, charts,
                    TF-IDF, cosine neighbours, profiling, ratings).
* ``plans``      -- end-to-end jobs that take ``(spark, data_dir)`` and return
                    the result DataFrame.
* ``streaming``  -- Structured Streaming versions of the ingest and request jobs.
"""

__version__ = "0.1.0"
