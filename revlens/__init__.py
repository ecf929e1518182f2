"""revlens: review analytics on Apache Spark.

Finds the phrases that drive good and bad star ratings in large collections of app-store
reviews. Everything is a Spark DataFrame job: CSV exports are ingested and tagged with their
app, review text is cleaned, tokenised and reduced to n-grams with built-in Spark SQL
expressions, and occurrence counts are ranked globally and per app. Report tables (pain points,
success factors, diverging drivers, cluster scaling) are Spark jobs too.

Subpackages:

* ``functions``  -- ``Column -> Column`` building blocks (text cleaning, n-grams, rating parsing,
  app-name encoding and decoding, labels).
* ``sources``    -- readers and writers (Parquet tables, CSV exports, CSV reports).
* ``operators``  -- ``DataFrame -> DataFrame`` steps (normalise, count, rank, dedupe, replicate,
  sketches, similarity, graph ranking, learning).
* ``plans``      -- end-to-end jobs over a folder of tables, one function per job.
* ``streaming``  -- Structured Streaming versions of the counting and ingest jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship this package's helpers (the CSV record parser, sketch merging) to Python workers by
# value, so executors need no separate install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
