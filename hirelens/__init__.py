"""hirelens: job-recommendation and ranking analytics as Spark DataFrame jobs.

The package keeps a job catalog, candidate profiles and a serving log as Parquet
tables and computes, for every user at once, what a one-user-per-call
recommender computes: exact top-k retrieval over hashed text embeddings,
point-in-time ranking features, content or learning-to-rank scores, explained
top-n lists, and offline evaluation of served and retrieved lists.

Subpackages:
  sources    typed table readers and file formats (feed lines, training rows,
             vectors, ranker models)
  functions  reusable column expressions (text, hashing, list metrics, ordering)
  operators  DataFrame -> DataFrame operators grouped by domain
  plans      end-to-end jobs that read a table folder and return a DataFrame
  streaming  Structured Streaming forms of the feedback and catalog jobs
"""

import sys

__version__ = "0.1.0"

# Functions that run inside Arrow/pandas tasks are shipped to the Python
# workers by value, so executors need not have the package installed.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
