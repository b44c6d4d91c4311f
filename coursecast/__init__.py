"""coursecast: dropout prediction from online-course activity, on Spark.

The package turns a raw activity log into course, user and enrollment
features, validates and selects those features, trains and compares
classifiers, and reports evaluation metrics.  Every step is a DataFrame
operator or a ``pyspark.ml`` stage, so the same code runs on a laptop and on
a cluster.

Layout:

* ``sources``    reading the course tables and the positional CSV layouts
* ``functions``  column-level helpers: hashing splits, ordered prefix sums,
                 size-checked broadcasts, binary-classification metrics
* ``operators``  table operators: validation, splits, selection, transforms,
                 classifiers, activity features and reports
* ``plans``      end-to-end jobs that read a data folder and return results
* ``streaming``  Structured Streaming ingestion and incremental tables
"""

__version__ = "0.1.0"
