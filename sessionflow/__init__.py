"""sessionflow: clickstream analytics and session-based recommendation on Spark.

Every operator is a function from DataFrames to a DataFrame, built from the
DataFrame API so that Catalyst plans the joins, shuffles and aggregations.
Python workers run only where the work is numeric array code (the sequence
encoder and catalogue scoring) or keyed streaming state.

Subpackages:

* ``sources``   - readers, parsers and writers of the session export, event
  messages, prediction files and result tables.
* ``functions`` - column expressions shared by the operators (event-type
  weights, ranking metrics, epoch conversions).
* ``operators`` - batch operators: events, analytics, ranking and top-k,
  co-visitation, train/validation split, recommenders, sequence model,
  evaluation and monitoring reports.
* ``plans``     - runnable jobs and named queries that read a folder of tables
  and compose the operators.
* ``streaming`` - Structured Streaming jobs: windowed traffic, bot detection,
  keyed session state, streamed recommendation and online evaluation.
"""

__version__ = "0.1.0"
