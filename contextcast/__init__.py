"""contextcast: in-context prediction on tables with Apache Spark.

Give it a small set of labeled example rows (the *context*) and it predicts a
value or a class for every row of a table or stream, without a training step.
Around the predictor it provides reproducible splits and context sampling,
ensembles and per-group contexts, input validation, accuracy and range checks,
versioned contexts with incremental re-scoring, and access through DataFrames,
SQL functions and Structured Streaming.

Packages:

* ``sources``   -- table readers with explicit schemas, the model store, run log
* ``functions`` -- column expressions: digests, validity reasons, JSON, text
* ``operators`` -- DataFrame -> DataFrame building blocks and the predictor
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``
* ``streaming`` -- Structured Streaming versions of the serving jobs
"""

__version__ = "0.1.0"
