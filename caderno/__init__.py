"""caderno: daily Markdown notes to a task, diet and health warehouse, on Spark.

Layers:

* ``sources``   -- declared input schemas, note-file scans, versioned snapshot tables.
* ``functions`` -- column-level helpers (text folding, stripping, keys, dates).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (parsing, enrichment,
  dimensions, facts, reports, data-quality checks, upserts).
* ``plans``     -- whole jobs and one callable per query, each taking
  ``(spark, root)`` where ``root`` is a folder of ``<table>.parquet`` inputs.
* ``streaming`` -- Structured Streaming versions of ingestion and the daily facts.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Python functions run by Spark's workers (pandas UDFs, mapInPandas) are
    # shipped with the task by value, so executors need no copy of this package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
