"""panelforge: Spark-native operators and jobs that take raw daily panels and
labelled tables to profiles, imputations, features, forecasts and classifiers.

Subpackages:

- ``sources``: table readers, CSV sinks, station manifests, partitioned storage.
- ``functions``: column expressions (dates, bands, titles, errors).
- ``operators``: DataFrame -> DataFrame building blocks (relational, summaries,
  profiling, windows, imputation, encoding).
- ``models``: per-series statistics, forecasters and classifiers, run as
  grouped Spark jobs.
- ``plans``: the end-to-end jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: incremental versions of the daily roll-ups.
"""

__version__ = "0.1.0"
