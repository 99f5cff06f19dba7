"""tessera: Spark DataFrame operators and jobs for cleaning and reporting on messy tabular data.

The library is a set of plain functions that take and return DataFrames or Columns:

* ``functions``  Column expressions: digit runs and salary midpoints, rates, whole numbers,
  truncation, comma splitting, JSON and XML extraction, column-name normalisation.
* ``operators``  DataFrame -> DataFrame building blocks: cleaning, aggregation and top-k,
  keyed row changes, and a versioned wide-column cell store kept as a long table.
* ``sources``    Reading and writing tables, CSV and text files, JDBC databases and catalog tables.
* ``plans``      The jobs: one function per report or pipeline, taking ``(spark, data_dir)``.
* ``streaming``  Structured Streaming versions of the incremental jobs.

Operators never create sessions, change session settings, cache or collect unbounded data.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
