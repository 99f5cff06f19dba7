"""The jobs: one function per report or pipeline, each taking ``(spark, data_dir)`` and returning
a DataFrame. ``data_dir`` holds the input tables as ``<name>.parquet``.

Modules: ``postings`` (job postings), ``hotels`` (hotel statistics), ``hotel_export`` (raw
export lines, database load), ``documents`` (JSON profiles, XML configurations), ``persons``
(relational table and change log), ``cells`` (versioned cell store), ``salary_model`` (salary
regression), ``reference_sql`` (DuckDB statements restating the jobs for tests).
"""
