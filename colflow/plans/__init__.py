"""Jobs: operators combined with sources and sinks, each runnable by name (see :mod:`colflow.plans.launcher`).

Every job module has job functions with explicit input and output locations, and ``run_*`` functions
of ``(spark, tables_dir)`` that run a job over the platform tables stored as ``<tables_dir>/<name>.parquet``,
write its output below the session's shared folder and return the result as a DataFrame.
"""
