"""colflow: batch and streaming jobs over text and Parquet datasets, written as Spark DataFrame plans.

The package covers secondary sorting of ``key,int`` text lines, conversion between delimited text and
Parquet, schema-driven reads and writes of flat, struct and map records, and map-column operators.
Every operator is a function from DataFrame to DataFrame built from Spark expressions, so Catalyst
plans it and it runs distributed; jobs in :mod:`colflow.plans` combine operators with sources and sinks.
"""

__version__ = "0.1.0"
