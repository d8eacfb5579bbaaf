"""Table-level jobs: each binds operators to the stored tables of a dataset folder.

Every job is a function ``(spark, tables)`` where ``tables`` is the folder holding one
Parquet table per name; it returns the result as a DataFrame. Jobs whose result can be
stated in SQL carry that statement beside them (``*_SQL``) as an independent check.
"""
