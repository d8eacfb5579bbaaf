"""xrayflow: Spark jobs that prepare, profile and score labelled X-ray image and text datasets.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``), readers and
writers (``sources``), Column-expression and in-task NumPy helpers (``functions``), table-level
jobs that bind operators to stored tables (``plans``) and incremental jobs (``streaming``).
"""

__all__ = ["session", "tables"]
