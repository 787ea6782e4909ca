"""clipframe: Spark jobs that prepare, classify and evaluate labelled speech clips.

The library is a set of ``DataFrame -> DataFrame`` operators (``clipframe.operators``),
column expressions (``clipframe.functions``), readers and writers (``clipframe.sources``),
table-level jobs that take ``(spark, tables_dir)`` (``clipframe.plans``) and Structured
Streaming jobs (``clipframe.streaming``).
"""

__version__ = "0.1.0"
