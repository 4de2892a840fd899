"""Ready-to-run jobs and reports over a folder of input tables.

Every public function here takes ``(spark, base)``, where ``base`` is the
folder holding the Parquet tables (``order_feed``, ``feed_files``,
``feed_lines``, ``order_history``, ``load_runs``, ``audit_log``), and returns a
DataFrame.  Jobs that write tables put them under a fresh folder inside the
session's shared ``spark.checkpoint.dir``.
"""
