"""Runnable jobs.  Each takes a SparkSession and the folder holding the input tables
(``<dir>/<table>.parquet``), runs one job end to end and returns its result as a
DataFrame.  Jobs that write outputs put them under ``out_dir`` (default: a fresh
folder in the shared work area)."""
