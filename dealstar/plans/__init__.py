"""Runnable jobs. Each takes ``(spark, tables_dir)`` - a session and the folder
holding the delivered ``<table>.parquet`` files - and returns a DataFrame."""
