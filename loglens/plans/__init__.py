"""Jobs over a folder of the analyser's tables: each takes ``(spark, tables_dir)``
and returns a DataFrame."""
