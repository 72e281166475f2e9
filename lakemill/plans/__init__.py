"""Jobs bound to concrete tables: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one ``<table>.parquet`` per table.  Constants ending in ``_SQL``
restate a job's result in DuckDB SQL over the same tables; the tests compare them.
"""
