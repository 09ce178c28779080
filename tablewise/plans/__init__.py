"""Reports over a folder of tables.

Each function takes a session and the folder holding the input tables (``<name>.parquet``)
and returns a DataFrame. Where SQL can state the result, the module also holds reference SQL
over the same tables registered as views, named for what it computes; the tests run it in
DuckDB and compare.
"""
