"""Named reports and jobs.

Each function takes a Spark session and the folder holding the input tables
(``invoice_lines.parquet``, ``supplier_links.parquet``, ...) and returns a
lazy DataFrame.  Beside most of them sits a SQL statement (``*_SQL``) that
states the same result over views named after the tables; the tests run it
on DuckDB and compare.
"""
