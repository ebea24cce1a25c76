"""tillroll: sales-transaction analytics on Spark.

The package cleans invoice lines, separates cancellations, attaches suppliers
and continents, and builds revenue reports, rankings, monthly series, table
profiles and web-shop feed checks as composable DataFrame functions.

Layout:

* ``functions``  column expressions (trimming, number parsing, months, labels)
* ``operators``  DataFrame -> DataFrame steps (cleaning, joins, rankings, profiles)
* ``sources``    readers and writers (Parquet, CSV, JSON records, workbooks)
* ``plans``      the named reports and jobs, each taking a Spark session and a
                 folder of input tables
* ``streaming``  the web-shop feed as a restartable stream
"""

__version__ = "0.1.0"
