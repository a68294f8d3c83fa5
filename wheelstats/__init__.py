"""Package download analytics on Spark.

The library turns raw package download events and release metadata into a
package catalogue and weekly time series (downloads, running totals, origin
week and age), keeps serving copies in sync, exports them as partitioned
Parquet, and answers chart, search and list-edit requests in bulk.

Modules:

* ``functions``  Column expressions: week arithmetic, name normalisation,
  query-string decoding and encoding, look-back windows.
* ``sources``    Readers with declared schemas and the table writers.
* ``operators``  ``DataFrame -> DataFrame`` building blocks.
* ``plans``      Jobs that read the raw tables of a data folder, compose the
  operators and write or return the result.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
