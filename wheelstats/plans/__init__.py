"""Jobs over a data folder: each reads the raw tables, composes operators and
returns (and where it says so, writes) its result.

Every job takes the Spark session and the folder holding the tables
(``<folder>/<table>.parquet``); keyword arguments carry the run parameters,
with defaults that reproduce a standard run over the bundled tables.
"""
