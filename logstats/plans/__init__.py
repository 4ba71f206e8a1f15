"""End-to-end jobs over a data folder.

Every job takes a ``SparkSession`` and the folder holding the raw tables (``<root>/<table>.parquet``)
and returns its result as a DataFrame. Jobs whose purpose includes an output (a report folder,
a database table, a key-value store) also write it: to the target the caller names, or else to
a fresh run folder under the session's output root (see ``logstats.config``).
"""
