"""logstats: Spark jobs for device, playback, location, traffic and game-activity logs.

The package is organised the way the work flows:

* ``sources``   – readers that turn raw log lines, JSON lines, Parquet snapshots and JDBC
  tables into typed DataFrames (with quarantine of malformed lines);
* ``functions`` – column expressions (hosts, IPv4 numbers, event times, tokens, hashes);
* ``operators`` – DataFrame-to-DataFrame building blocks (rates, bands, rankings, joins);
* ``sinks``     – writers for text, Parquet, CSV, JDBC and key-value publication;
* ``plans``     – end-to-end jobs that read the raw tables of a data folder and return results;
* ``streaming`` – Structured Streaming versions of the word, playback and URL counts.
"""

__version__ = "0.1.0"
