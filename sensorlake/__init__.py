"""sensorlake: Spark jobs for a mapping van's sensor recordings.

Reads decoded bag messages and per-topic CSV dumps, conforms each registered
topic to its typed table, gives recordings and base stations stable keys,
checks table rules, loads partitioned Parquet tables and exports recordings
back to CSV.  Every job is a function from DataFrames (or table paths) to
DataFrames; see ``sensorlake.plans`` for the end-to-end jobs.
"""

__version__ = "0.1.0"
