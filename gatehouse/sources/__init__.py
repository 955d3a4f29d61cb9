"""Sources and file sinks: delimited, Parquet, XML and raw objects; databases; HTTP landing."""
