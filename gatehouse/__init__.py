"""gatehouse: load, clean, check and export a venue's business data with Spark.

The library is a set of DataFrame -> DataFrame operators that compose with
``DataFrame.transform``:

* ``gatehouse.functions`` - column expressions (money text, cut timestamps,
  sentinels, hashing, time formats, JSON flattening helpers).
* ``gatehouse.operators`` - table operators (contracts, landed-page handling,
  upserts and table writes with an audit log, statistics, batching and
  outbound payloads, model enrichment).
* ``gatehouse.sources`` - file, database and HTTP sources that land data.
* ``gatehouse.feeds`` - declarative presets turning landed vendor pages into
  typed tables.
* ``gatehouse.plans`` - ready-made jobs over a folder of landed tables.
* ``gatehouse.streaming`` - the incremental ticketing sync as a stream.
"""

__version__ = "0.1.0"
