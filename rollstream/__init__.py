"""rollstream: schemaless JSON events to time-bucketed rollup tables, on Spark.

The library validates queued JSON messages, routes each event by class to any
number of declared cubes, maps its fields to dimensions and metrics, rolls them
up with mergeable metrics, labels events for a day-partitioned raw archive and
rebuilds cubes from that archive.  The same DataFrame operators serve batch
jobs and Structured Streaming.
"""

__version__ = "0.1.0"
