"""Spark-native analytics for competitive-gaming data.

The library turns landed stream records (match snapshots, player profile
snapshots, vendor match payloads and stream progress reports) into
deduplicated silver tables, match / player / ranking statistics, feed
dashboards and serving tables.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans the work and it
scales with the cluster.

Layout:

* ``sources``   -- reading tables and topics, writing datasets and exports
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- the transforms and aggregates themselves
* ``plans``     -- query-level jobs: read tables, apply operators, return rows
* ``streaming`` -- Structured Streaming ingest and live aggregates
"""

__version__ = "0.1.0"
