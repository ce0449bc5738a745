"""strata: change-data-capture analytics on Spark.

Database change events (one JSON envelope per row change) flow through four
layers, each a set of DataFrame functions:

* the raw change log: envelopes decoded into typed header fields with the row
  images kept as JSON text, partitioned by table and day;
* typed and validated changes: one table's events read by its declared schema,
  checked against named SQL rules, rejects sent to a quarantine table;
* current-state tables and Type 2 history, folded from the valid changes in
  change order (``ts_ms`` then ``lsn``), identical for batch rebuilds and for
  micro-batch streaming;
* marts: SQL files over the current tables, published behind a quality gate.

Nothing in the core knows about a particular shop: table schemas, keys,
tracked columns and rules come from a registry (see :mod:`strata.spec`).
"""

__version__ = "0.1.0"
