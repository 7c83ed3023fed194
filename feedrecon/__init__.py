"""Change-feed ingestion, enrichment and register reconciliation on Spark.

The package keeps a per-property state table in step with a
sequence-numbered change feed, enriches changed properties with their full
nested records, and reconciles the owners in those records against an
external owner register. Everything is DataFrame-to-DataFrame:

- ``sources``: explicit-schema readers, feed page decoding, register scans and sinks.
- ``functions``: column expressions shared by the operators.
- ``operators``: event log, state updates, enrichment, reconciliation, reports.
- ``plans``: whole jobs over a folder of landed tables.
- ``streaming``: the same jobs as Structured Streaming queries.
"""
