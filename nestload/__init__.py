"""nestload: incremental ingestion of nested JSON feeds into keyed tables on Spark.

The library lands API payloads as dated gzip JSON, keeps the records changed
since a cutoff, fingerprints them, quarantines malformed input, normalises
nested records into related tables and loads them with null-safe upserts, in
batch or with Structured Streaming.  Every operator is a DataFrame or Column
transformation, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
