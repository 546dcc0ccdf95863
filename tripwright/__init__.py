"""tripwright: incremental trip-record analytics on Spark.

Layers: ``sources`` read landed trip files and lookups, ``operators`` clean,
deduplicate, label, aggregate and check trips as DataFrame transformations,
``sinks`` store tables incrementally (append, window replacement, upsert,
full refresh), ``plans`` chain them into ingest / stage / report jobs, and
``streaming`` keeps raw and staged tables current with Structured Streaming.
"""

__all__ = ["schemas"]
