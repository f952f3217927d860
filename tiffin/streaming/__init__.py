"""Warehouse loads implemented as Structured Streaming queries.

State is kept in warehouse tables rather than Spark's state store. Every source can deliver arbitrarily late data, so no
watermark could safely evict state. In Parquet, state costs only storage, and joins still get adaptive skew handling.

Every sink runs one transaction per micro-batch, is idempotent, and produces the same tables regardless of batch order
or boundaries. Combined with Spark checkpointing, this gives exactly-once semantics.
"""
