"""Structured Streaming jobs that incrementally update tables as files arrive.

State for each response or city-day is kept in Spark's keyed state store, backed by RocksDB on disk. A
micro-batch accesses only its own keys and appends only changed rows, so its cost scales with batch size
rather than table size.

Responses and forecasts can arrive days late and must not be dropped, so there is no watermark, and state grows
with the number of keys, as the tables do.
"""
