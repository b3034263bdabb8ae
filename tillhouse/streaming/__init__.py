"""Incrementally update the lake's tables with Structured Streaming.

Purchases can arrive months or even years late, and every table must match its batch equivalent,
so no job uses a watermark. State is retained indefinitely in the RocksDB state store. It is held
in streaming aggregations, which partially aggregate before the shuffle, so a hot key produces only
one row per task and micro-batch.
"""
