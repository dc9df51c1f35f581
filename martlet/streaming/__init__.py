"""Structured Streaming jobs over the order-status feed.

Every job deduplicates events by ``update_id`` in Spark's state store, keeps
its progress in a checkpoint folder, and writes through a sink that is safe to
replay, so a stopped job restarted on the same checkpoint reaches the same
final table without losing or repeating events.
"""
