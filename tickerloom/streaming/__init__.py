"""Structured Streaming consumers that keep warehouse tables up to date.

Corrections can arrive arbitrarily late, so watermarks cannot be used to evict state. State that
stays small anyway is kept in Spark's state store as a streaming aggregation. State that grows with
every symbol, bar or article is kept in keyed tables: each micro-batch either applies an idempotent,
order-independent merge or recomputes the affected groups. In both cases the results are independent
of batch boundaries, restarts and replays.
"""
