"""Tests that Python worker memory for feed parsing does not grow with the number of fetches."""

import tracemalloc

import pyarrow as pa

from tickerloom.news.feeds import _parse_bodies


def test_large_feed_batch_is_fully_parsed_with_bounded_memory():
    # Synthetic RSS feed.
    item = f"<item><title>t</title><description>{'word ' * 400}</description></item>"
    bodies = [f"<rss><channel>{item * 10}</channel></rss>", None] * 1000
    batch = pa.record_batch({"fetch_id": list(range(len(bodies))), "body": bodies})
    results = []
    tracemalloc.start()
    try:
        for parsed in _parse_bodies(iter([batch])):
            entry_counts = parsed["entries"].value_lengths()
            columns = parsed["fetch_id"], parsed["fault"], entry_counts
            results += zip(*(column.to_pylist() for column in columns))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert results == [
        (n, "malformed", 0) if n % 2 else (n, None, 10) for n in range(len(bodies))
    ]
    assert peak_bytes < batch.nbytes / 4
