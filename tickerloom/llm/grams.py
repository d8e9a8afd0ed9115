"""Character n-gram hashing into fixed-size tables, independent of corpus size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.columns import valid_utf8_text
from tickerloom.llm.shingles import GOLDEN_RATIO_64


def to_code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_ngrams(codes: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Hash every n-gram of length 1 to ``order`` into one of ``2 ** bits`` buckets."""
    codes = codes.astype(np.uint64)
    hashes = [codes * np.uint64(GOLDEN_RATIO_64)]
    for length in range(1, order):
        hashes.append((hashes[-1][:-1] + codes[length:]) * np.uint64(GOLDEN_RATIO_64))
    return (np.concatenate(hashes) >> np.uint64(64 - bits)).view(np.int64)


def hash_ngram(ngram: str, bits: int) -> int:
    """Return the bucket for a single n-gram, consistent with ``hash_ngrams``."""
    value = 0
    for character in ngram:
        value = (value + ord(character)) * GOLDEN_RATIO_64 % 2**64
    return value >> 64 - bits


def count_hash_buckets(
    docs: DataFrame, bucket_fn: Callable[[str], np.ndarray], bits: int
) -> np.ndarray:
    """Count ``bucket_fn`` hits per bucket over all texts, aggregating per task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**bits, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, bucket_fn(text.as_py()), 1)
        buckets = np.flatnonzero(counts)
        yield pa.record_batch({"cell": buckets, "count": counts[buckets]})

    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_partition, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    bucket_counts = np.zeros(2**bits, np.int64)
    bucket_counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return bucket_counts
