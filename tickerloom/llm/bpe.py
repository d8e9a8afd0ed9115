"""BPE encoding with a binary merge tree, and decoding.

Long texts are split into fixed-size leaves, so no whitespace or other safe boundary is required.
The leaves are encoded in parallel tasks, then adjacent halves are merged up a binary tree: a window
around each boundary is re-encoded and doubled in size until its tokens exactly match both halves.
The resulting ids are identical to those from encoding the whole text in one call.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tickerloom.llm.columns import valid_utf8_text
from tickerloom.llm.merges import WordMerger
from tickerloom.operators.batches import small_batches

_TOKEN_ID_DTYPE = np.dtype(np.int32)

# Each task caches the encodings of short words up to this many entries (about 20 MB). Eviction
# then keeps the earliest entries, which tend to include the most frequent words.
_REMEMBERED_WORDS = 100_000
_LASTING_WORDS = 80_000
_MAX_CACHED_BYTES = 64


@dataclass(frozen=True)
class MergeTreeSettings:
    """Leaf size and initial window radius in characters, and matching tokens required to splice.

    BPE merges that match on one token also match on all preceding tokens. Requiring a longer run
    also covers any context the pre-tokenizer depends on, such as a contraction or a special token.
    """

    leaf_chars: int = 16_384
    window_chars: int = 256
    agreeing_tokens: int = 24


class BpeCodec:
    """Encodes text and decodes token ids using a serialized ``tokenizers`` BPE model."""

    def __init__(self, definition: str):
        self._merger = WordMerger.of(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = self._tokenizer.get_vocab_size()
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self._words: dict[bytes, bytes] = {}
        # A model that uses an end-of-word suffix and drops whitespace encodes words independently.
        has_word_suffix = bool(self._tokenizer.model.end_of_word_suffix)
        self._by_word = has_word_suffix and not self._merged(" \n")

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for ``text`` without adding special tokens."""
        if not self._by_word:
            return np.frombuffer(self._merged(text), _TOKEN_ID_DTYPE)
        self._forget()
        return self._spell(text.encode().split())

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as ``encode`` does, batching uncached words for speed."""
        if not (self._by_word and self._merger):
            return [self.encode(text) for text in texts]
        self._forget()
        words = [text.encode().split() for text in texts]
        self._words.update(
            self._merger.encode(set().union(*words).difference(self._words))
        )
        return [self._spell(text_words) for text_words in words]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, keeping special tokens and skipping null or unknown ids."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        in_vocab = in_vocab.fill_null(False).to_numpy(zero_copy_only=False)
        input_offsets = np.append(
            0, ids.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        offsets = np.append(0, in_vocab.cumsum())[input_offsets]
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(flat_ids.filter(in_vocab))
        )
        if self._tokenizer.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            map(self._tokenizer.decoder.decode, tokens.to_pylist()), pa.string()
        )

    def _forget(self) -> None:
        if len(self._words) > _REMEMBERED_WORDS:
            for _ in range(len(self._words) - _LASTING_WORDS):
                self._words.popitem()

    def _spell(self, words: list[bytes]) -> np.ndarray:
        get_cached = self._words.get
        return np.frombuffer(
            b"".join([get_cached(word) or self._learn(word) for word in words]),
            _TOKEN_ID_DTYPE,
        )

    def _learn(self, word: bytes) -> bytes:
        ids = self._merged(word.decode())
        if len(word) <= _MAX_CACHED_BYTES:
            self._words[word] = ids
        return ids

    def _merged(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        ).tobytes()


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    tree: MergeTreeSettings = MergeTreeSettings(),
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, plus ``decoded`` text if ``round_trip`` is set.

    The tokenizer file is read on the driver and broadcast to the executors. Null or empty text
    yields no ids, and invalid UTF-8 bytes become the replacement character. Each input row yields
    one output row, including duplicates and rows with a null id. Other columns are not read.
    """
    definition = _broadcast_tokenizer(docs, tokenizer_file)
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    is_long = F.length("text") > tree.leaf_chars

    leaf_texts = regexp_extract_all("text", lit(f"(?s).{{1,{tree.leaf_chars}}}"), 0)
    leaves = (
        texts.filter(is_long)
        .withColumn("digest", sha2("text", 256))
        .select("doc_id", "digest", posexplode(leaf_texts).alias("place", "text"))
        .groupBy("doc_id", "digest", "place", "text")
        .agg(count("*").alias("copies"))
    )
    encoded = leaves.mapInArrow(
        partial(_encode_leaves, definition), f"{leaves.schema.toDDL()}, ids array<int>"
    )
    sorted_leaves = sort_array(collect_list(struct("place", "text", "ids")))
    long_texts = encoded.groupBy("doc_id", "digest", "copies").agg(
        array_join(sorted_leaves["text"], "").alias("text"),
        sorted_leaves["ids"].alias("leaves"),
    )
    short_texts = texts.filter(~is_long).withColumn("copies", lit(1).cast("long"))
    trees = short_texts.unionByName(long_texts.drop("digest"), allowMissingColumns=True)

    schema = (
        "doc_id long, copies long, ids array<int>" + ", decoded string" * round_trip
    )
    result = trees.mapInArrow(
        partial(_encode_trees, definition, tree, round_trip), schema
    )
    return result.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text`` per row. A null list yields empty text."""
    definition = _broadcast_tokenizer(encoded, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(definition.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    df = encoded.select(col("doc_id").cast("long"), "ids")
    return df.mapInArrow(decode_batches, "doc_id long, text string")


def merge_leaf_tokens(
    codec: BpeCodec, tree: MergeTreeSettings, text: str, leaves: Sequence[np.ndarray]
) -> np.ndarray:
    """Recursively merge per-leaf token ids into the token ids of ``text``."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    boundary = mid * tree.leaf_chars
    left = merge_leaf_tokens(codec, tree, text[:boundary], leaves[:mid])
    right = merge_leaf_tokens(codec, tree, text[boundary:], leaves[mid:])
    radius = tree.window_chars
    while (
        merged := _splice_halves(codec, tree, text, boundary, left, right, radius)
    ) is None:
        radius *= 2
    return merged


def _splice_halves(
    codec: BpeCodec,
    tree: MergeTreeSettings,
    text: str,
    boundary: int,
    left: np.ndarray,
    right: np.ndarray,
    radius: int,
) -> np.ndarray | None:
    """Splice a re-encoded window between the halves if it matches both, otherwise return None.

    Matching ids alone could come from misaligned repeated text, so each side of the window is also
    encoded separately. A side shares its inner edge with the half and its outer edge with the
    window, so tokens that match from both edges are at the same position in all three.
    """
    start = max(0, boundary - radius)
    end = min(len(text), boundary + radius)
    # Normalisation can reorder any number of combining marks, so never split a run of them.
    while start > 0 and category(text[start])[0] == "M":
        start -= 1
    while end < len(text) and category(text[end])[0] == "M":
        end += 1
    window = codec.encode(text[start:end])
    head, skipped_head = left[:0], 0
    if start > 0:
        side_ids = codec.encode(text[start:boundary])
        overlap = _common_prefix_length(left[::-1], side_ids[::-1])
        head = left[: len(left) - overlap]
        skipped_head = len(side_ids) - overlap
        if (
            _common_prefix_length(side_ids, window) - skipped_head
            < tree.agreeing_tokens
        ):
            return None
    tail, skipped_tail = right[:0], 0
    if end < len(text):
        side_ids = codec.encode(text[boundary:end])
        overlap = _common_prefix_length(right, side_ids)
        tail = right[overlap:]
        skipped_tail = len(side_ids) - overlap
        if (
            _common_prefix_length(side_ids[::-1], window[::-1]) - skipped_tail
            < tree.agreeing_tokens
        ):
            return None
    return np.concatenate(
        [head, window[skipped_head : len(window) - skipped_tail], tail]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )


def _encode_leaves(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = None
    for batch in small_batches(batches, "text"):
        codec = codec or BpeCodec(definition.value)
        ids = codec.encode_all(batch["text"].to_pylist())
        yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))


def _encode_trees(
    definition: Broadcast,
    tree: MergeTreeSettings,
    round_trip: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the encoded leaves of long texts, and encode short texts directly."""
    codec = None
    for batch in small_batches(batches, "text"):
        codec = codec or BpeCodec(definition.value)
        short_text_ids = iter(
            codec.encode_all(
                batch["text"].filter(batch["leaves"].is_null()).to_pylist()
            )
        )
        rows = []
        for text, leaves in zip(batch["text"], batch["leaves"]):
            if leaves.is_valid:
                leaf_ids = [leaf.values.to_numpy() for leaf in leaves.values]
                rows.append(merge_leaf_tokens(codec, tree, text.as_py(), leaf_ids))
            else:
                rows.append(next(short_text_ids))
        ids = pa.array(rows, pa.list_(pa.int32()))
        result = batch.select(["doc_id", "copies"]).append_column("ids", ids)
        yield (
            result.append_column("decoded", codec.decode(ids)) if round_trip else result
        )
