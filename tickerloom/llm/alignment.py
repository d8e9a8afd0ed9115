"""Verify candidate duplicate passages against source excerpts and remove confirmed matches."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tickerloom.llm.ranges import (
    lengths_to_offsets,
    distinct,
    batch_slices,
    expand_ranges,
)
from tickerloom.llm.shingles import representative_indices, ngram_hashes, word_spans

PASSAGE_SCHEMA = "struct<start: int, end: int, source_id: long, source_start: int, similarity: double>"

# Sources are fetched in blocks of this many words to avoid copying a long document for each match.
BLOCK_WORDS = 64

# Approximate number of words per candidate verification batch.
_WORDS_PER_BATCH = 2**17
# Number of shared-shingle runs tried as passage starts per candidate in each iteration.
_HEADS_PER_BATCH = 16


class Passage(NamedTuple):
    """A word range ``[start, end)`` similar to the source text beginning at ``source_start``."""

    start: int
    end: int
    source_id: int
    source_start: int
    similarity: float


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for duplicate passage detection.

    A passage needs at least ``min_words`` words and a Jaccard similarity of at least ``similarity``
    over ``width``-word shingles. A subsequence becomes a candidate when it matches on at least
    ``min_functions`` of the hash ``functions``.
    """

    min_words: int = 50
    width: int = 5
    similarity: float = 0.8
    functions: int = 4
    min_functions: int = 2

    @property
    def min_tokens(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.width + 1


class Candidates(NamedTuple):
    """Candidate word ranges ``[start, end)``, each to be compared with a source excerpt.

    An excerpt consists of contiguous segments with word ranges ``[low, high)``. Segments are sorted
    by candidate index (``owner``), then by position.
    """

    start: np.ndarray
    end: np.ndarray
    source_id: np.ndarray
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, indices: np.ndarray) -> "Candidates":
        """Return the candidates at the given indices."""
        segments, counts = expand_ranges(
            *self.owner.searchsorted([indices, indices + 1])
        )
        excerpts = (
            np.arange(len(indices)).repeat(counts),
            self.low[segments],
            self.high[segments],
        )
        return Candidates(
            self.start[indices], self.end[indices], self.source_id[indices], *excerpts
        )


def find_candidate_spans(
    settings: PassageSettings,
    group_ids: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent windows into spans and keep those where ``min_functions`` windows overlap.

    Returns each span's start and end window indices and its maximum ``last``. Windows must be
    sorted by ``group_ids`` and ``first``. Spans never cross group boundaries.
    """
    group_offset = group_ids * 2**32
    first = first + group_offset
    last = last + group_offset
    max_last = np.maximum.accumulate(last)
    gaps = np.flatnonzero(first[1:] > max_last[:-1] + settings.min_tokens) + 1
    bounds = np.concatenate([[0], gaps, [len(first)]])
    shifted_first = first[settings.min_functions - 1 :]
    overlaps = np.flatnonzero(shifted_first <= np.sort(last)[: len(shifted_first)])
    selected = np.flatnonzero(np.diff(overlaps.searchsorted(bounds)))
    starts = bounds[selected]
    ends = bounds[selected + 1]
    return starts, ends, max_last[ends - 1] - group_offset[starts]


def probe_shingles(
    settings: PassageSettings,
    held: np.ndarray,
    uses: np.ndarray,
    shingles: np.ndarray,
    known_starts: np.ndarray,
    known_ends: np.ndarray,
) -> np.ndarray:
    """Select probe ``shingles``; a source must contain one to match words outside the known spans.

    ``held`` gives the positions of shingles that occur in earlier documents, and ``uses`` their
    frequencies. Each span contributes its rarest shingles (prefix filtering) until the rest cannot
    form a passage that includes an uncovered word.
    """
    places, first_indices = np.unique(held, return_index=True)
    frequencies = uses[first_indices]
    is_uncovered = np.ones(places[-1] + settings.width, bool)
    for start, end in zip(known_starts.tolist(), known_ends.tolist()):
        is_uncovered[start:end] = False

    def all_spans_covered(positions: np.ndarray) -> bool:
        return not any(
            is_uncovered[a:b].any()
            for a, b in _find_feasible_spans(np.sort(positions), settings)
        )

    is_probe = np.zeros_like(is_uncovered)
    for span in _find_feasible_spans(places, settings):
        if is_uncovered[slice(*span)].any():
            span_slice = slice(*places.searchsorted(span))
            rarest = places[span_slice][frequencies[span_slice].argsort(kind="stable")]
            num_probes = bisect_left(
                range(len(rarest)), True, key=lambda n: all_spans_covered(rarest[n:])
            )
            is_probe[rarest[:num_probes]] = True
    return distinct(shingles[is_probe[held]])


def merge_passages(passages: Sequence[Passage]) -> list[Passage]:
    """Sort passages, drop those contained in another, and merge contiguous exact matches."""
    merged: list[Passage] = []
    for passage in sorted(
        passages, key=lambda p: (p.start, -p.end, -p.similarity, *p[2:4])
    ):
        if merged and passage.end <= merged[-1].end:
            continue
        if merged and _is_exact_continuation(merged[-1], passage):
            merged[-1] = merged[-1]._replace(end=passage.end)
        else:
            merged.append(passage)
    return merged


def cut_out(text: bytes | None, found: list[tuple]) -> tuple | None:
    """Remove passages and return the remaining text, merged passages and removed word count.

    Each word is removed along with its trailing whitespace. Returns None if ``found`` is empty.
    """
    if not found:
        return None
    passages = merge_passages(list(map(Passage._make, found)))
    word_offsets = np.append(word_spans(text)[0], len(text))
    chunks = [text[: word_offsets[0]]]
    position = 0
    num_removed = 0
    for passage in passages:
        chunks.append(text[word_offsets[position] : word_offsets[passage.start]])
        num_removed += passage.end - max(position, passage.start)
        position = passage.end
    return b"".join([*chunks, text[word_offsets[position] :]]), passages, num_removed


class PassageVerifier:
    """Verifies candidate passages over a concatenated array of word hashes.

    ``places`` gives each word's position within its document. Candidates are short and numerous,
    so each step is vectorised over a batch of them.
    """

    def __init__(
        self, settings: PassageSettings, word_hashes: np.ndarray, places: np.ndarray
    ):
        self._settings, self._places = settings, places
        self.shingles = ngram_hashes(word_hashes, settings.width)
        self.prints = ngram_hashes(word_hashes, settings.min_words)
        self.is_verbatim = np.zeros(len(word_hashes), bool)
        self._shingle_ids = representative_indices(self.shingles)
        self._table = np.empty(len(word_hashes), np.int64)
        self._found = [*np.empty((4, 0), np.int64), np.empty(0)]

    def confirm(self, candidates: Candidates) -> None:
        """Record verified passages and flag the start of each minimum-length exact match."""
        sizes = candidates.end - candidates.start
        np.add.at(sizes, candidates.owner, candidates.high - candidates.low)
        for batch in batch_slices(np.maximum(sizes, 0), _WORDS_PER_BATCH):
            spans = self._spans(candidates.only(np.arange(batch.start, batch.stop)))
            matches = list(map(np.concatenate, zip(self._found, *spans)))
            start, end, source_id, source_start, similarity = matches
            order = np.lexsort((source_start, source_id, -similarity, -end, start))
            outermost = order[np.diff(np.maximum.accumulate(end[order]), prepend=0) > 0]
            self._found = [column[outermost] for column in matches]

    def extents(self) -> list[np.ndarray]:
        """Return the passages' start and end offsets in the concatenated word array."""
        return self._found[:2]

    def passages(self, doc_offsets: np.ndarray) -> dict[int, list[Passage]]:
        """Return the outermost passages by document index, given each document's start offset."""
        start, end, *rest = self._found
        doc_index = doc_offsets.searchsorted(start, "right") - 1
        columns = (
            doc_index,
            start - doc_offsets[doc_index],
            end - doc_offsets[doc_index],
            *rest,
        )
        by_doc = groupby(zip(*(column.tolist() for column in columns)), itemgetter(0))
        return {
            key: merge_passages([Passage(*row[1:]) for row in rows])
            for key, rows in by_doc
        }

    def _spans(self, candidates: Candidates) -> Iterator[tuple]:
        """Yield column arrays for the exact matches, then for the near-duplicates."""
        settings = self._settings
        num_words = len(self._places)
        query_pos, match_pos, lengths = self._locate(candidates)
        owner, starts, ends = _find_true_runs(match_pos >= 0, lengths)
        start = query_pos[starts]
        end = query_pos[ends - 1] + 1
        low = match_pos[starts]
        high = match_pos[ends - 1] + 1
        segment_keys = candidates.owner * num_words + candidates.low
        start_segment, end_segment = segment_keys.searchsorted(
            owner * num_words + [low, high - 1], "right"
        )

        # A long run is an exact match if its shingles are also consecutive in one source segment.
        # Otherwise the source may contain repeated shingles, so fall back to fingerprint matching.
        is_long = end - start >= settings.min_tokens
        breaks = np.flatnonzero(match_pos[1:] != match_pos[:-1] + 1)
        is_contiguous = np.equal(*breaks.searchsorted([starts, ends - 1])) & (
            start_segment == end_segment
        )
        is_ambiguous = np.zeros(len(lengths), bool)
        is_ambiguous[owner[is_long & ~is_contiguous]] = True
        exact = np.stack([owner, start, end - settings.min_tokens + 1, low])
        exact = exact[:, is_long & ~is_ambiguous[owner]]
        if is_ambiguous.any():
            exact = np.hstack(
                [exact, self._same_prints(candidates, np.flatnonzero(is_ambiguous))]
            )
        exact_owner, exact_start, fingerprint_end, source_pos = exact
        self.is_verbatim[expand_ranges(exact_start, fingerprint_end)[0]] = True
        exact_end = fingerprint_end + settings.min_words - 1
        yield exact_start, exact_end, candidates.source_id[exact_owner], self._places[
            source_pos
        ], np.ones(len(exact_start))

        needs_fuzzy_match = np.ones(len(lengths), bool)
        needs_fuzzy_match[
            exact_owner[
                exact_end - exact_start
                == (candidates.end - candidates.start)[exact_owner]
            ]
        ] = False
        runs = np.stack([owner, start, end, low, high, start_segment, end_segment])
        yield from self._chains(
            candidates.source_id, runs.compress(needs_fuzzy_match[owner], axis=1)
        )

    def _same_prints(self, candidates: Candidates, indices: np.ndarray) -> np.ndarray:
        """Return the candidate, start, end and source position of each matching fingerprint run."""
        subset = candidates.only(indices)
        width = self._settings.min_words
        query_pos, lengths = expand_ranges(subset.start, subset.end - width + 1)
        source_pos, segment_lengths = expand_ranges(subset.low, subset.high - width + 1)
        positions = np.append(source_pos, query_pos)
        owner = np.append(
            subset.owner.repeat(segment_lengths),
            np.arange(len(indices)).repeat(lengths),
        )
        ids = pd.factorize(self.prints[positions].view(np.int64) + owner)[0]
        first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(ids), prepend=-1))
        match_indices = first_indices[ids[len(source_pos) :]]
        run_owner, starts, ends = _find_true_runs(
            match_indices < len(source_pos), lengths
        )
        return np.stack(
            [
                indices[run_owner],
                query_pos[starts],
                query_pos[ends - 1] + 1,
                positions[match_indices[starts]],
            ]
        )

    def _locate(
        self, candidates: Candidates
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up each candidate's shingles in its source excerpt.

        Returns the shingle positions, the position of each one's first match (-1 if absent), and
        the number of shingles per candidate.
        """
        lookup, width = self._table, self._settings.width
        query_pos, lengths = expand_ranges(candidates.start, candidates.end - width + 1)
        source_pos, segment_lengths = expand_ranges(
            candidates.low, candidates.high - width + 1
        )
        excerpt_offsets = lengths_to_offsets(segment_lengths)[
            candidates.owner.searchsorted(np.arange(len(lengths) + 1))
        ]
        # NumPy keeps the last write to a repeated index, so reverse to keep the first occurrence.
        source_pos, excerpt_offsets = (
            source_pos[::-1],
            (len(source_pos) - excerpt_offsets).tolist(),
        )
        matches = self._shingle_ids[query_pos]
        source_shingles = self._shingle_ids[source_pos]
        for (start, end), (high, low) in zip(
            pairwise(lengths_to_offsets(lengths).tolist()), pairwise(excerpt_offsets)
        ):
            query_shingles = matches[start:end]
            lookup[query_shingles] = -1
            lookup[source_shingles[low:high]] = source_pos[low:high]
            query_shingles[:] = lookup[query_shingles]
        return query_pos, matches, lengths

    def _chains(self, source_ids: np.ndarray, runs: np.ndarray) -> Iterator[tuple]:
        """Chain runs of shared shingles into passages that meet the similarity threshold.

        Shared shingle counts identify possible chain tails. Exact Jaccard similarity is checked for
        the farthest tail first, backing off to nearer ones. All candidates advance in lockstep.
        """
        settings = self._settings
        owner, start, end, low, high, start_segment, end_segment = runs
        source_start = self._places[low]
        source_end = self._places[high - 1] + 1
        shared_cumsum = lengths_to_offsets(end - start)
        stop = owner.searchsorted(owner, "right")
        tail_limit = np.minimum(stop, self._reach(owner, start, end, shared_cumsum))
        run = distinct(owner.searchsorted(owner[tail_limit > 0]))
        while len(run):
            next_run = np.minimum(run + _HEADS_PER_BATCH, stop[run])
            heads = expand_ranges(run, next_run)[0]
            tails, counts = expand_ranges(heads, tail_limit[heads])
            heads = heads.repeat(counts)
            query_len = end[tails] - start[heads]
            source_len = source_end[tails] - source_start[heads]
            num_shared = np.minimum(
                shared_cumsum[tails + 1] - shared_cumsum[heads], source_len
            )
            may_match = (
                num_shared
                >= settings.similarity * (query_len + source_len - num_shared) - 1e-9
            )
            is_feasible = may_match & (
                np.minimum(query_len, source_len) >= settings.min_tokens
            )
            heads = np.append(heads[is_feasible], len(owner))
            tails = tails[is_feasible]
            nearest = heads.searchsorted(run)
            num_tails = (
                heads.searchsorted(np.minimum(heads[nearest] + 1, next_run)) - nearest
            )
            while len(active := np.flatnonzero(num_tails)):
                farthest = nearest[active] + num_tails[active] - 1
                head, tail = heads[farthest], tails[farthest]
                jaccard = self._similarity(
                    (start[head], end[tail]), (low[head], high[tail])
                )
                jaccard[start_segment[head] != end_segment[tail]] = 0
                is_match = jaccard >= settings.similarity
                next_run[active], num_tails[active] = tail + 1, np.where(
                    is_match, 0, num_tails[active] // 2
                )
                head = head[is_match]
                passage_end = end[tail[is_match]] + settings.width - 1
                yield start[head], passage_end, source_ids[owner[head]], source_start[
                    head
                ], jaccard[is_match]
            run = next_run[next_run < stop[run]]

    def _reach(
        self,
        owner: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        shared_cumsum: np.ndarray,
    ) -> np.ndarray:
        """Return an exclusive upper bound on the tail index of a passage starting at each run.

        The bound is 0 if no passage is possible. It holds for any source, because the fraction of
        shared shingles in a passage must be at least ``similarity``.
        """
        settings = self._settings
        owner_offset = owner * (len(self._places) + shared_cumsum[-1])
        deficit = settings.similarity * end - shared_cumsum[1:] + owner_offset
        max_deficit = (
            settings.similarity * start - shared_cumsum[:-1] + owner_offset + 0.01
        )
        tail_limit = np.minimum.accumulate(deficit[::-1])[::-1].searchsorted(
            max_deficit, "right"
        )
        return np.where(
            end[tail_limit - 1] - start >= settings.min_tokens, tail_limit, 0
        )

    def _similarity(self, *sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Compute the Jaccard similarity of each pair of shingle ranges."""
        bounds = np.arange(len(sides[0][0]) + 1) * len(self._places)
        shingle_sets = []
        for side in sides:
            positions, lengths = expand_ranges(*side)
            shingle_sets.append(
                distinct(self._shingle_ids[positions] + bounds[:-1].repeat(lengths))
            )
        merged = np.sort(np.concatenate(shingle_sets), kind="stable")
        num_shared = np.diff(merged[1:][merged[1:] == merged[:-1]].searchsorted(bounds))
        return num_shared / (np.diff(merged.searchsorted(bounds)) - num_shared)


def _find_true_runs(
    mask: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ``mask`` by ``lengths`` and return the group index, start and end of each True run."""
    bounds = lengths_to_offsets(lengths)
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    ends = np.flatnonzero(mask > continues_run[1:]) + 1
    return bounds.searchsorted(starts, "right") - 1, starts, ends


def _find_feasible_spans(
    places: np.ndarray, settings: PassageSettings
) -> list[tuple[int, int]]:
    """Return the word spans that passages could cover if only the shingles at ``places`` match.

    A passage must start and end with a shared shingle, and its fraction of shared shingles must be
    at least ``similarity``.
    """
    surplus = np.arange(len(places)) - settings.similarity * places
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    min_surplus = surplus - (1 - settings.similarity) - 1e-6
    ends = (
        places[(-suffix_max).searchsorted(-min_surplus, "right") - 1] + settings.width
    )
    is_long = ends - places >= settings.min_words
    if not is_long.any():
        return []
    starts = places[is_long]
    ends = np.maximum.accumulate(ends[is_long])
    is_disjoint = starts[1:] >= ends[:-1]
    return list(
        zip(starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)])
    )


def _is_exact_continuation(previous: Passage, current: Passage) -> bool:
    return (
        previous.similarity == current.similarity == 1
        and previous.source_id == current.source_id
        and current.start <= previous.end
        and current.start - previous.start
        == current.source_start - previous.source_start
    )
