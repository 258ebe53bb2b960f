"""Induced suffix sorting with disk-backed queues, based on Bingmann, Fischer and Osipov (2013).

A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise; an *LMS* (leftmost S-type) suffix is
an S-type suffix preceded by an L-type one. LMS suffixes are ordered by sorting a reduced text made of the names (ranks)
of the LMS substrings. One pass then induces the order of the L-type suffixes, and a second that of the S-type suffixes.

The suffix array is never materialized. Suffixes are stored in a :class:`SpillQueue` as records of (first symbol, rank
of the next suffix, position, LCP), where LCP is the longest common prefix length, and are streamed out. Only each
level's symbols and their byte offsets stay in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from clickweave.llm.batches import to_binary_array, lengths_to_offsets, concat_ranges
from clickweave.llm.spill_queue import SpillConfig, SpillQueue

# Blocks of sorted suffixes: their positions, and each suffix's LCP in bytes with the previous one.
Suffixes = Iterator[tuple[np.ndarray, np.ndarray]]

_BLOCK = 1 << 16
_RANK_BITS, _RANK_MASK = 32, (1 << 32) - 1
_PREFIX_BITS, _PREFIX_MASK = 16, (1 << 16) - 1


def sorted_suffixes(text: np.ndarray, depth: int, spill: SpillConfig) -> Suffixes:
    """Stream all suffixes of a byte array in descending order, including the empty one. Cap LCPs at ``depth``."""
    if not 0 < depth <= _PREFIX_MASK or not 0 < len(text) < 2**30:
        raise ValueError(
            "the text must have between 1 and 2**30 bytes, and the depth must fit 16 bits"
        )
    symbols = np.zeros(len(text) + 1, np.uint16)
    np.add(text, 1, out=symbols[:-1], dtype=np.uint16)
    return _InducedSorter(text, depth, spill).sort(
        symbols, np.arange(len(symbols), dtype=np.int32)
    )


class _InducedSorter:
    def __init__(self, text: np.ndarray, depth: int, spill: SpillConfig):
        self._depth = depth
        self._spill = spill
        self._length = len(text)
        self._prefixes = sliding_window_view(np.pad(text, (0, depth + 1)), depth + 1)

    def sort(self, symbols: np.ndarray, offsets: np.ndarray) -> Suffixes:
        """Sort the suffixes of a text ending in a unique 0, descending. Symbol ``i`` starts at byte ``offsets[i]``."""
        codes = _encode_suffix_types(symbols)
        lms_positions = np.flatnonzero(codes[1:] & ~codes[:-1] & 1).astype(np.int32) + 1
        names = _rank_lms_substrings(codes, lms_positions)
        sort_lms = (
            self._sort_by_first_symbol if names.max() == len(names) - 1 else self.sort
        )
        sorted_lms = (
            (lms_positions[positions], lcp)
            for positions, lcp in sort_lms(names, offsets[lms_positions])
        )
        l_suffixes = _filter_l_type(self._induce(codes, offsets, sorted_lms), codes)
        return self._induce((codes.max() | 1) - codes, offsets, l_suffixes)

    def _sort_by_first_symbol(self, names: np.ndarray, offsets: np.ndarray) -> Suffixes:
        order = names.argsort()[::-1]
        for start in range(0, len(order), _BLOCK):
            ranks = np.arange(start, min(start + _BLOCK, len(order)))
            yield order[ranks], self._compare(
                offsets[order[ranks]], offsets[order[ranks - 1]]
            )

    def _induce(
        self, buckets: np.ndarray, offsets: np.ndarray, seeds: Suffixes
    ) -> Suffixes:
        """Induce all even-bucket suffixes and merge them with the odd-bucket ``seeds``, given in reverse order."""
        with SpillQueue(self._spill) as queue:
            _push_reversed(queue, buckets, seeds)
            minima = _RangeMinima()
            last_inducer = np.full(int(buckets.max()) + 1, -1, np.int32)
            rank, lookahead, last_bucket, last_pos = 0, 1, -1, len(buckets) - 1
            while len(head := queue.peek()[:lookahead]):
                head_buckets, positions = (
                    head[:, 0] >> _RANK_BITS,
                    head[:, 1] >> _PREFIX_BITS,
                )
                # Treat the text as circular so that the first suffix induces the empty suffix.
                targets = buckets.take(positions - 1).astype(np.int64)
                is_inducer = targets & 1 == 0
                # Records are final until one would sort after a suffix induced by an earlier record.
                is_blocked = (
                    np.minimum.accumulate(np.where(is_inducer, targets, _RANK_MASK))[
                        :-1
                    ]
                    < head_buckets[1:]
                )
                count = 1 + is_blocked.searchsorted(True)
                queue.drop(count)
                head_buckets, positions, lcp = (
                    head_buckets[:count],
                    positions[:count],
                    head[:count, 1] & _PREFIX_MASK,
                )

                # Stored LCPs are only valid within a bucket; compute each bucket's first LCP from the text.
                starts = (head_buckets != _shift(head_buckets, last_bucket)).nonzero()[
                    0
                ]
                lcp[starts] = self._compare(
                    offsets[positions[starts]],
                    offsets[_shift(positions, last_pos)[starts]],
                )
                minima.extend(lcp)
                yield positions, lcp

                inducers = is_inducer[:count].nonzero()[0]
                if len(inducers):
                    keys = np.sort(targets[inducers] << _RANK_BITS | inducers + rank)
                    targets, ranks = keys >> _RANK_BITS, keys & _RANK_MASK
                    prev_ranks = np.where(
                        targets == _shift(targets, -1),
                        _shift(ranks, -1),
                        last_inducer[targets],
                    )
                    last_inducer[targets] = ranks
                    successors = positions[ranks - rank]
                    induced = np.where(successors, successors, len(buckets)) - 1
                    # Adjacent suffixes in a bucket share their first symbol plus the LCP of their inducers.
                    induced_lcp = np.abs(
                        offsets[successors] - offsets[induced]
                    ) + minima.between(prev_ranks, ranks)
                    queue.push(
                        _make_records(
                            keys, induced, np.minimum(induced_lcp, self._depth)
                        )
                    )
                rank, lookahead, last_bucket, last_pos = (
                    rank + count,
                    2 * count + 512,
                    head_buckets[-1],
                    positions[-1],
                )

    def _compare(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        mismatches = self._prefixes[first] != self._prefixes[second]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1), self._length - np.maximum(first, second)
        )


class _RangeMinima:
    """Range minimum queries that end in a stream's latest block. Earlier blocks are reduced to a monotonic stack."""

    def __init__(self):
        self._ranks = np.array([-1])
        self._values = np.zeros(1, np.uint16)
        self._kept = 0

    def extend(self, values: np.ndarray) -> None:
        suffix_minima = np.minimum.accumulate(self._values[::-1])[::-1]
        stack_idx = np.concatenate(
            [(suffix_minima[:-1] < suffix_minima[1:]).nonzero()[0], [-1]]
        )
        self._ranks = np.concatenate(
            [self._ranks[stack_idx], self._ranks[-1] + np.arange(1, len(values) + 1)]
        )
        self._values = np.concatenate(
            [self._values[stack_idx], values.astype(np.uint16)]
        )
        self._kept = len(stack_idx)

    def between(self, after: np.ndarray, until: np.ndarray) -> np.ndarray:
        offset = self._kept - self._ranks[self._kept]
        bounds = np.empty((len(after), 2), np.int64)
        bounds[:, 0], bounds[:, 1] = after + (offset + 1), until + offset
        cross_block_idx = (bounds[:, 0] < self._kept).nonzero()[0]
        bounds[cross_block_idx, 0] = self._ranks[: self._kept].searchsorted(
            after[cross_block_idx], "right"
        )
        return np.minimum(
            np.minimum.reduceat(self._values, bounds.ravel())[::2],
            self._values[bounds[:, 1]],
        )


def _shift(values: np.ndarray, first) -> np.ndarray:
    shifted = np.empty_like(values)
    shifted[0], shifted[1:] = first, values[:-1]
    return shifted


def _make_records(
    keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    records = np.empty((len(keys), 2), np.int64)
    records[:, 0], records[:, 1] = keys, positions << _PREFIX_BITS | lcp
    return records


def _filter_l_type(suffixes: Suffixes, codes: np.ndarray) -> Suffixes:
    for positions, lcp in coalesce_blocks(suffixes):
        l_type_idx = (codes.take(positions) & 1 == 0).nonzero()[0]
        yield positions[l_type_idx], lcp[l_type_idx]


def coalesce_blocks(suffixes: Suffixes) -> Suffixes:
    """Merge consecutive blocks of the stream into larger, non-empty blocks."""
    pending, count = [], 0
    for block in suffixes:
        pending.append(block)
        if (count := count + len(block[0])) >= _BLOCK:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*pending)))


def _push_reversed(queue: SpillQueue, buckets: np.ndarray, seeds: Suffixes) -> None:
    """Enqueue a stream in reverse order, giving each suffix the LCP of the next one in the stream."""

    def push(positions: np.ndarray, lcp: np.ndarray, max_rank: int) -> None:
        keys = buckets[positions].astype(np.int64) << _RANK_BITS | max_rank - np.arange(
            len(positions)
        )
        queue.push(_make_records(keys[::-1], positions[::-1], lcp[::-1]))

    rank, pending = _RANK_MASK, np.zeros(0, np.int64)
    for positions, lcp in coalesce_blocks(seeds):
        positions = np.concatenate([pending, positions])
        push(positions[:-1], lcp[1 - len(pending) :], rank)
        rank = rank - len(positions)
        pending = positions[-1:]
    push(pending, np.zeros_like(pending), rank)


def _encode_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol as ``2 * symbol``, plus 1 for S-type suffixes. The codes order the suffix array buckets."""
    codes = symbols.astype(np.min_scalar_type(2 * int(symbols.max()) + 1)) << 1
    codes[-1] = 1
    for end in range(len(codes) - 1, 0, -_BLOCK):
        block = codes[max(end - _BLOCK, 0) : end + 1]
        run_ends = np.flatnonzero(block[:-1] != block[1:])
        is_s_type = np.repeat(
            block[run_ends] < block[run_ends + 1], np.diff(run_ends, prepend=-1)
        )
        block[: len(is_s_type)] += is_s_type
    return codes


def _rank_lms_substrings(codes: np.ndarray, lms_positions: np.ndarray) -> np.ndarray:
    """Return the dense rank of each LMS substring (the codes from one LMS position through the next)."""
    lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
    blocks = []
    for start in range(0, len(lms_positions), _BLOCK):
        chunk = slice(start, start + _BLOCK)
        big_endian = codes[concat_ranges(lms_positions[chunk], lengths[chunk])].astype(
            codes.dtype.newbyteorder(">")
        )
        blocks.append(
            to_binary_array(
                big_endian, lengths_to_offsets(lengths[chunk])
            ).dictionary_encode()
        )
    encoded = pa.chunked_array(blocks).combine_chunks()
    return (pc.rank(encoded.dictionary).to_numpy() - 1).astype(np.uint32)[
        encoded.indices.to_numpy()
    ]
