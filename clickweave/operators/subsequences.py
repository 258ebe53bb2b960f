"""Per-partition support counting for sequential patterns of event types."""

from collections import Counter

import numpy as np
import pyarrow as pa

from clickweave.llm.batches import Batches

Pattern = tuple[str, ...]

# An encoded time packs the session's index in its batch above this many low bits, which hold a 1-based time ordinal.
_TIME_BITS = 32
_SENTINEL_TIME = np.iinfo(np.int64).max


def count_supporters(batches: Batches, patterns: list[Pattern]) -> Batches:
    """Count the ``sessions`` containing each ``pattern``. A session's parts must be consecutive and in order.

    The only state needed per session and prefix is the earliest time the prefix is fully matched. A session
    that continues into the next batch therefore carries over only its set of matched prefixes.
    """
    prefixes = sorted(
        {
            pattern[:length]
            for pattern in patterns
            for length in range(1, len(pattern) + 1)
        }
    )
    event_types = {prefix[-1] for prefix in prefixes}
    counts = Counter()
    matched_prefixes = set()
    for batch in filter(len, batches):
        session_ids = np.cumsum(batch["part"].to_numpy() == 0, dtype=np.int64)
        times_by_type = _encode_times_by_type(batch, session_ids, event_types)
        element_type = batch["kinds"].type.value_type
        carried_prefixes = matched_prefixes if session_ids[0] == 0 else set()
        matched_prefixes = set()
        ends_by_length = [np.unique(session_ids) << _TIME_BITS]
        for prefix in prefixes:
            parent_ends = ends_by_length[len(prefix) - 1]
            event_times = times_by_type[prefix[-1]]
            match_ends = event_times[event_times.searchsorted(parent_ends, "right")]
            if prefix in carried_prefixes:
                match_ends[0] = 0
            match_ends = match_ends[
                match_ends >> _TIME_BITS == parent_ends >> _TIME_BITS
            ]
            ends_by_length[len(prefix) :] = [match_ends]
            counts[prefix] += len(match_ends) - (prefix in carried_prefixes)
            if len(match_ends) and match_ends[-1] >> _TIME_BITS == session_ids[-1]:
                matched_prefixes.add(prefix)
    if found_patterns := [pattern for pattern in patterns if counts[pattern]]:
        support_counts = [counts[pattern] for pattern in found_patterns]
        yield pa.record_batch(
            {
                "pattern": pa.array(found_patterns, pa.list_(element_type)),
                "sessions": support_counts,
            }
        )


def _encode_times_by_type(
    batch: pa.RecordBatch, session_ids: np.ndarray, event_types: set[str]
) -> dict[str, np.ndarray]:
    """Return ascending encoded times for each of ``event_types``, ending with a sentinel outside any session."""
    time_ordinals = np.cumsum(batch["later"].flatten().to_numpy(zero_copy_only=False))
    encoded_times = (
        np.repeat(session_ids, batch["kinds"].value_lengths().to_numpy()) << _TIME_BITS
    ) + time_ordinals
    encoded_types = batch["kinds"].flatten().dictionary_encode()
    codes = encoded_types.indices.to_numpy()
    code_by_type = {
        event_type: code
        for code, event_type in enumerate(encoded_types.dictionary.to_pylist())
    }
    return {
        event_type: np.append(
            encoded_times[codes == code_by_type.get(event_type, -1)], _SENTINEL_TIME
        )
        for event_type in event_types
    }
