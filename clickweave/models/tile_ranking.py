"""Top-k products per user within a single tile, computed with the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). Each product's edges (ties) are
scanned in descending weight order until the remaining edges cannot move another product into a user's top k.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickweave.llm.batches import chunk_ranges, lengths_to_offsets, concat_ranges

# Item IDs start at 1, most popular first. ID 0 is the shop node, whose edge to each item is weighted by popularity.
SHOP = 0

_INITIAL_DEPTH = 32
_DEPTH_GROWTH_FACTOR = 4
_VOTE_BATCH_SIZE = 250_000

# Scores are compared after rounding, so bound checks need this tolerance.
_DIGITS = 9
_MARGIN = 2e-9


def best_in_tile(
    users: pa.Table, lists: pa.Table, count: int, tie_weight: float
) -> pa.Table:
    """Return the top ``count`` targets in ``lists`` for each user, excluding the user's own ``items``."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(users) and len(lists):
        tile = _Tile(users, lists, count, tie_weight)
        pending = np.arange(len(users))
        depth = _INITIAL_DEPTH
        while len(pending):
            unresolved = []
            for start, end in chunk_ranges(
                lengths_to_offsets(tile.votes(depth)[pending]), _VOTE_BATCH_SIZE
            ):
                is_resolved, top_k = tile.rank(pending[start:end], depth)
                results.append(top_k)
                unresolved.append(pending[start:end][~is_resolved])
            pending = np.concatenate(unresolved)
            depth = depth * _DEPTH_GROWTH_FACTOR
    user_idx, item, score = map(np.concatenate, zip(*results))
    return pa.table(
        {"user_id": users["user_id"].take(user_idx), "item": item, "score": score}
    )


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each value in a sorted array and a mask of the values that were found."""
    indices = np.minimum(sorted_array.searchsorted(values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values


def _ranks(user_idx: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Return zero-based ranks by descending score per user. Users must be sorted; equal scores keep input order."""
    ranks = np.empty(len(user_idx), np.int64)
    ranks[np.lexsort((-score, user_idx))] = (
        np.arange(len(user_idx)) - lengths_to_offsets(np.bincount(user_idx))[user_idx]
    )
    return ranks


class _Tile:
    """Index of a tile's products by popularity, edges by source and weight, and edge range per user interaction."""

    def __init__(self, users: pa.Table, lists: pa.Table, count: int, tie_weight: float):
        self.count = count
        self.tie_weight = tie_weight
        self.all_fans = users["all_fans"][0].as_py()
        source = np.repeat(
            lists["item"].to_numpy(), pc.list_value_length(lists["links"]).to_numpy()
        )
        target, weight = (
            column.to_numpy() for column in pc.list_flatten(lists["links"]).flatten()
        )
        order = np.lexsort((target, -weight, source))
        popularity_idx, edge_idx = np.split(order, [np.count_nonzero(source == SHOP)])
        self.items = target[popularity_idx]
        self.fans = weight[popularity_idx]
        source = source[edge_idx]
        self.target = self.items.searchsorted(target[edge_idx])
        self.strength = weight[edge_idx]
        pair_keys = source * len(self.items) + self.target
        self.tie_of_pair = pair_keys.argsort()
        self.pairs = pair_keys[self.tie_of_pair]

        self.touched = pc.list_value_length(users["items"]).to_numpy().astype(np.int64)
        self.touches, self.first_touch = (
            pc.list_flatten(users["items"]).to_numpy(),
            lengths_to_offsets(self.touched)[:-1],
        )
        self.first_tie = source.searchsorted(self.touches)
        self.tie_count = source.searchsorted(self.touches, "right") - self.first_tie

    def votes(self, depth: int) -> np.ndarray:
        """Return an upper bound on the number of candidate entries each user generates at this depth."""
        return (
            np.add.reduceat(np.minimum(self.tie_count, depth), self.first_touch)
            + self.touched
            + self.count
        )

    def rank(
        self, users: np.ndarray, depth: int
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return a mask of the users resolved by ``depth`` edges per product, and their top-k (user, item, score)."""
        num_users = len(users)
        num_items = len(self.items)
        history_sizes = self.touched[users]
        history_idx = concat_ranges(self.first_touch[users], history_sizes)
        history_user = np.repeat(np.arange(num_users), history_sizes)
        num_popular = np.minimum(history_sizes + self.count, num_items)
        user_idx, item_idx, weight = self._candidates(
            history_idx, history_user, num_popular, depth
        )
        popularity_score = history_sizes[user_idx] * self.fans[item_idx] / self.all_fans
        lower_bound = popularity_score + self.tie_weight * weight
        threshold = np.full(num_users, -np.inf)
        is_kth = _ranks(user_idx, lower_bound) == self.count - 1
        threshold[user_idx[is_kth]] = lower_bound[is_kth] - _MARGIN

        is_truncated = self.tie_count[history_idx] > depth
        history_idx = history_idx[is_truncated]
        history_user = history_user[is_truncated]
        num_truncated = np.bincount(history_user, minlength=num_users)
        max_gain = self.tie_weight * np.bincount(
            history_user, self.strength[self.first_tie[history_idx] + depth], num_users
        )
        unseen_upper_bound = (
            history_sizes * self.fans[num_popular - 1] / self.all_fans + max_gain
        )
        is_viable = lower_bound + max_gain[user_idx] >= threshold[user_idx]
        # With many viable candidates, pruning them with a deeper scan is cheaper than looking each one up.
        within_lookup_limit = (
            np.bincount(user_idx[is_viable], minlength=num_users) <= depth + self.count
        )
        is_resolved = (num_truncated == 0) | (
            within_lookup_limit
            & ((num_popular == num_items) | (unseen_upper_bound < threshold))
        )

        should_score = is_viable & is_resolved[user_idx]
        user_idx = user_idx[should_score]
        item_idx = item_idx[should_score]
        candidate_idx = np.repeat(np.arange(len(user_idx)), num_truncated[user_idx])
        lookup_idx = history_idx[
            concat_ranges(
                lengths_to_offsets(num_truncated)[user_idx], num_truncated[user_idx]
            )
        ]
        weight = weight[should_score] + np.bincount(
            candidate_idx,
            self._unread(lookup_idx, item_idx[candidate_idx], depth),
            len(user_idx),
        )
        score = np.round(
            popularity_score[should_score] + self.tie_weight * weight, _DIGITS
        )
        in_top_k = _ranks(user_idx, score) < self.count
        return is_resolved, (
            users[user_idx[in_top_k]],
            self.items[item_idx[in_top_k]],
            score[in_top_k],
        )

    def _candidates(
        self,
        history_idx: np.ndarray,
        history_user: np.ndarray,
        num_popular: np.ndarray,
        depth: int,
    ) -> tuple:
        """Return (user index, item index, partial weight) for popular or strongly linked products new to the user."""
        num_items = len(self.items)
        scan_lengths = np.minimum(self.tie_count[history_idx], depth)
        edge_idx = concat_ranges(self.first_tie[history_idx], scan_lengths)
        linked_keys = (
            np.repeat(history_user, scan_lengths) * num_items + self.target[edge_idx]
        )
        popular_keys = concat_ranges(
            np.arange(len(num_popular)) * num_items, num_popular
        )
        keys, inverse_idx = np.unique(
            np.concatenate([linked_keys, popular_keys]), return_inverse=True
        )
        weight = np.bincount(
            inverse_idx[: len(edge_idx)], self.strength[edge_idx], len(keys)
        )
        item_idx, in_tile = _search_sorted(self.items, self.touches[history_idx])
        exclude_idx, is_candidate = _search_sorted(
            keys, (history_user * num_items + item_idx)[in_tile]
        )
        keys = np.delete(keys, exclude_idx[is_candidate])
        weight = np.delete(weight, exclude_idx[is_candidate])
        return *np.divmod(keys, num_items), weight

    def _unread(
        self, history_idx: np.ndarray, item_idx: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the edge weight for each (history item, candidate) pair if the edge is beyond ``depth``, else 0."""
        pair_idx, exists = _search_sorted(
            self.pairs, self.touches[history_idx] * len(self.items) + item_idx
        )
        edge_idx = self.tie_of_pair[pair_idx]
        return np.where(
            exists & (edge_idx >= self.first_tie[history_idx] + depth),
            self.strength[edge_idx],
            0.0,
        )
