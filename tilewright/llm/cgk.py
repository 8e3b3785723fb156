"""Find word sequences within an edit distance: CGK embedding, sampling LSH, exact verification.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step
emits the current symbol, then advances or stays based on a hash of the step and the symbol. Two
walks misaligned by an edit drift until they resynchronize, so a small edit distance maps to a small
Hamming distance. Each LSH table's key samples a few steps of one walk.
"""

import numpy as np

from tilewright.llm.arrays import concat_ranges
from tilewright.llm.hashing import random_odd_multipliers

_STEPS_PER_KEY = 3
_TABLES_PER_WALK = 8
_WALK_COUNTS = (1, 2, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
_TRIALS = 500
_STEPS_PER_BATCH = 1 << 21
_PRESENCE_SHIFT = np.uint64(44)


class WalkHasher:
    """Computes LSH keys for windows of ``size`` non-zero 32-bit symbols using ``n_walks`` walks."""

    def __init__(self, size: int, n_walks: int):
        self.size, self.n_walks = size, n_walks
        # A walk takes two steps per symbol on average; later steps would mostly emit padding.
        self.n_steps = 2 * size
        self._coins = random_odd_multipliers(size, (n_walks, self.n_steps), np.uint32)
        shape = (n_walks, _TABLES_PER_WALK, _STEPS_PER_KEY)
        self._weights = random_odd_multipliers(-size - 1, shape)
        # Sample one step from each third of the walk so a key rarely depends on one common word.
        strata = np.arange(_STEPS_PER_KEY) + (self._weights >> np.uint64(40)) / (
            1 << 24
        )
        self._sampled = (strata * self.n_steps / _STEPS_PER_KEY).astype(np.int64)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return CGK embeddings indexed by (step, walk, window), zero-padded past a window's end."""
        padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.tile(
            np.arange(len(windows)) * (self.size + 1), (self.n_walks, 1)
        )
        embedded = np.empty((self.n_steps, *positions.shape), np.uint32)
        for symbols, multipliers in zip(embedded, self._coins.T[:, :, None]):
            padded.take(positions, out=symbols, mode="clip")
            positions += symbols * multipliers >> np.uint32(31)
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return 64-bit LSH keys indexed by (table, window)."""
        embedded = self.embed(windows)
        walks = np.arange(self.n_walks)[:, None]
        keys = sum(
            ~embedded[self._sampled[..., i], walks] * self._weights[..., i, None]
            for i in range(_STEPS_PER_KEY)
        )
        return keys.reshape(self.n_walks * _TABLES_PER_WALK, len(windows))

    @classmethod
    def for_recall(cls, size: int, n_edits: int, recall: float) -> "WalkHasher":
        """Return the hasher with the fewest walks that meets ``recall`` at ``n_edits`` random edits.

        Recall is estimated on synthetic windows. A real search also probes the windows adjacent to
        the aligned one, so its recall is higher.
        """
        originals, edited = _generate_trial_windows(size, n_edits)
        for n_walks in _WALK_COUNTS:
            hasher = cls(size, n_walks)
            # Each hasher extends the previous one's walks, so only the misses need retesting.
            missed = (hasher.keys(originals) != hasher.keys(edited)).all(axis=0)
            originals = originals[missed]
            edited = edited[missed]
            if len(originals) <= (1 - recall) * _TRIALS:
                return hasher
        raise ValueError(
            f"a recall of {recall} is out of reach at {n_edits} edits in {size} words"
        )


class WindowIndex:
    """An LSH index over fixed-size windows."""

    def __init__(self, windows: np.ndarray, hasher: WalkHasher):
        self._hasher = hasher
        self._at_once = max(_STEPS_PER_BATCH // (hasher.n_steps * hasher.n_walks), 1)
        batches = np.array_split(windows, len(windows) // self._at_once + 1)
        keys = np.concatenate([hasher.keys(batch) for batch in batches], axis=1).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._windows = (order % len(windows)).astype(np.int32)
        self._may_exist = np.zeros(1 << 20, bool)
        self._may_exist[keys >> _PRESENCE_SHIFT] = True

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each distinct (query, indexed) window pair that shares a key."""
        pair_batches = [np.empty(0, np.int64)]
        for start in range(0, len(windows), self._at_once):
            batch = windows[start : start + self._at_once]
            keys = self._hasher.keys(batch).ravel()
            candidates = np.flatnonzero(
                self._may_exist[(keys >> _PRESENCE_SHIFT).view(np.int64)]
            )
            bucket_starts = np.searchsorted(self._keys, keys[candidates])
            counts = (
                np.searchsorted(self._keys, keys[candidates], "right") - bucket_starts
            )
            query_ids = np.repeat(start + candidates % len(batch), counts)
            pair_batches.append(
                np.unique(
                    query_ids << 32
                    | self._windows[concat_ranges(bucket_starts, counts)]
                )
            )
        pairs = np.concatenate(pair_batches)
        return pairs >> 32, pairs & 0xFFFFFFFF


def substring_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance from each pattern to any substring of its text.

    Uses Sellers' algorithm (1980), row by row. A pattern is the first ``lengths`` symbols of its row.
    """
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(texts), len(columns)), np.int32)
    distances = np.zeros(len(texts), np.int64)
    for row, symbols in enumerate(patterns.T, 1):
        costs[:, 1:] = np.minimum(
            costs[:, :-1] + (texts != symbols[:, None]), costs[:, 1:] + 1
        )
        costs[:, 0] = row
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        distances[lengths == row] = costs[lengths == row].min(axis=1)
    return distances


def _generate_trial_windows(size: int, n_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return random windows and copies with ``n_edits`` substitutions, insertions or deletions."""
    rng = np.random.default_rng(size)
    # Even slots hold the window's symbols and its trailing context; odd slots hold insertions.
    slots = rng.integers(1, 1 << 32, (_TRIALS, size + n_edits, 2), np.uint32)
    positions = rng.random((_TRIALS, size)).argsort(axis=1)[:, :n_edits]
    edit_masks = np.array([(False, True), (True, True), (False, False)])
    present = np.broadcast_to((True, False), slots.shape).copy()
    present[np.arange(_TRIALS)[:, None], positions] = edit_masks[
        rng.integers(3, size=positions.shape)
    ]
    order = np.argsort(~present.reshape(_TRIALS, -1), axis=1, kind="stable")[:, :size]
    return slots[:, :size, 0], np.take_along_axis(
        slots.reshape(_TRIALS, -1), order, axis=1
    )
