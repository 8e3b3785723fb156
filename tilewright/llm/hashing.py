"""Polynomial rolling hashes for any span of a sequence, precomputed in a single pass."""

import math

import numpy as np

_MODULUS = 1 << 64
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers bijectively so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def random_odd_multipliers(
    seed: int, shape: int | tuple[int, ...], dtype: type = np.uint64
) -> np.ndarray:
    """Generate pseudorandom odd multipliers, reproducible across machines for a given seed."""
    offset = mix64(np.array([seed + 1]))
    values = mix64(np.arange(np.prod(shape), dtype=np.uint64) + offset)
    return (values.astype(dtype) | dtype(1)).reshape(shape)


class PrefixHashes:
    """Prefix sums of ``symbol * base ** position``, modulo 2 ** 64.

    Equal spans have equal hashes regardless of position. Collisions are possible, so verify
    equality wherever correctness depends on it. Each ``seed`` selects a different base.
    """

    def __init__(self, symbols: np.ndarray, seed: int = 0):
        # A base of the form 8n + 5 has the longest period.
        base = int(random_odd_multipliers(seed, 1)[0]) & ~7 | 5
        self._prefixes = np.zeros(len(symbols) + 1, np.uint64)
        terms = _powers(base, len(symbols))
        terms *= symbols
        np.cumsum(terms, out=self._prefixes[1:])
        self._unshift = _powers(pow(base, -1, _MODULUS), len(symbols) + 1, times=base)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the spans with the given starts and lengths."""
        return (
            self._prefixes[starts + lengths] - self._prefixes[starts]
        ) * self._unshift[starts]

    def of_windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` symbols, indexed by start offset."""
        hashes = self._prefixes[length:] - self._prefixes[:-length]
        hashes *= self._unshift[: len(hashes)]
        return hashes


def _powers(base: int, count: int, times: int = 1) -> np.ndarray:
    """Compute ``times * base ** n`` for ``n < count`` as the outer product of two short series."""
    block_size = math.isqrt(count) + 1
    low = np.full(block_size, base, np.uint64)
    high = np.full(block_size, pow(base, block_size, _MODULUS), np.uint64)
    low[0], high[0] = times, 1
    return np.multiply.outer(np.cumprod(high), np.cumprod(low)).ravel()[:count]
