"""Words of a text and 64-bit hashes of runs of words, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

# ASCII letters in lower case; digits and everything beyond ASCII as they are; all else separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def folded_words(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, A-Z in lower case, other ASCII signs left out; none for null."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if isinstance(text, str) else []


def plain_words(text: str | None) -> list[bytes]:
    """What stands between ASCII white space, unchanged, in UTF-8; none for null."""
    return text.encode("utf-8", "replace").split() if isinstance(text, str) else []


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(words: list[bytes], size: int, multiplier: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; different odd multipliers give independent hashes."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    return combined(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), size, multiplier)


def combined(hashes: np.ndarray, size: int, multiplier: int) -> np.ndarray:
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    run = hashes[:n].copy()
    for k in range(1, size):
        run *= np.uint64(multiplier)
        run += hashes[k : k + n]
    return mixed(run)
