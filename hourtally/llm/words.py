"""Words, word hashes and shingles of whole texts, for use inside Arrow tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, after lower-casing A-Z only.  Texts are handled as
UTF-8 bytes, so no character is decoded that is only going to be hashed.
"""

import numpy as np
import xxhash

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())

# Words remembered per Python worker; further ones are hashed at each use.
REMEMBERED_WORDS = 400_000


class WordHashes(dict):
    """Word to unsigned 64-bit hash, remembering a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value


_HASHES = WordHashes()


def forget_words() -> None:
    """Free the remembered words; a task calls it at its end, as its worker may go on with other work."""
    _HASHES.clear()


def word_hashes(text: bytes | None) -> np.ndarray:
    """One unsigned 64-bit hash per word of the text, in order; NULL has none."""
    words = (text or b"").translate(ASCII_LOWER).split()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; empty when there are fewer."""
    count = len(hashes) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = mix(total + hashes[k : k + count] + np.uint64(k + 1))
    return total


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    hashes = word_hashes(text)
    return np.unique(ngram_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes
