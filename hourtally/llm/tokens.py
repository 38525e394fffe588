"""Token ids of whole texts with a byte-level BPE vocabulary file.

The vocabulary is a ``tokenizers`` JSON file whose ids follow its merge order.
Most text repeats few words, so the ids of space-separated words are remembered
per Python worker, as little-endian unsigned 32-bit numbers ready to be joined.
"""

import json
from functools import lru_cache

import numpy as np
import tiktoken

# How the vocabulary's own rules split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 400_000


def _byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizer(dict):
    """Encodes texts; as a dict it remembers the ids of words that follow a space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.coder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def _ids(self, text: str) -> bytes:
        return np.array(self.coder.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        # Next to other white space the split depends on the neighbours.
        ids = None if not word or word[0].isspace() or word[-1].isspace() else self._ids(" " + word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        first, *words = text.split(" ")
        if not words or not first or first[-1].isspace() or any(s in text for s in self.special):
            return self._ids(text)
        parts = list(map(self.__getitem__, words))
        return self._ids(text) if None in parts else self._ids(first) + b"".join(parts)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer per file and Python worker."""
    return Tokenizer(path)
