"""Token ids of whole texts from a byte-level BPE tokenizer file.

The file is one of the ``tokenizers`` library.  Its vocabulary is in the order
of its merges, so ``tiktoken`` can encode with it too: the ids are the same and
come several times faster.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

#: How a byte-level tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The file writes each byte as one character: printable bytes as they are, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
#: A run of so many blanks may be too long for the pattern matcher of ``tiktoken``; ``tokenizers`` takes such texts.
LONG_BLANK = 100_000
_LONG_BLANK = rf"(?<!\s)\s{{{LONG_BLANK}}}"
_encoders = {}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file of that name in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _vocabulary(path: str) -> tuple[dict[str, int], dict[str, int]]:
    """Ordinary and special tokens of a file, with their ids."""
    with open(path, encoding="utf-8") as f:
        saved = json.load(f)
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    return {t: i for t, i in saved["model"]["vocab"].items() if t not in special}, special


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, the same as ``tokenizers`` gives.

    The name of a special token in a text, like an end-of-text mark, is that token.
    """

    def __init__(self, path: str):
        import tiktoken

        ordinary, special = _vocabulary(path)
        ranks = {bytes(_BYTES[c] for c in token): i for token, i in ordinary.items()}
        # Texts that need another library: a run of blanks too long for this one, or a special token.
        self._rare = re.compile("|".join([_LONG_BLANK, *map(re.escape, special)]))
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._path = path

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        return [np.array(self._ids(t), "<u4").tobytes() for t in texts]

    def _ids(self, text: str) -> list[int]:
        if not self._rare.search(text):
            return self._fast.encode_ordinary(text)
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path).encode(text, add_special_tokens=False).ids


def encoder(path: str) -> Encoder:
    """The encoder of a file, made once in each Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def token_bytes(path: str) -> np.ndarray:
    """How many bytes of text each id stands for."""
    ordinary, special = _vocabulary(path)
    lengths = np.zeros(max([*ordinary.values(), *special.values()]) + 1, np.int64)
    for token, i in (ordinary | special).items():
        lengths[i] = len(token)
    return lengths
