"""Byte-pair token ids of texts, from a rank file of a public tokenizer.

A rank file has one token a line: its bytes in base64 and its id. ``tiktoken`` gives the same ids as
the ``tokenizers`` library does for the same vocabulary, in about a fifth of the time.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: How the byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(path: str | None = None) -> bytes:
    """The content of ``path``, by default the 50k vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


class Tokens:
    """Encodes texts. Where one holds the end-of-text mark itself, that is one token, with the id after all ranks."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges,
                                            special_tokens={END_OF_TEXT: len(merges)})

    def ids(self, text: str | None) -> np.ndarray:
        return self._encoding.encode_to_numpy(text or "", allowed_special="all")
