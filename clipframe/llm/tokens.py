"""Token ids of whole texts from a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def default_vocabulary() -> str:
    """Rank file of the byte-level vocabulary in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def text_encoding(vocabulary: str) -> tiktoken.Encoding:
    """One encoding per worker process and vocabulary file."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """Ids of a text. The end-of-text token's name inside the text gives that token's id."""
    return text_encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
