"""Token ids of whole texts, from a public byte-level BPE vocabulary."""

from __future__ import annotations

import array
import base64
import functools
import os
import re

import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
# the one text that has an id as a whole, outside the vocabulary file
ADDED_TOKENS = {"<|endoftext|>": 50256}
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 400_000

_BLANK_PAIR = re.compile(r"\s\s|\0")


class _WordIds(dict):
    """Ids of words seen so far, as little-endian unsigned 32-bit bytes."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encode = lambda text: array.array("I", encoding.encode(text, allowed_special="all")).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids


@functools.lru_cache(maxsize=2)
def _word_ids(tokenizer_dir: str) -> _WordIds:
    with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return _WordIds(tiktoken.Encoding(VOCABULARY, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS))


def token_bytes(text: str, tokenizer_dir: str) -> bytes:
    """The ids of a whole text, 4 bytes each. Added tokens count wherever their name stands in the text.

    The vocabulary never joins a word to the blank after it, so a text without
    neighbouring blanks can be cut before each space and its words looked up.
    """
    ids = _word_ids(tokenizer_dir)
    if _BLANK_PAIR.search(text):
        return ids.encode(text)
    return b"".join(map(ids.__getitem__, text.replace(" ", "\0 ").split("\0")))
