"""Byte-level BPE encoding from a rank file."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
# The splitting pattern backtracks over white space, and gives up on runs near a million.
LONG_SPACE = 100_000


def rank_table(ranks: bytes) -> dict[bytes, int]:
    """Bytes and id of every token in a rank file's content."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """Tokenizer of a rank file's content; built once per Python worker."""
    table = rank_table(ranks)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table,
                             special_tokens={END_OF_TEXT: len(table)})


def encode(encoding: tiktoken.Encoding, text: str, special: bool) -> np.ndarray:
    """Token ids of a text, with white space of any length.

    ``special`` says whether the end-of-text marker inside the text is one token.
    """
    allowed = {"allowed_special": "all"} if special else {"disallowed_special": ()}
    parts, start = [], 0
    if len(text) > LONG_SPACE:
        for run in re.finditer(r"\s+", text):
            # The last white space character of a run may belong to the word after it.
            end = run.end() - (run.end() < len(text))
            if end - run.start() > LONG_SPACE:
                parts += [encoding.encode_to_numpy(text[start:run.start()], **allowed),
                          encoding._encode_single_piece(text[run.start():end])]
                start = end
    parts.append(encoding.encode_to_numpy(text[start:], **allowed))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]
