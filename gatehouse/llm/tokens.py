"""Token ids of whole texts, for a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same words where no white space follows other white space.  Without the look
#: ahead, splitting a text takes about half the time.
SINGLE_SPACED_PATTERN = PATTERN.replace(r"\s+(?!\S)|", "")
_DOUBLE_SPACE = re.compile(r"\s\s")

#: White space as the pattern knows it, in runs that are too long for the pattern's look ahead.
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def read_vocabulary(tokenizer_dir: str) -> bytes:
    """The byte-level vocabulary's rank file, as its bytes.

    Read once where the job is planned and sent along with the tasks, so the
    executors need no copy of the folder.
    """
    return (Path(tokenizer_dir) / "byte_bpe_50k.tiktoken").read_bytes()


@lru_cache(maxsize=2)
def encoding(vocabulary: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding for ``vocabulary``, built once per Python worker."""
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


def token_ids(text: str, vocabulary: bytes) -> np.ndarray:
    """The text's ids as unsigned 32-bit integers."""
    if not text:
        return np.zeros(0, np.uint32)
    if not _DOUBLE_SPACE.search(text):
        return encoding(vocabulary, SINGLE_SPACED_PATTERN).encode_to_numpy(text, allowed_special="all")
    encoder = encoding(vocabulary)
    parts, done = [], 0
    for blank in _LONG_BLANK.finditer(text):
        # The last blank belongs to the word that follows, as in the pattern.
        end = blank.end()
        if end < len(text) and not text.startswith(tuple(SPECIAL_TOKENS), end):
            end -= 1
        parts += [encoder.encode_to_numpy(text[done:blank.start()], allowed_special="all"),
                  np.array(encoder._encode_single_piece(text[blank.start():end]), np.uint32)]
        done = end
    parts.append(encoder.encode_to_numpy(text[done:], allowed_special="all"))
    return np.concatenate(parts)
