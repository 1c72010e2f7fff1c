"""Byte-level BPE encoding of long texts as a tree, and decoding back to bytes.

Token sequences form a monoid: a text is halved until its parts are short, the
parts are encoded, and neighbours are joined.  A join re-encodes a window
around the seam, which grows until it starts and ends at a place where a
character other than white space is followed by a space or a line feed.  No
piece of the split pattern spans such a place and none looks beyond the
character after it, so the tokens outside the window are those of the whole
text.  If a side has no such place, the window takes all of it.

Defined cases: a NULL text is empty and has no tokens; special tokens are
ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
WINDOW_CHARS = 64
_SAFE_CUT = re.compile(r"\S(?=[ \n])")


@lru_cache(maxsize=4)
def encoding(folder: str) -> tiktoken.Encoding:
    """The tokenizer whose ranks lie in ``folder``; loaded once per Python worker."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _tail_start(text: str) -> int:
    """The last safe cut of ``text``, or 0, searched in growing windows from its end."""
    size = WINDOW_CHARS
    while True:
        start = max(0, len(text) - size)
        cuts = [m.end() for m in _SAFE_CUT.finditer(text, start)]
        if cuts or not start:
            return cuts[-1] if cuts else 0
        size *= 2


def _head_end(text: str) -> int:
    """The first safe cut of ``text``, or its length."""
    cut = _SAFE_CUT.search(text)
    return cut.end() if cut else len(text)


def encode(text: str, bpe: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Token ids of the whole text, by halves."""
    if len(text) <= leaf_chars:
        return bpe.encode_ordinary(text)
    middle = len(text) // 2
    left, right = text[:middle], text[middle:]
    ids, more = encode(left, bpe, leaf_chars), encode(right, bpe, leaf_chars)
    tail, head = left[_tail_start(left):], right[:_head_end(right)]
    del ids[len(ids) - len(encode(tail, bpe, leaf_chars) if len(tail) < len(left) else ids):]
    seam = tail + head
    ids += encode(seam, bpe, leaf_chars) if len(seam) < len(text) else bpe.encode_ordinary(seam)
    ids += more[len(encode(head, bpe, leaf_chars) if len(head) < len(right) else more):]
    return ids


def decode(ids: list[int], bpe: tiktoken.Encoding, leaf_ids: int = LEAF_CHARS) -> bytes:
    """The bytes of a token sequence, joined up the tree."""
    if len(ids) <= leaf_ids:
        return bpe.decode_bytes(ids)
    middle = len(ids) // 2
    return decode(ids[:middle], bpe, leaf_ids) + decode(ids[middle:], bpe, leaf_ids)


def token_ids(text: Column | str, tokenizer_dir: str) -> Column:
    """Token ids of a text as an array."""

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        bpe = encoding(tokenizer_dir)
        return texts.map(lambda t: np.array(encode(t or "", bpe), dtype=np.int32))

    return encoded(text)


def decoded_bytes(ids: Column | str, tokenizer_dir: str) -> Column:
    """The bytes that an array of token ids stands for."""

    @F.pandas_udf("binary")
    def decoded(arrays: pd.Series) -> pd.Series:
        bpe = encoding(tokenizer_dir)
        return arrays.map(lambda ids: decode([] if ids is None else ids.tolist(), bpe))

    return decoded(ids)


def round_trip(text: Column | str, tokenizer_dir: str) -> Column:
    """Number of a text's token ids, their SHA-256 and that of the bytes they decode to.

    Ids are hashed as little-endian unsigned 32-bit integers.  Only one text's
    ids are held at a time.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def checked(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = encoding(tokenizer_dir), []
        for t in texts:
            ids = encode(t or "", bpe)
            rows.append((len(ids), hashlib.sha256(np.array(ids, dtype="<u4")).hexdigest(),
                         hashlib.sha256(decode(ids, bpe)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return checked(text)
