"""Words of documents and benchmark items, and the items in blocks that fit one task."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII letters in lower case and digits stay, as do all bytes of other characters; the rest separates words.
_PLAIN = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, ASCII letters in lower case; NULL has none."""
    return (text or "").encode().translate(_PLAIN).split()


def item_blocks(items: DataFrame, max_chars: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """``(item_id, words)`` of all items, in blocks of about ``max_chars`` characters.

    A block is what the driver and each task hold at a time.  Items without words are left out.
    """
    size = F.coalesce(F.sum(F.length("text")), F.lit(0))
    blocks = items.agg(size).first()[0] // max_chars + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        rows = items.where(block == k).select("item_id", "text").collect()
        yield [(r["item_id"], words) for r in rows if (words := plain_words(r["text"]))]
