"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_CHARS = 1 << 20

_SPACE = re.compile(r"[ \t-\r]")


def blocks(text: str | None, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a text at ASCII white space into blocks of about ``size`` characters.

    Joined again the blocks are the whole text, and no word is cut, so that a
    very long document is worked on with bounded memory. A word longer than a
    block stays whole. None and the empty text give no block.
    """
    text = text or ""
    start = 0
    while start < len(text):
        if len(text) - start <= size:
            yield text[start:]
            return
        space = _SPACE.search(text, start + size)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end


def split_words(texts: list[str | None]) -> pa.ListArray:
    """What stands between ASCII white space in each text, with empty words at its ends."""
    return pc.ascii_split_whitespace(pa.array(texts, pa.string()))


def distinct(lists: pa.ListArray) -> tuple[list[str], pa.Array, np.ndarray]:
    """The distinct strings of all lists, which of them stands at each place, and the places between the lists."""
    coded = lists.values.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices, lists.offsets.to_numpy()


def row_key(id: Column, text: Column) -> Column:
    """A string, never null, that only rows with equal ids and texts share.

    Ids may be null or repeat, so that joining results to their rows takes the
    text as well.
    """
    return F.concat(F.xxhash64(text).cast("string"), F.coalesce(F.concat(F.lit("="), id.cast("string")), F.lit("")))
