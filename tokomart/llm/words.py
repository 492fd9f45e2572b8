"""Words of a batch of texts as codes into the batch's distinct words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """``codes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``, in order."""

    bounds: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space; a text may begin or end with an empty word. Null counts as empty."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = pc.dictionary_encode(lists.flatten())
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return Words(bounds - bounds[0], coded.indices.to_numpy(), coded.dictionary)


def slices(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """The array in runs of whole texts, each of at most ``most_bytes`` bytes or a single text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
