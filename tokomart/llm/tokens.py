"""Token ids of whole texts by a word-level BPE vocabulary.

The vocabulary file is one of the ``tokenizers`` library whose normaliser drops
white space, so that a text's ids are those of its words in turn. Each distinct
word of a batch is encoded once.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tokomart.llm.words import ranges, slices, split_words

#: What the vocabulary splits a word into before merging.
PIECE = r"('s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\s\pL\pN]+)"
#: Words that need no Unicode normalisation and hold no NUL byte.
PLAIN = r"^[\x01-\x7e\x{a1}-\x{ff}]*$"
#: Bytes of text whose distinct words are encoded together.
SLICE_BYTES = 12_000_000
#: Marks the end of a piece for the merges; plain words never hold it.
END = "\0"


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the others as U+0100 and on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes distinct words; equal to the ``tokenizers`` library on every text, but faster.

    Plain words are merged by ``tiktoken`` with the same ranks, a piece's end
    being a byte of its own; all other words go to the library itself.
    """

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        symbols = _byte_of_symbol()
        ranks = {}
        for token, rank in vocabulary.items():
            if not token.startswith("<|"):
                body = token.removesuffix("</w>")
                ranks[bytes(symbols[c] for c in body) + END.encode() * (body != token)] = rank
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[rank for token, rank in ranks.items() if token.endswith(END.encode())]] = True

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words after each other, and the number of ids of each word."""
        if not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN), pc.match_substring(words, "<|"))
        lower = pc.utf8_lower(pc.if_else(plain, words, ""))
        letters = pc.match_substring_regex(lower, r"^\pL+$")
        marked = pc.if_else(letters, pc.binary_join_element_wise(lower, END, ""),
                            pc.replace_substring_regex(pc.if_else(letters, "", lower), PIECE, "\\1" + END))
        pieces = pc.count_substring(marked, END).to_numpy()
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(marked)], marked), "\n")[0].as_py()
        ids = np.asarray(self.merges.encode_to_numpy(lines), np.int64)
        ends = np.concatenate([[0], np.flatnonzero(self.closes[ids]) + 1])
        counts = np.diff(ends[np.concatenate([[0], np.cumsum(pieces)])])
        odd = np.flatnonzero(~plain.to_numpy(zero_copy_only=False))
        if len(odd):
            own = [e.ids for e in self.exact.encode_batch(words.take(pa.array(odd)).to_pylist(), add_special_tokens=False)]
            ids = np.concatenate([ids, *(np.array(x, np.int64) for x in own)])
            starts = np.cumsum(counts) - counts
            lengths = np.array([len(x) for x in own])
            starts[odd], counts[odd] = len(ids) - lengths.sum() + np.cumsum(lengths) - lengths, lengths
            ids = ids[ranges(starts, counts)]
        return ids, counts


@functools.lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_ids(texts: pa.Array, path: str, end_id: int):
    """The ids of each text, closed by ``end_id``, as little-endian 32-bit arrays. Null counts as empty."""
    for part in slices(texts, SLICE_BYTES):
        words = split_words(part)
        ids, counts = word_encoder(path).encode(words.distinct)
        ids, starts = ids.astype("<u4"), np.cumsum(counts) - counts
        for i in range(len(part)):
            codes = words.codes[words.bounds[i]:words.bounds[i + 1]]
            yield np.append(ids[ranges(starts[codes], counts[codes])], np.uint32(end_id))
