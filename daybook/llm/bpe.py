"""Byte-level BPE: encode text columns to token ids and decode them again.

A text is cut into pieces (words with their leading space, numbers,
punctuation, white space), and every piece is encoded on its own: its bytes
form a doubly linked list of symbols, a priority queue holds the merge rank
of each adjacent pair, and the best merge is applied until none is left.
Entries whose pair has changed since they were queued are skipped.  Decoding
concatenates the vocabulary strings.  The ids equal those of the
``tokenizers`` library for the same file.

Texts are encoded whole, of any length; an empty text has no tokens and a
null text stays null.  Pieces repeat a lot, so each Python worker remembers
those it has encoded, up to :data:`CACHE_ENTRIES`.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from daybook.llm.remembered import Remembered, memory_of

# Pieces remembered per worker process; twice as many, some 120 MB, before old ones go.
CACHE_ENTRIES = 300_000

# The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space within a run of white space, where the text can't simply be cut.
INNER_SPACE = re.compile(r" (?<=\s )(?:\s|\Z)")

# A queue entry holds a merge's rank above the place of its left symbol.
_PLACE_BITS = 32
_PLACE = (1 << _PLACE_BITS) - 1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    own = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class BytePairTokenizer:
    """One vocabulary file: encodes texts to ids and decodes them."""

    def __init__(self, path: str, cache_entries: int = CACHE_ENTRIES) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        to_byte = {s: b for b, s in enumerate(symbols)}
        self.strings = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, i in vocab.items():
            self.strings[i] = bytes(map(to_byte.__getitem__, token))
        for text, i in added.items():
            self.strings[i] = text.encode()
        self.byte_ids = [vocab[s] for s in symbols]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.added = {text: np.int32(i).tobytes() for text, i in added.items()}
        self.added_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        )
        # Ids of pieces, as int32 bytes: those with a space before them, and others.
        self.spaced = Remembered(lambda rest: self._pieces(" " + rest), cache_entries)
        self.plain = Remembered(self._pieces, cache_entries // 4)

    def _pieces(self, text: str) -> bytes:
        pieces = PIECES.findall(text)
        if len(pieces) == 1:
            return array("i", self.merge(text.encode())).tobytes()
        return b"".join(map(self.piece, pieces))

    def merge(self, data: bytes) -> list[int]:
        """Ids of one piece: apply the lowest-ranked merge, leftmost first, until none is left."""
        ranks, merged = self.ranks, self.merged
        ids = [self.byte_ids[b] for b in data]
        end = len(ids)
        after = list(range(1, end + 1))  # the linked list: the place after and before each
        before = list(range(-1, end))
        queue = [
            rank << _PLACE_BITS | at
            for at, rank in enumerate(map(ranks.get, zip(ids, ids[1:])))
            if rank is not None
        ]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            at, new = entry & _PLACE, merged[entry >> _PLACE_BITS]
            right = after[at]
            if right >= end:
                continue  # nothing follows, or this symbol is gone
            rank = ranks.get((ids[at], ids[right]))
            if rank is None or merged[rank] != new:
                continue  # one of the two symbols has been merged since
            ids[at], ids[right] = new, -1
            after[at], after[right] = after[right], end
            right = after[at]
            before[right] = at
            if right < end:
                rank = ranks.get((new, ids[right]))
                if rank is not None:
                    heapq.heappush(queue, rank << _PLACE_BITS | at)
            left = before[at]
            if left >= 0:
                rank = ranks.get((ids[left], new))
                if rank is not None:
                    heapq.heappush(queue, rank << _PLACE_BITS | left)
        return [i for i in ids if i >= 0]

    def piece(self, piece: str) -> bytes:
        return self.spaced[piece[1:]] if piece[0] == " " else self.plain[piece]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as int32 bytes; added tokens are taken out first."""
        if self.added_pattern is None or not self.added_pattern.search(text):
            return self._ordinary(text)
        return b"".join(
            self.added[part] if part in self.added else self._ordinary(part)
            for part in self.added_pattern.split(text)
        )

    def _ordinary(self, text: str) -> bytes:
        if INNER_SPACE.search(text):
            return b"".join(map(self.piece, PIECES.findall(text)))
        # Every space starts a new piece here, so the text can be cut at them.
        first, *rest = text.split(" ")
        return self.plain[first] + b"".join(map(self.spaced.__getitem__, rest))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def load_tokenizer(path: str, cache_entries: int = CACHE_ENTRIES) -> BytePairTokenizer:
    """The tokenizer of a file, kept with its pieces while the worker encodes and decodes."""
    memory = memory_of("tokens")
    if (path, cache_entries) not in memory:
        memory[path, cache_entries] = BytePairTokenizer(path, cache_entries)
    return memory[path, cache_entries]


def _ids_of(texts: pa.Array, tokenizer: BytePairTokenizer) -> pa.ListArray:
    encoded = [None if t is None else tokenizer.encode(t) for t in texts.to_pylist()]
    sizes = np.fromiter((len(e or b"") // 4 for e in encoded), np.int64, len(encoded))
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(e for e in encoded if e), np.int32))
    missing = np.fromiter((e is None for e in encoded), bool, len(encoded))
    return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array(missing))


def _texts_of(lists: pa.ListArray, tokenizer: BytePairTokenizer) -> pa.Array:
    join, strings = b"".join, tokenizer.strings
    flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    texts = [
        join(map(strings.__getitem__, flat[start:end].tolist())).decode("utf-8", "replace")
        for start, end in zip(ends, ends[1:])
    ]
    return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))


def encode(text: Column | str, path: str) -> Column:
    """Token ids (array<int>) of a text column; null for a null text."""

    @arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _ids_of(texts, load_tokenizer(path))

    return token_ids(text)


def decode(ids: Column | str, path: str) -> Column:
    """The text of a column of token ids; invalid UTF-8 becomes replacement characters."""

    @arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return _texts_of(lists, load_tokenizer(path))

    return decoded(ids)


def encode_and_decode(text: Column | str, path: str, cache_entries: int = CACHE_ENTRIES) -> Column:
    """A text's token ids (``ids``) and the text they decode to (``decoded``), both null for a null text.

    Spark would encode every text twice for a decoded column of an encoded one.  Fewer
    ``cache_entries`` take less memory of each worker and more time, with the same result.
    """

    @arrow_udf("ids array<int>, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(path, cache_entries)
        ids = _ids_of(texts, tokenizer)
        return pa.StructArray.from_arrays([ids, _texts_of(ids, tokenizer)], ["ids", "decoded"])

    return round_trip(text)
