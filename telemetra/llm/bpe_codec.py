"""Byte-level BPE with a vocabulary of ranked byte strings, in time near linear in the length of a pre-token.

The split pattern cuts a text into pre-tokens, and each is merged by itself: again and again the two neighbours
whose joined bytes have the lowest rank become one token, the leftmost first.  The neighbours wait in one bucket
for each rank.  A bitmap of several levels finds the lowest bucket that holds any, so a pre-token of a million
bytes needs no search through its other pairs.
"""

from __future__ import annotations

import base64
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from telemetra.llm.words import slices

# How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Parts pre-tokens that share a queue; stands for no byte.
_MARK = "\u0100"
# Characters encoded together, and bytes of pre-tokens kept with their ids before a new start.
_WINDOW, _REMEMBERED = 1 << 21, 80 << 20


def _members(character_class: str, stop: int) -> str:
    """The characters of a class below ``stop`` as ranges, as the tiktoken library's own character tables have them.

    Which characters count as letters changes with the Unicode version, and ids with it.
    """
    every = "".join(chr(c) for c in range(stop) if not 0xD800 <= c < 0xE000)
    finder = tiktoken.Encoding("class", pat_str=character_class, special_tokens={},
                               mergeable_ranks={bytes([i]): i for i in range(256)})
    found = sorted(map(ord, finder.decode(finder.encode_ordinary(every))))
    first = [c for c, last in zip(found, [-1, *found]) if c != last + 1]
    last = [c for c, after in zip(found, [*found[1:], -1]) if c + 1 != after]
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in zip(first, last))


def split_pattern(stop: int = 0x110000) -> re.Pattern:
    """``SPLIT`` for Python's own expressions, which lack its classes, and texts of characters below ``stop``."""
    pattern = SPLIT
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        members = _members(name, stop)
        pattern = pattern.replace(f"{name}+", f"[{members}]+").replace(name, members)
    return re.compile(pattern.replace(r"\S", f"[^{_members(r'\s', stop)}]"))


class RankedBytes:
    """Encoder and decoder of one vocabulary, given as lines of a base64 byte string and its rank."""

    def __init__(self, rank_file: bytes):
        pairs = map(bytes.split, rank_file.splitlines())
        # Byte strings are held as text of the characters 0 to 255, so that a further character can part pre-tokens.
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.tokens = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[chr(i)] for i in range(256)] + [-1], np.int32)
        self.double = np.full((257, 257), -1, np.int32)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.double[ord(token[0]), ord(token[1])] = rank
        self.width = math.isqrt(max(self.tokens)) + 1
        self.split = {True: split_pattern(128), False: split_pattern()}  # by whether a text is all ASCII
        self.known: dict[str, bytes] = {}
        self._known_size = 0

    def merge(self, pieces: list[str]) -> list[bytes]:
        """The packed ids of pre-tokens, given as one character for each byte, that are no tokens themselves.

        Pairs wait in ``buckets`` by rank.  Bit r of ``filled[q]`` says that the bucket of rank q * width + r holds
        something, and bit q of its last value that ``filled[q]`` is not 0.  All pieces share the queue: a mark
        between them, which no token holds, keeps them apart.
        """
        line, get, width = _MARK.join(pieces) + _MARK, self.ranks.get, self.width
        codes = np.frombuffer(line.encode("utf-16-le"), "<u2")
        # Tokens are a linked list over the places they start at; ``waiting`` is the rank of a token and the next.
        tokens = array("i", self.single[codes].tobytes())
        following, before = array("i", range(1, len(line) + 2)), array("i", range(-1, len(line)))
        ranks = np.append(self.double[codes[:-1], codes[1:]], np.int32(-1))
        waiting = array("i", ranks.tobytes())
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0):]
        found, first = np.unique(ranks[order], return_index=True)
        buckets = {rank: part.tolist() for rank, part in zip(found.tolist(), np.split(order, first[1:]))}
        filled = [0] * (width + 1)
        for rank in found.tolist():
            filled[rank // width] |= 1 << rank % width
            filled[width] |= 1 << rank // width

        def offer(start: int, rank: int) -> None:
            if rank in buckets:
                buckets[rank].append(start)
            else:
                buckets[rank] = [start]
                filled[rank // width] |= 1 << rank % width
                filled[width] |= 1 << rank // width

        while filled[width]:
            high = (filled[width] & -filled[width]).bit_length() - 1
            low = (filled[high] & -filled[high]).bit_length() - 1
            filled[high] ^= 1 << low
            if not filled[high]:
                filled[width] ^= 1 << high
            rank = high * width + low
            positions = sorted(buckets.pop(rank))
            for done, i in enumerate(positions, 1):
                if waiting[i] != rank:
                    continue  # stale: one of the two tokens has been merged since
                gone, left = following[i], before[i]
                following[i] = after = following[gone]
                before[after] = i
                tokens[i], tokens[gone], waiting[gone] = rank, -1, -1
                waiting[i] = right_rank = get(line[i:following[after]], -1)
                if right_rank >= 0:
                    offer(i, right_rank)
                left_rank = -1
                if left >= 0:
                    waiting[left] = left_rank = get(line[left:after], -1)
                    if left_rank >= 0:
                        offer(left, left_rank)
                if 0 <= left_rank < rank or 0 <= right_rank < rank:  # comes before the rest of this bucket
                    for i in positions[done:]:
                        offer(i, rank)
                    break
        ids = np.frombuffer(tokens, np.int32)
        ends = np.cumsum(ids >= 0)[codes == ord(_MARK)] * 4
        packed = ids[ids >= 0].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def pre_tokens(self, text: str) -> Iterator[list[str]]:
        """The pre-tokens in order, those of one window of the text at a time.

        What follows a window can change its last two pre-tokens, so the next window starts with them.
        """
        at, size, split = 0, _WINDOW, self.split[text.isascii()]
        while at < len(text):
            found = split.findall(text, at, at + size)
            if at + size < len(text):
                if len(found) < 3:
                    size *= 2
                    continue
                del found[-2:]
            yield found
            at, size = at + sum(map(len, found)), _WINDOW

    def _learn(self, words: set[str]) -> None:
        """Add the ids of new pre-tokens to the known ones."""
        spelled = {word: word.encode().decode("latin-1") for word in words}
        whole = {word: self.ranks[text] for word, text in spelled.items() if text in self.ranks}
        self.known.update((word, rank.to_bytes(4, "little")) for word, rank in whole.items())
        apart = [word for word in words if word not in whole]
        if apart:
            self.known.update(zip(apart, self.merge([spelled[word] for word in apart])))
        self._known_size += sum(map(len, words)) + 150 * len(words)

    def _pack(self, window: list[tuple[int, list[str]]], ids: list[bytes]) -> None:
        """Add the ids of a window's pre-tokens to those of the texts they are from."""
        if self._known_size > _REMEMBERED:
            self.known.clear()
            self._known_size = 0
        self._learn(set().union(*(words for _, words in window)).difference(self.known))
        for text, words in window:
            ids[text] += b"".join(map(self.known.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as unsigned 32-bit integers in little-endian order."""
        ids, window, size = [b""] * len(texts), [], 0
        for number, text in enumerate(texts):
            for words in self.pre_tokens(text):
                window.append((number, words))
                size += min(len(text), _WINDOW)
                if size >= _WINDOW:
                    self._pack(window, ids)
                    window, size = [], 0
        self._pack(window, ids)
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


_load = lru_cache(maxsize=2)(RankedBytes)


def _encode(batches: Iterator[pa.RecordBatch], rank_file) -> Iterator[pa.RecordBatch]:
    codec = _load(rank_file.value)
    for part in slices(batches, "text", _WINDOW):
        ids = codec.encode([text or "" for text in part.column("text").to_pylist()])
        yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def encode_with_ranks(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode ``docs(doc_id, text)`` by a file of ranked byte strings: ``doc_id, ids``.

    ``ids`` is one binary value of little-endian unsigned 32-bit integers.  A null text counts as empty and has no
    ids.  Repeated rows each give a row, and other columns are ignored.
    """
    with open(rank_path, "rb") as file:
        rank_file = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, rank_file=rank_file), "doc_id long, ids binary")


def _decode(batches: Iterator[pa.RecordBatch], rank_file) -> Iterator[pa.RecordBatch]:
    codec = _load(rank_file.value)
    for part in slices(batches, "ids"):
        data = [codec.decode(ids.as_py()) if ids.is_valid else None for ids in part.column("ids")]
        yield pa.record_batch([*part.columns, pa.array(data, pa.binary())], names=["doc_id", "ids", "data"])


def decode_with_ranks(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add to ``encoded(doc_id, ids)`` the bytes that the ids stand for, as ``data``; null ids give null."""
    with open(rank_path, "rb") as file:
        rank_file = encoded.sparkSession.sparkContext.broadcast(file.read())
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, rank_file=rank_file), "doc_id long, ids binary, data binary")
