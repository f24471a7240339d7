"""SentencePiece encoding as a streaming Viterbi search, and decoding.

Every position of a text keeps one back pointer: the piece that ends there on the best path.  Later pieces
start at most one piece length back, so only the last few positions matter.  Once all paths through them go by
one boundary, the ids before it are final and are given out.  In most models no piece joins a word to the
space or the signs after it; then each word is a stretch of its own, and words met before are remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
_UNIGRAM, _BPE = 1, 2
_REMEMBERED = 500_000
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Stretches of text that no piece leaves, each with the joints a model's pieces must not have for that.
_STRETCHES = [
    (f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{_LATIN}{SPACE}]+|{SPACE}+",
     f"[^{SPACE}]{SPACE}|[{_LATIN}][^{_LATIN}{SPACE}]|[^{_LATIN}{SPACE}][{_LATIN}]"),
    (f"{SPACE}*[^{SPACE}]+|{SPACE}+", f"[^{SPACE}]{SPACE}"),
    ("(?s:.+)", "(?!)"),
]


class PieceModel:
    """A unigram or BPE model file without text normalisation.

    On a unigram model the best path has the highest sum of scores.  On a BPE model it is the one that merging would
    give: a sequence of pieces is what merging gives if that holds for each piece with the one before it.
    """

    def __init__(self, model_file: bytes) -> None:
        spec = model_format.ModelProto.FromString(model_file)
        rules, kinds = spec.normalizer_spec, model_format.ModelProto.SentencePiece
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces \
                or spec.trainer_spec.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models that leave the text as it is are supported")
        self.merges = spec.trainer_spec.model_type == _BPE
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        usable = (kinds.NORMAL, kinds.USER_DEFINED)
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in usable}
        self.scores = {p.piece: p.score for p in spec.pieces if p.type in usable}
        self.texts = [p.piece for p in spec.pieces]
        self.longest = max(map(len, self.ids), default=1)
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        self.of_unknown = lambda c: [byte_ids[b] for b in c.encode()] if byte_ids else [unknown]
        self.bytes = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else
                      b" \xe2\x81\x87 " if p.type == kinds.UNKNOWN else
                      b"" if p.type == kinds.CONTROL else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        self.stretches = next(re.compile(words) for words, joints in _STRETCHES
                              if not any(re.search(joints, p) for p in self.ids))
        self._follows: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours into the piece of highest score, the leftmost first, until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` whole after ``before`` (or alone, after nothing)."""
        if (before, piece) not in self._follows:
            if len(self._follows) > _REMEMBERED:
                self._follows.clear()
            self._follows[before, piece] = \
                self.merged(before + piece) == ([before, piece] if before else [piece])
        return self._follows[before, piece]

    def final_pieces(self, text: str) -> Iterator[list[str]]:
        """Pieces of the best path, in portions, each as soon as no later text can change it."""
        # At i - base: where the piece that ends at i starts, that piece, and the path's score.
        base, ends, ids, known = 0, [(0, "", 0.0)], self.ids, self._follows
        for i in range(1, len(text) + 1):
            best = None
            for start in range(i - 1, max(base, i - self.longest) - 1, -1):
                piece = text[start:i]
                if piece not in ids and start < i - 1 or not (before := ends[start - base]):
                    continue
                if not self.merges:
                    score = before[2] + self.scores.get(piece, self.unknown_score)
                    if best is None or score > best[2]:
                        best = (start, piece, score)
                elif known.get((before[1], piece)) or self.follows(before[1], piece):
                    best = (start, piece, 0.0)
                    break
            ends.append(best)
            if i - base >= 8 * self.longest and i < len(text):
                alive = {p for p in range(i - self.longest + 1, i + 1) if ends[p - base]}
                while len(alive) > 1:
                    last = max(alive)
                    alive.remove(last)
                    alive.add(ends[last - base][0])
                meeting = alive.pop()
                if meeting > base:
                    yield self._path(ends, base, meeting)
                    ends, base = ends[meeting - base:], meeting
        yield self._path(ends, base, len(text))

    @staticmethod
    def _path(ends: list, base: int, stop: int) -> list[str]:
        pieces = []
        while stop > base:
            stop, piece, _ = ends[stop - base]
            pieces.append(piece)
        return pieces[::-1]

    def _word(self, word: str) -> bytes:
        ids = array("i")
        for pieces in self.final_pieces(word):
            for piece in pieces:
                if piece in self.ids:
                    ids.append(self.ids[piece])
                else:
                    ids.extend(self.of_unknown(piece))
        known = ids.tobytes()
        if len(word) <= 4 * self.longest:
            if len(self._words) > _REMEMBERED:
                self._words.clear()
            self._words[word] = known
        return known

    def encode(self, text: str) -> np.ndarray:
        """The text's ids."""
        if not text:
            return np.zeros(0, np.int32)
        words = self.stretches.findall(self.prefix + text.replace(" ", SPACE))
        known = self._words.get
        return np.frombuffer(b"".join([known(w) or self._word(w) for w in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


load_model = lru_cache(maxsize=2)(PieceModel)


def _encode(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model = load_model(model.value)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = part.column("text").to_pylist()
            ids = [model.encode(t or "") for t in texts]
            ends = pa.array([None if t is None else end for t, end in
                             zip([*texts, ""], np.cumsum([0, *map(len, ids)]).tolist())], pa.int32())
            same = pa.array([None if t is None else model.decode(i) == t for t, i in zip(texts, ids)], pa.bool_())
            yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)), same],
                                  names=["doc_id", "ids", "restored"])


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode ``docs(doc_id, text)`` with a SentencePiece model: ``doc_id, ids, restored``.

    ``restored`` tells whether decoding the ids gives the text back; only a text that itself holds the model's
    space sign does not.  A null text has null ids, an empty one none.  Repeated rows each give a row, and other
    columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode, model=model), "doc_id long, ids array<int>, restored boolean")


def _decode(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model = load_model(model.value)
    for batch in batches:
        texts = [model.decode(np.array(ids.as_py(), np.int64)) if ids.is_valid else None for ids in batch.column("ids")]
        yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn ``encoded(doc_id, ids)`` back into ``doc_id, text``; null ids give a null text."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, model=model), "doc_id long, text string")
