"""A language model by logistic context mixing, fitted and applied over whole document tables.

Texts are read byte by byte and bit by bit.  Predictors, each a table of bits seen after a hashed context (the
last two, three or five bytes, or the word so far with the word before it), vote on every bit, and so
does the byte that followed the same six bytes earlier in the text.  A mixer adds up the weighted votes in the
logistic domain, and its weights keep learning while a text is read.

The tables count every byte of all training documents.  Each task counts its own texts and predicts each part
of them before counting it, which teaches the weights; tables of all tasks are added up cell by cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import stored
from telemetra.llm.words import _BYTE_VALUES, _UP, mix, slices, span_hashes, text_bytes, word_spans

# Words above this share of all tokens number 2**20 at most, so their counts travel with the tasks.
FREQUENT_SHARE = 2**-20
_BATCH = 1 << 23
_ORDERS = (2, 3, 5)
_CELL_BITS = (20, 22, 22, 22)
_FIRST_CELL = np.concatenate(([0], np.cumsum([1 << size for size in _CELL_BITS])))
_CELLS_IN_BLOCK = 1 << 13
_INPUTS = len(_CELL_BITS) + 1
# Bytes of each text between two updates of its weights, bytes whose votes are looked up at a time, and texts read side by side.
_STEP, _LOOKUP = 32, 1 << 15
_LANES = 256
_RATE = 0.002
_READ = 1 << 21
# Votes are kept as whole eighths.
_UNIT = 8
# UTF-8 has no such byte, so it can end a text; at least eight zeros stand before each text.
_END, _BEFORE = 255, 8
_HALF_HASHES = mix(np.arange(1, 17, dtype=np.uint64)).astype(np.uint32)
_IN_WORD = np.array([b >= 128 and b != 255 or chr(b).isalnum() for b in range(256)])
# By the bits in which a byte differs from the expected one: votes for it up to the first such bit, and against it there.
_EXPECTED = np.array([[_UNIT * ((x >> k == 0) - (x >> k == 1)) for k in range(7, -1, -1)] for x in range(256)],
                     np.int8).view(np.uint64).ravel()
# The bits of a half byte part its 16 values at 15 forks: which values go on with 0 and which with 1 at each fork, and
# the sign each fork's odds for 0 have among the four votes of each value.
_FORKS = np.array([[((v >> 3 - bit) == 2 * fork) * 1 - ((v >> 3 - bit) == 2 * fork + 1) for v in range(16)]
                   for bit in range(4) for fork in range(1 << bit)], np.float32)
_BRANCHES = np.concatenate((_FORKS > 0, _FORKS < 0)).T.astype(np.float32)
_SIGNS = (_FORKS[:, :, None] * np.eye(4, dtype=np.float32)[np.repeat(np.arange(4), [1, 2, 4, 8]), None]).reshape(15, 64)


@dataclass
class Reading:
    """Texts one behind the other, each closed by an end and filled up with zeros to whole steps.

    ``last`` has the eight bytes before each byte, ``words`` its word context and ``expected`` the votes of the byte expected.
    """

    starts: np.ndarray
    lengths: np.ndarray
    steps: np.ndarray
    data: np.ndarray
    filled: np.ndarray
    last: np.ndarray
    words: np.ndarray
    expected: np.ndarray


def _word_contexts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each byte a hash of the word before it, with what follows that word, and of the word before that."""
    inside = _IN_WORD[data]
    begins = np.concatenate(([True], inside[1:] & ~inside[:-1]))
    begins[starts] = True
    at = np.flatnonzero(begins)
    sizes = np.diff(np.append(at, len(data)))
    place = np.arange(len(data)) - np.repeat(at, sizes)
    if sizes.max() > len(_UP):
        place %= len(_UP)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _UP[place], out=sums[1:])
    before = sums[at]
    whole = np.concatenate((np.zeros(1, np.uint64), np.diff(before)))
    whole[np.searchsorted(at, starts)] = 0
    out = np.zeros(len(data), np.uint64)
    np.add(sums[1:-1], np.repeat(mix(whole) - before, sizes)[:-1], out=out[1:])
    out[starts] = 0
    return out


def _expected_votes(last: np.ndarray, text: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Votes of the byte that last followed the same six bytes in the same text, for the bits of each byte."""
    size = np.uint64(len(data).bit_length())
    keys = (last ^ text) * np.uint64(0xD6E8FEB86659FD93)
    keys >>= size
    keys <<= size
    keys |= np.arange(len(data), dtype=np.uint64)
    keys.sort()
    at = (keys & ((np.uint64(1) << size) - np.uint64(1))).astype(np.int64)
    keys >>= size
    same = np.flatnonzero(keys[1:] == keys[:-1])
    out = np.zeros(len(data), np.uint64)
    now = at[same + 1]
    out[now] = _EXPECTED[data[now] ^ data[at[same]]]
    return out


def read_texts(column: pa.Array) -> Reading:
    """Lay out a text column for the mixer; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    lengths = np.diff(offsets) + 1
    steps = -(-lengths // _STEP)
    room = -(-(lengths + _BEFORE) // _STEP) * _STEP
    starts = _STEP + np.cumsum(room) - room
    data = np.zeros(_STEP + room.sum(), np.uint8)
    data[np.arange(len(raw)) + np.repeat(starts - offsets[:-1] + offsets[0], lengths - 1)] = raw
    ends = starts + lengths
    data[ends - 1] = _END
    free = np.append(0, ends)
    gaps = np.append(starts, len(data)) - free
    filled = np.arange(gaps.sum()) + np.repeat(free - np.cumsum(gaps) + gaps, gaps)
    # The eight bytes before each byte, the last one highest.
    last = np.zeros(len(data), np.uint64)
    last[8:] = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))
    text = np.repeat(mix(np.arange(1, len(room) + 2, dtype=np.uint64)), np.append(_STEP, room))
    expected = _expected_votes(last >> np.uint64(16), text, data)
    expected[filled] = 0
    return Reading(starts, lengths, steps, data, filled, last, _word_contexts(data, starts), expected)


def _cells(reading: Reading, table: int, part: slice) -> Iterator[np.ndarray]:
    """The cells in the table of the upper and the lower halves of some bytes."""
    context = reading.last[part] >> np.uint64(64 - 8 * _ORDERS[table]) if table < len(_ORDERS) else reading.words[part]
    hashed, data = (context * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32), reading.data[part]
    high = data >> 4
    for half, value in enumerate((high, data & 15)):
        if half:
            hashed ^= np.take(_HALF_HASHES, high)
            hashed *= np.uint32(0x85EBCA6B)
        cells = hashed >> np.uint32(36 - _CELL_BITS[table])
        cells <<= np.uint32(4)
        cells |= value
        yield cells + _FIRST_CELL[table]


def _look_up(reading: Reading, votes: np.ndarray, count: Callable | None) -> np.ndarray:
    """Votes (input, byte) for the eight bits of each byte."""
    out = np.empty((_INPUTS, len(reading.data), 2), np.uint32)
    out[-1] = reading.expected.view(np.uint32).reshape(-1, 2)
    real = np.ones(len(reading.data), np.float32)
    real[reading.filled] = 0
    for table in range(len(_CELL_BITS)):
        for start in range(0, len(reading.data), _LOOKUP):
            part = slice(start, start + _LOOKUP)
            for half, cells in enumerate(_cells(reading, table, part)):
                out[table, part, half] = np.take(votes, cells, mode="clip")
                if count:
                    count(cells, real[part])
    out[:-1, reading.filled] = 0
    return out.view(np.uint64)[..., 0]


def mix_votes(reading: Reading, votes: np.ndarray, weights: np.ndarray,
              count: Callable | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The log10 probability of each text with its end, and the weights (input, text, bit) after it.

    Every text begins with ``weights`` (input, bit).  ``count`` is told the cells
    read, with 0 for those that do not count and 1 for others; the probabilities are then left out and mean nothing.
    """
    found = _look_up(reading, votes, count)
    chance = np.empty(len(reading.steps))
    after = np.empty((_INPUTS, len(chance), 8), np.float32)
    texts = np.argsort(-reading.steps, kind="stable")
    for start in range(0, len(texts), _LANES):
        group = texts[start:start + _LANES]
        chance[group], after[:, group] = _mix_group(
            found, reading.starts[group], reading.steps[group], weights, scored=count is None)
    # Filled places have no votes, so each of their bits has cost one half.
    chance += 8 * (reading.steps * _STEP - reading.lengths) * float(np.log(np.float32(2)))
    return chance / np.log(10), after


def _mix_group(found: np.ndarray, starts: np.ndarray, steps: np.ndarray, weights: np.ndarray,
               scored: bool) -> tuple[np.ndarray, np.ndarray]:
    """Read texts side by side, longest first: their log probabilities, if ``scored``, and their weights in the end."""
    own = np.tile(weights.astype(np.float32) / np.float32(_UNIT), (1, len(starts)))
    lost = np.zeros(8 * len(starts))
    rate, places = np.float32(_RATE / _UNIT**2), np.arange(_STEP)[:, None]
    for step, lanes in enumerate(np.searchsorted(-steps, -np.arange(steps[0]), "left").tolist()):
        x = np.take(found, starts[:lanes] + step * _STEP + places, axis=1, mode="clip").view(np.int8).astype(np.float32)
        now = own[:, :8 * lanes]
        # Votes are for the bits that came, so these are the odds against them.
        odds = np.einsum("isn,in->sn", x, -now)
        np.clip(odds, -30, 30, out=odds)
        np.exp(odds, out=odds)
        whole = odds + 1
        odds /= whole
        if scored:
            lost[:8 * lanes] += np.log(whole, out=whole).sum(axis=0)
        now += rate * np.einsum("isn,sn->in", x, odds)
    return -lost.reshape(-1, 8).sum(axis=1), (own * _UNIT).reshape(_INPUTS, -1, 8)


def votes_of(counts: np.ndarray) -> np.ndarray:
    """For each half byte after a context four votes, the log-odds of its bits by how often each half byte came there."""
    out = np.empty((len(counts) >> 4, 64), np.int8)
    for start in range(0, len(out), _LOOKUP >> 4):
        part = slice(start, start + (_LOOKUP >> 4))
        logs = counts.reshape(-1, 16)[part].astype(np.float32) @ _BRANCHES
        logs += np.float32(0.1)
        np.log(logs, out=logs)
        odds = (logs[:, :15] - logs[:, 15:]) * np.float32(_UNIT)
        np.rint(odds, out=odds)
        np.clip(odds, -127, 127, out=odds)
        out[part] = odds @ _SIGNS
    return out.view(np.uint32).ravel()


class Learner:
    """Counts of all cells, and weights learned by predicting each batch before it is counted."""

    def __init__(self) -> None:
        self.counts = np.zeros(_FIRST_CELL[-1], np.float32)
        self.votes = np.zeros(len(self.counts), np.uint32)
        self.seen = np.zeros(len(self.counts) >> 4, np.float32)
        self.weights, self.read = self.first_weights(), 0

    @staticmethod
    def first_weights() -> np.ndarray:
        return np.full((_INPUTS, 8), 0.3)

    def count(self, cells: np.ndarray, times: np.ndarray) -> None:
        np.add.at(self.counts, cells, times)

    def learn(self, column: pa.Array) -> None:
        """Learn from texts; the very first ones in parts that double, as empty tables teach the weights nothing."""
        stops = sorted({len(column) >> k for k in range(0 if self.read else 6, -1, -1)} - {0})
        for start, stop in zip([0, *stops], stops):
            reading = read_texts(column[start:stop])
            _, after = mix_votes(reading, self.votes, self.weights, self.count)
            seen = self.counts.reshape(-1, 16) @ np.ones(16, np.float32)
            changed = np.flatnonzero(seen != self.seen)
            self.seen = seen
            self.votes.reshape(-1, 16)[changed] = votes_of(self.counts.reshape(-1, 16)[changed].ravel()).reshape(-1, 16)
            self.weights = np.average(after.astype(float), axis=1, weights=reading.lengths)
            self.read += int(reading.lengths.sum())

    def parts(self) -> Iterator[tuple[int, bytes]]:
        """Blocks of counts by number, without empty ones, and as block -1 the weights times the bytes read."""
        yield -1, np.append(self.weights.ravel() * self.read, self.read).astype(np.float32).tobytes()
        for number, block in enumerate(self.counts.reshape(-1, _CELLS_IN_BLOCK)):
            if block.any():
                yield number, block.tobytes()


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    learner = None
    for batch in slices(batches, "text", _READ):
        learner = learner or Learner()
        learner.learn(batch.column("text"))
    for number, part in learner.parts() if learner else ():
        yield pa.record_batch([pa.array([number], pa.int32()), pa.array([part], pa.binary())], names=["block", "part"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The votes of each block's cells by the counts of all tasks, and the mean weights."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, part in zip(batch.column("block").to_pylist(), batch.column("part")):
            own = np.frombuffer(part.as_buffer(), np.float32)
            sums[number] = sums.get(number, 0) + own.astype(float)
    for number, total in sums.items():
        done = votes_of(total) if number >= 0 else (total[:-1] / total[-1]).astype(np.float32)
        yield pa.record_batch([pa.array([number], pa.int32()), pa.array([done.tobytes()], pa.binary())],
                              names=["block", "part"])


def fit_mixer(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Votes of all cells and first weights (input, bit), learned from every row of ``texts(text)``."""
    kind = "block int, part binary"
    found = texts.select("text").mapInArrow(_learn, kind).repartition("block").mapInArrow(_add_up, kind).toArrow()
    votes, weights = np.zeros(_FIRST_CELL[-1], np.uint32), Learner.first_weights()
    for number, part in zip(found.column("block").to_pylist(), found.column("part")):
        if number < 0:
            weights = np.frombuffer(part.as_buffer(), np.float32).reshape(weights.shape)
        else:
            votes[number * _CELLS_IN_BLOCK:(number + 1) * _CELLS_IN_BLOCK] = np.frombuffer(part.as_buffer(), np.uint32)
    return votes, weights


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes, and which of them each one is."""
    found = pa.array(hashes).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's distinct words with their counts in training rows; other rows count as 0."""
    for batch in slices(batches, "text", _BATCH):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        held = batch.column("held_out").to_numpy(zero_copy_only=False)[np.searchsorted(offsets, starts, "right") - 1]
        found, which = _distinct(hashes)
        first = np.empty(len(found), np.int64)
        first[which] = np.arange(len(which))
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(words, pa.binary()),
                               pa.array(np.bincount(which, ~held, len(found)).astype(np.int64))],
                              names=["hash", "word", "n"])


@dataclass
class Model:
    """What scoring a text needs: the mixer, the frequent words in order of hash, and the sizes of the corpus."""

    votes: np.ndarray
    weights: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    documents: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


_SCORED = "row long, doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, base double, score double, " \
          "word long"


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """One row for each text with its score and the sums over its frequent words, and one for each other word."""
    model = model.value
    for batch in slices(batches, "text", _READ):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends = word_spans(data, offsets)
        hashes, first = span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
        words, which = _distinct(hashes)
        at = np.minimum(np.searchsorted(model.hashes, words), max(len(model.hashes) - 1, 0))
        is_frequent = model.hashes[at] == words if len(model.hashes) else np.zeros(len(words), bool)
        shares = np.zeros(len(words))
        shares[is_frequent] = model.base(model.counts[at[is_frequent]])
        frequent = is_frequent[which]
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        n = batch.num_rows
        base = np.bincount(text, shares[which], n) + model.base(np.array(model.documents))
        score, _ = mix_votes(read_texts(batch.column("text")), model.votes, model.weights)
        ended = int(model.documents > 0)
        yield pa.record_batch(
            [batch.column("row"), batch.column("doc_id").cast(pa.int64()), batch.column("held_out"),
             pa.array(np.diff(offsets)), pa.array(np.diff(first) + 1), pa.array(np.bincount(text[frequent], minlength=n) + ended),
             pa.array(base), pa.array(score), pa.nulls(n, pa.int64())], schema=_arrow_schema())
        rare = np.flatnonzero(~frequent)
        m = len(rare)
        yield pa.record_batch(
            [pa.array(batch.column("row").to_numpy()[text[rare]]), pa.nulls(m, pa.int64()), pa.nulls(m, pa.bool_()),
             *[pa.nulls(m, pa.int64())] * 3, *[pa.nulls(m, pa.float64())] * 2, pa.array(hashes[rare].view(np.int64))],
            schema=_arrow_schema())


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _SCORED.split(", "))])


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all of ``docs(doc_id, text)`` by a model of those for which ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.  A text's tokens
    are its words and one end.  ``base_score`` adds up smoothed log10 shares of its tokens in the training
    documents, and ``score`` is the model's log10 probability of the text's bytes and its end.  A null text counts as empty; a null ``held_out``
    counts as true; repeated rows each give a row; an empty table gives none; other columns are ignored.
    """
    spark = docs.sparkSession
    flagged = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    vocabulary = stored(flagged.select("text", "held_out").mapInArrow(
        _count_words, "hash long, word binary, n long").groupBy("hash", "word").agg(F.sum("n").alias("n")), "words")
    words, distinct = vocabulary.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    documents = flagged.where(~F.col("held_out")).count()
    tokens = (words or 0) + documents
    is_frequent = F.col("n") >= max(tokens * FREQUENT_SHARE, 2)
    frequent = vocabulary.where(is_frequent).select("hash", "n").toArrow()
    hashes = frequent.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = Model(*fit_mixer(flagged.where(~F.col("held_out"))), hashes[order], frequent.column("n").to_numpy()[order],
                  tokens, distinct + (documents > 0), documents)
    scored = stored(flagged.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        partial(_score, model=spark.sparkContext.broadcast(model)), _SCORED), "scores")
    others = vocabulary.where(~is_frequent).select(F.col("hash").alias("word"), "n")
    rest = scored.where("word IS NOT NULL").select("row", "word").join(others, "word").select(
        "row", F.log10((F.col("n") + 0.5) / (tokens + 0.5 * (model.distinct + 1))).alias("base"),
        (F.col("n") > 0).cast("long").alias("n_known"))
    whole = scored.where("word IS NULL").select("row", "doc_id", "held_out", "n_bytes", "n_tokens", "n_known", "base", "score")
    return (whole.unionByName(rest, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"),
        (-F.sum("score") * np.log2(10).item() / F.greatest(F.max("n_bytes"), F.lit(1))).alias("bits_per_byte"))
        .drop("row"))
