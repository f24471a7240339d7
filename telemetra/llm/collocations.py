"""Phrases whose words stand together more often than chance has it, for each language.

A phrase that occurs at least ``least`` times can only be found by counting, but nearly all phrases occur a few times.  So
the text is read three times.  The first pass counts single words.  The second sends hashes of the phrases made of frequent
words to Misra-Gries summaries, one for each part of the hash space.  A summary has more counters than the part's
occurrences divided by ``least``, so what it takes off any count stays below ``least``, and every frequent phrase survives.
The third pass counts the survivors exactly.

The frequent words and the survivors reach the tasks as bitmaps over the hash space.  A bitmap grows with the corpus up to a
fixed size; where hashes meet in it, the next pass counts a phrase too many, and no result changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import stored
from telemetra.llm.words import mix, slices, span_hashes, text_bytes, word_spans

# Bytes that end a piece of text, . , ; : ! ? and line ends, all become a line feed; tabs and spaces part words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[*b".,;:!?\n\v\f\r"]] = 10
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Rows that a task gathers before it passes them on, and counters that one summary should need at most.
_GATHERED, _COUNTERS = 1 << 21, 1 << 22
_MOST_BITS = 30  # of a bitmap: 128 MB
_COUNTED = "lang string, phrase string, words int, hash long, count long"


class _Phrases:
    """The words of some texts, and hashes of the phrases they form within pieces of text of one language."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = text_bytes(batch.column("text"))
        plain = _PLAIN[self.data]
        self.starts, self.ends = word_spans(plain, offsets)
        self.row = np.searchsorted(offsets, self.starts, "right") - 1
        self.piece = np.cumsum(plain == 10, dtype=np.int32)[self.starts] + self.row
        self.languages = batch.column("lang").fill_null("und").to_pylist()
        names = pa.array(self.languages, pa.string())
        self.language = span_hashes(*_whole_values(names))[self.row]
        self.hashes = span_hashes(self.data, self.starts, self.ends)

    def of_length(self, words: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of that many words, and their hashes; every word in ``frequent``, if given."""
        n = len(self.starts) - words + 1
        if n < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        fits = self.piece[:n] == self.piece[words - 1:]
        if frequent is not None:
            for i in range(words):
                fits &= frequent[i:n + i]
        at = np.flatnonzero(fits)
        found = self.language[at]
        for i in range(words):
            found = mix(found * _STEP + self.hashes[at + i])
        return at, found

    def spelled(self, at: int, words: int) -> str:
        spans = zip(self.starts[at:at + words].tolist(), self.ends[at:at + words].tolist())
        return b" ".join([self.data[a:b].tobytes() for a, b in spans]).decode()


def _whole_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A text column's bytes, and where each value starts and ends, with an end mark so that none is empty."""
    values = [value.encode() + b"\0" for value in column.to_pylist()]
    ends = np.cumsum([len(v) for v in values], dtype=np.int64)
    return np.frombuffer(b"".join(values), np.uint8), np.concatenate(([0], ends[:-1])).astype(np.int64), ends


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set; the highest bits of a hash number its bit."""
    slot = hashes >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _count(batches: Iterator[pa.RecordBatch], lengths: range, keep=None) -> Iterator[pa.RecordBatch]:
    """Count phrases of the given lengths, those in the bitmap ``keep`` only, if given."""
    counts: dict[int, int] = {}
    names: dict[int, tuple[str, str, int]] = {}

    def gathered() -> pa.RecordBatch:
        languages, phrases, words = zip(*names.values())
        hashes = np.fromiter(counts, np.uint64, len(counts)).view(np.int64)
        rows = [pa.array(languages, pa.string()), pa.array(phrases, pa.string()), pa.array(words, pa.int32()),
                pa.array(hashes), pa.array(counts.values(), pa.int64())]
        return pa.record_batch(rows, names=["lang", "phrase", "words", "hash", "count"])

    for part in slices(batches, "text"):
        found = _Phrases(part)
        for words in lengths:
            at, hashes = found.of_length(words)
            if keep is not None:
                known = _in_bitmap(keep.value, hashes)
                at, hashes = at[known], hashes[known]
            distinct, first, times = np.unique(hashes, return_index=True, return_counts=True)
            for key, i, n in zip(distinct.tolist(), at[first].tolist(), times.tolist()):
                if key in counts:
                    counts[key] += n
                else:
                    counts[key] = n
                    names[key] = found.languages[found.row[i]], found.spelled(i, words), words
        if len(counts) > _GATHERED // 8:
            yield gathered()
            counts.clear()
            names.clear()
    if counts:
        yield gathered()


def count_phrases(docs: DataFrame, lengths: range, keep=None) -> DataFrame:
    """How often each phrase of ``docs(text, lang)`` occurs: ``lang, phrase, words, hash, count``."""
    counted = docs.select("text", "lang").mapInArrow(partial(_count, lengths=lengths, keep=keep), _COUNTED)
    return counted.groupBy("lang", "phrase").agg(
        F.first("words").alias("words"), F.first("hash").alias("hash"), F.sum("count").alias("count"))


def _bitmap(hashes: DataFrame, expected: int):
    """Broadcast a bitmap of the column ``hash``, with about 16 bits for each expected value.

    Spark builds it in pieces of 4 KB, so the driver receives no hashes, only the bitmap of bounded size.
    """
    bits = min(max(expected * 16, 1 << 16).bit_length(), _MOST_BITS)
    slot = F.shiftrightunsigned("hash", 64 - bits)
    pieces = hashes.groupBy(F.shiftright(slot, 15).alias("piece")).agg(
        F.expr(f"bitmap_construct_agg(shiftrightunsigned(hash, {64 - bits}) & 32767)").alias("bitmap"))
    whole = np.zeros(1 << bits - 3, np.uint8)
    for row in pieces.toLocalIterator():
        whole[row.piece << 12:(row.piece + 1) << 12] = np.frombuffer(row.bitmap, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(whole)


def _summarise(batches: Iterator[pa.RecordBatch], lengths: range, frequent, part_bits: int,
               least: int) -> Iterator[pa.RecordBatch]:
    """Counts of phrase hashes for each part of the hash space: the next 32 bits, and how often they occur.

    The first row of a part has the occurrences that its summary has to deal with.  A hash that is
    frequent in one task alone is certain to survive and takes no part in that.
    """
    waiting: list[np.ndarray] = []

    def gathered() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
        parts = (keys >> np.uint64(64 - part_bits)).astype(np.int64)
        keys = (keys >> np.uint64(32 - part_bits)).astype("<u4")
        first = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
        mass = np.add.reduceat(np.where(counts < least, counts, 0), first).tolist()
        slots = list(zip(first, [*first[1:], len(keys)]))
        counts = counts.astype("<u4")
        none = [None] * len(first)
        numbers = parts[first].tolist()
        rows = [pa.array(numbers * 2, pa.int32()), pa.array([*mass, *none], pa.int64()),
                pa.array([*none, *(keys[a:b].tobytes() for a, b in slots)], pa.binary()),
                pa.array([*none, *(counts[a:b].tobytes() for a, b in slots)], pa.binary())]
        return pa.record_batch(rows, names=["part", "mass", "keys", "counts"])

    size = 0
    for batch in slices(batches, "text"):
        found = _Phrases(batch)
        known = _in_bitmap(frequent.value, found.of_length(1)[1])
        for words in lengths:
            waiting.append(found.of_length(words, known)[1])
            size += len(waiting[-1])
        if size > _GATHERED:
            yield gathered()
            waiting, size = [], 0
    if size:
        yield gathered()


class _Summary:
    """A Misra-Gries summary of one part of the hash space."""

    def __init__(self, part: int, least: int):
        self.part, self.least, self.mass, self.taken = part, least, 0, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: bytes, counts: bytes) -> None:
        self.waiting.append((np.frombuffer(keys, "<u4"), np.frombuffer(counts, "<u4").astype(np.int64)))
        self.size += len(keys) // 4
        if self.size > max(self.mass // self.least, 1 << 18):
            self.merge()

    def merge(self) -> None:
        """Add what waits; then lower all counts until no more are left than the summary has counters."""
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order].astype(np.int64), prepend=-1))
        if len(first):
            keys, counts = keys[order][first], np.add.reduceat(counts[order], first)
        counters = self.mass // self.least + 1
        small = counts < self.least  # the others are frequent already and need no counter
        if np.count_nonzero(small) > counters:
            off = np.partition(counts[small], -counters - 1)[-counters - 1]
            self.taken += int(off)
            counts = np.where(small, counts - off, counts)
            keys, counts = keys[counts > 0], counts[counts > 0]
        self.keys, self.counts = keys, counts

    def survivors(self, part_bits: int) -> np.ndarray:
        """Hashes, to their first 32 bits after the part, that can occur ``least`` times."""
        self.merge()
        keys = self.keys[self.counts + self.taken >= self.least].astype(np.uint64)
        return (np.uint64(self.part) << np.uint64(64 - part_bits) | keys << np.uint64(32 - part_bits)).view(np.int64)


def _survive(batches: Iterator[pa.RecordBatch], part_bits: int, least: int) -> Iterator[pa.RecordBatch]:
    """Merge the summaries of each part; rows come by part, those with occurrences first."""
    summary = None
    for batch in batches:
        for part, mass, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
            if summary is None or part != summary.part:
                if summary:
                    yield pa.record_batch([pa.array(summary.survivors(part_bits))], names=["hash"])
                summary = _Summary(part, least)
            if keys is None:
                summary.mass += mass
            else:
                summary.add(keys, counts)
    if summary:
        yield pa.record_batch([pa.array(summary.survivors(part_bits))], names=["hash"])


def surviving_phrases(docs: DataFrame, lengths: range, frequent, occurrences: int, least: int) -> DataFrame:
    """Hashes of all phrases that occur ``least`` times or more, and of few others."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_bits = max(4 * tasks, occurrences // (least * _COUNTERS)).bit_length()
    summaries = docs.select("text", "lang").mapInArrow(
        partial(_summarise, lengths=lengths, frequent=frequent, part_bits=part_bits, least=least),
        "part int, mass long, keys binary, counts binary")
    by_part = summaries.repartition("part").sortWithinPartitions("part", F.col("mass").asc_nulls_last())
    return by_part.mapInArrow(partial(_survive, part_bits=part_bits, least=least), "hash long")


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Exact counts of phrases of one to ``longest`` words that occur ``least`` times, and the words of each language."""
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stored(count_phrases(docs, range(1, 2)), "words")
    totals = stored(words.groupBy("lang").agg(F.sum("count").alias("n")), "word_totals")
    total = totals.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("count") >= least)
    lengths = range(2, longest + 1)
    frequent = _bitmap(common.select("hash"), total // least)
    occurrences = total * len(lengths)
    keep = _bitmap(surviving_phrases(docs, lengths, frequent, occurrences, least), occurrences // least)
    phrases = count_phrases(docs, lengths, keep).where(F.col("count") >= least)
    return stored(common.unionByName(phrases).drop("hash"), "phrases"), totals


def _joined(words: Column | str, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(phrases: DataFrame, totals: DataFrame, absorbed_percent: int = 100) -> DataFrame:
    """Score phrases by their weakest cut, without those that a longer phrase absorbs.

    A cut into parts that occur l and r times scores floor(1000 * a * n / (l * r)), where a is the phrase's count and n the
    number of words of its language.
    """
    counts = phrases.select("lang", "phrase", "count")
    longer = phrases.where("words > 1").withColumn("split", F.split("phrase", " "))
    cuts = longer.select("lang", "phrase", "words", "count", "split",
                         F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "words", "count", "k", _joined("split", 1, F.col("k")).alias("left"),
                       _joined("split", F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side in ("left", "right"):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(side[0])), ["lang", side])
    # 38 digits hold every product, and the quotient is at most 1000 times the number of words.
    score = F.expr("(cast(1000 * count AS decimal(19)) * cast(n AS decimal(18))) div"
                   " (cast(l AS decimal(18)) * cast(r AS decimal(18)))")
    scored = (cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min_by(F.struct("words", F.col("count").alias("a"), "l", "r", "n", "score"),
                            F.struct("score", "k")).alias("best")).select("lang", "phrase", "best.*"))
    # Whatever absorbs a phrase holds a phrase of one word more that absorbs it too.
    around = longer.where("words > 2").select("lang", "count", F.explode(F.array(
        _joined("split", 1, F.col("words") - 1), _joined("split", 2, F.col("words") - 1))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    free = F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * absorbed_percent)
    return scored.join(around, ["lang", "phrase"], "left").where(free).drop("around")


def collocations(docs: DataFrame, best: int = 2000, longest: int = 5, least: int = 100,
                 absorbed_percent: int = 100) -> DataFrame:
    """The ``best`` phrases of each language of ``docs(text, lang)``: ``lang, rank, phrase, a, l, r, n, score``.

    Words are parted by spaces and tabs, with A-Z in lower case, and no phrase runs across a line end or any of
    ``. , ; : ! ?``.  A phrase has 2 to ``longest`` words and occurs ``least`` times or more; one that lies within a longer
    phrase with ``absorbed_percent`` of its count is left out.  A null text has no words, and a null language counts as
    ``und``.  Repeated rows count each time, other columns are ignored, and an empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(phrases, totals, absorbed_percent).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
