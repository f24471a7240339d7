"""Best-fit packing of tokenized documents into sequences of a fixed length.

Token counts are whole numbers up to the sequence length, so the packing is decided on the
histogram of piece lengths, which has at most that many rows however large the corpus is.  The plan
says how many sequences of each make-up to build; numbering the pieces of each length then
tells every piece, in parallel, where it belongs.
"""

from __future__ import annotations

import json
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import stored
from telemetra.llm.words import column_as_int64

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer_json: bytes) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level BPE ``tokenizer.json``.

    It gives the ids the tokenizers library gives, about five times faster; added tokens in a text count as such.
    The file writes bytes as printable characters: those that print stand for themselves, the
    others are numbered from 256 on.
    """
    spec = json.loads(tokenizer_json)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer, capacity: int,
         end_id: int) -> Iterator[pa.RecordBatch]:
    encode = byte_level_encoding(tokenizer.value).encode_to_numpy
    for batch in batches:
        rows: list[tuple] = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.append(encode(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
            first = len(ids) % capacity or capacity
            edges = [0, *range(first, len(ids) + 1, capacity)]
            rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))]
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                              names=["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024,
                 end_id: int = 2) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut what is longer than ``capacity``.

    Each text's ids are followed by ``end_id``; a null text counts as empty.  Only documents over
    ``capacity`` ids are cut, into pieces of ``capacity`` of which the first may be shorter.
    """
    with open(tokenizer_path, "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        partial(_cut, tokenizer=tokenizer, capacity=capacity, end_id=end_id), PIECES)


def _exact_fill(gap: int, free: np.ndarray) -> list[int] | None:
    """One, two or three available lengths with the sum ``gap``, the longest first choice."""
    there = free > 0
    if there[gap]:
        return [gap]
    for rest in (0, *(int(x) for x in np.flatnonzero(there[:gap // 3 + 1]))):
        pair = gap - rest
        large = np.arange((pair + 1) // 2, pair)
        found = large[there[large] & there[pair - large]]
        if len(found):
            return [int(found[-1]), pair - int(found[-1]), *[rest] * (rest > 0)]
    return None


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """How many sequences to build of each make-up (a count of pieces by length).

    The longest remaining pieces come first.  A gap is filled exactly by one, two or three
    available lengths where the counts allow; otherwise the longest piece that fits
    goes in until none does.  Every step uses up a length or leaves fewer of it than one sequence
    takes, so the plan has a few entries for each length at most.
    """
    free = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        free[length] = count
    plan = []
    for longest in range(capacity, 0, -1):
        while free[longest]:
            free[longest] -= 1
            fill = _exact_fill(capacity - longest, free) if longest < capacity else []
            free[longest] += 1
            makeup = Counter([longest, *(fill or [])])
            if fill is None or any(free[k] < n for k, n in makeup.items()):
                makeup, gap = Counter([longest]), capacity - longest
                for length in np.flatnonzero(free)[::-1]:
                    fits = min(gap // int(length), int(free[length]) - makeup[int(length)])
                    if fits > 0:
                        makeup[int(length)] += fits
                        gap -= fits * int(length)
            times = min(int(free[k]) // n for k, n in makeup.items())
            for k, n in makeup.items():
                free[k] -= times * n
            plan.append((makeup, times))
    return plan


def _slots(plan: list[tuple[Counter, int]]) -> np.ndarray:
    """Rows (length, first number, pieces in a sequence, first sequence, offset), sorted."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for makeup, times in plan:
        offset = 0
        for length, n in makeup.items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += times * n
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(batches: Iterator[pa.RecordBatch], slots: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = (slots[:, 0] << 48) + slots[:, 1]
    for batch in batches:
        length, number = column_as_int64(batch.column("length")), column_as_int64(batch.column("number"))
        slot = slots[np.searchsorted(order, (length << 48) + number, "right") - 1]
        sequence, place = np.divmod(number - slot[:, 1], slot[:, 2])
        columns = [*batch.columns[:5], pa.array(sequence + slot[:, 3]),
                   pa.array(slot[:, 4] + place * length)]
        yield pa.record_batch(columns, names=[*batch.schema.names[:5], "sequence_id", "offset"])


def pack_pieces(pieces: DataFrame, capacity: int = 1024, bucket_rows: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``, gapless from 0 in each sequence.

    Pieces of one length are interchangeable, so they are numbered in buckets of about
    ``bucket_rows``: a length that a third of all pieces share is spread over many tasks.
    """
    pieces = stored(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    buckets = math.ceil(max(histogram.values(), default=1) / bucket_rows)
    salted = pieces.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32", "start")
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy("length", "bucket").agg(F.count("*").alias("rows")).select(
        "length", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    numbered = (salted.withColumn("row", F.row_number().over(order) - 1)
                .join(starts, ["length", "bucket"])
                .select(*pieces.columns, (F.col("first") + F.col("row")).alias("number")))
    return numbered.mapInArrow(partial(_place, slots=_slots(packing_plan(histogram, capacity))),
                               f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Pack all of ``docs(doc_id, text)`` into as few sequences of ``capacity`` ids as it can.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A null or empty text is one piece holding only the end id; repeated rows are packed each;
    a null doc_id stays null; an empty table gives no rows.  Other columns are ignored.
    """
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)
