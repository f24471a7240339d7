"""Drop lines that repeat a template found in an earlier document.

Templates form a tree of fixed depth, as for log lines: the number of words, the first words, then the rest
with one variable field.  A word with a digit is variable anywhere.  Besides, a shorter line may vary in one
word after the first two ("Posted by Alice in News"), and a longer one in one third of what follows its
first words.  At least half of a template's words are fixed, and two, or three beside a variable word; a line
without so many, such as a row of numbers, only repeats lines of the same words.

Equal lines repeat each other from the second document on, and so do longer lines of one template.  Shorter lines that
differ may state different facts, so their template must stand in ``MIN_DOCUMENTS`` before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import stored
from telemetra.llm.words import _UP, mix, slices, span_hashes, text_bytes, word_spans

# Lines of FIELD_WORDS or more may vary in a whole field, shorter ones in a word after the first SHORT_LEADING.
MIN_FIXED, LEADING, FIELD_WORDS = 2, 3, 12
SHORT_LEADING, MIN_DOCUMENTS = 2, 3
_VARIABLE = np.uint64(0x5851F42D4C957F2D)


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The templates of every line with a word: up to four for longer lines, one and one a word for shorter ones.

    ``differs`` marks those by which shorter lines with different words are alike.
    """
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends = word_spans(data, offsets)
        breaks = np.flatnonzero(data == 10)
        text = np.searchsorted(offsets, starts, "right") - 1
        line = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[text])
        new = np.flatnonzero(np.concatenate(([True], (np.diff(line) != 0) | (np.diff(text) != 0)))[:len(starts)])
        count = np.diff(np.append(new, len(starts)))
        place = np.arange(len(starts)) - np.repeat(new, count)
        digits = np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57))))
        varies = digits[ends] > digits[starts]
        scale, step = _UP[place % len(_UP)], place.astype(np.uint64)
        exact = mix(span_hashes(data, starts, ends) * scale + step)
        variable = mix(_VARIABLE * scale + step)
        words = np.where(varies, variable, exact)
        third = np.minimum((place - LEADING) * 3 // np.maximum(np.repeat(count, count) - LEADING, 1), 2)
        add = lambda values: np.add.reduceat(values, new) if len(new) else values
        total, fixed = add(words), add((~varies).astype(np.int64))
        length = count.astype(np.uint64) << np.uint64(3)
        enough = np.maximum(MIN_FIXED, (count + 1) // 2)
        short = count < FIELD_WORDS
        keys = [mix(np.where((fixed >= enough) & ~short, total + length, add(exact) + length + np.uint64(7)))]
        rows = [np.arange(len(new))]
        for field in range(3):
            inside = (third == field) & (place >= LEADING)
            own, left = add(np.where(inside, words, 0)), fixed - add((inside & ~varies).astype(np.int64))
            may = np.flatnonzero((count >= FIELD_WORDS) & (left >= enough))
            keys.append(mix(total - own + length + np.uint64(field + 1))[may])
            rows.append(may)
        equal = sum(map(len, rows))
        numbered = np.flatnonzero(short & (fixed < count) & (fixed >= enough))
        own_line = np.repeat(np.arange(len(new)), count)
        one = np.flatnonzero((short & (fixed > np.maximum(enough, MIN_FIXED + 1)))[own_line]
                             & (place >= SHORT_LEADING) & ~varies)
        keys += [mix((total + length)[numbered]), mix((total + length)[own_line[one]] - words[one] + variable[one])]
        rows += [numbered, own_line[one]]
        at = new[np.concatenate(rows)]
        which = pa.array(text[at])
        yield pa.record_batch([batch.column("doc_id").take(which), batch.column("version").take(which),
                               pa.array(line[at].astype(np.int32)), pa.array(np.concatenate(keys).view(np.int64)),
                               pa.array(np.arange(len(at)) >= equal)],
                              names=["doc_id", "version", "line", "template", "differs"])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, gone in enumerate(batch.column("gone")):
            if gone.is_valid:
                drop = set(gone.as_py())
                texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in drop)
        names = batch.schema.names[:-1]
        columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
        yield pa.record_batch(columns, names=names)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with the repeated lines taken out of ``text``; all other columns stay as they are.

    A template stays in the document of smallest doc_id that has it, however often, and goes from all others.
    Blank lines stay.  A text may end up empty.  A null text stays null, and a row without a doc_id keeps
    its lines; repeated rows are one document; an empty table stays empty.
    """
    columns = docs.columns
    kept = docs.select(F.struct(*[c for c in columns if c not in {"doc_id", "text"}], F.lit(0)).alias("rest"),
                       "doc_id", F.xxhash64("text").alias("version"), "text")
    templates = stored(kept.where("doc_id IS NOT NULL").select("doc_id", "version", "text").mapInArrow(
        _templates, "doc_id long, version long, line int, template long, differs boolean"), "templates")
    equal = (templates.where("NOT differs").groupBy("template")
             .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"))
    different = (templates.where("differs").groupBy("template", "doc_id").agg(F.lit(1).alias("one")).groupBy("template")
                 .agg(F.min("doc_id").alias("first"), F.count("*").alias("documents"))
                 .where(F.col("documents") >= MIN_DOCUMENTS))
    recurring = equal.select("template", "first").union(different.select("template", "first"))
    gone = (templates.join(recurring, "template").where("doc_id > first")
            .groupBy("doc_id", "version").agg(F.collect_set("line").alias("gone")))
    whole = kept.join(gone, ["doc_id", "version"], "left").select("rest", "doc_id", "text", "gone")
    schema = f"rest {kept.schema['rest'].dataType.simpleString()}, doc_id long, text string"
    done = whole.mapInArrow(_without_lines, schema)
    return done.select(*[F.col(c) if c in {"doc_id", "text"} else F.col(f"rest.{c}") for c in columns])
