"""Line templates, the mixing model and the whole pipeline."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from telemetra.llm.line_templates import drop_repeated_lines
from telemetra.llm.mixing_lm import _FIRST_CELL, Learner, Model, _score, mix_votes, read_texts, score_documents, votes_of

LONG = "the quick brown fox jumps over the lazy dog while {} {} sleep under old trees near the river"


def test_templates_with_variable_fields(spark):
    rows = [(1, "Page 1 of 10\nunique first line here\n" + LONG.format("three", "cats"), "x", 1),
            (2, "Page 2 of 12\n\nunique second line here\n" + LONG.format("seven", "bears"), "x", 2),
            (3, "ok\nPage 1 of 10\r\nPage one of ten", "x", 3), (4, "ok\nunique second line there", None, None),
            (5, LONG.format("a", "b").upper() + "\n" + " ".join(reversed(LONG.split())), "y", 5),
            (6, None, "x", 6), (7, "", "x", 7), (None, "Page 1 of 10", "x", 8), (2, "Page 9 of 9", "x", 9)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, gone string, line long")
    got = {(r.doc_id, r.line): r.text for r in drop_repeated_lines(docs).collect()}
    assert got[1, 1] == rows[0][1] and got[2, 2] == "\nunique second line here"
    assert got[3, 3] == "ok\nPage one of ten" and got[4, None] == "unique second line there"
    assert got[5, 5] == " ".join(reversed(LONG.split()))
    assert got[6, 6] is None and got[7, 7] == "" and got[None, 8] == "Page 1 of 10" and got[2, 9] == ""
    assert drop_repeated_lines(docs.limit(0)).columns == docs.columns
    assert drop_repeated_lines(docs).count() == 10


def test_rows_of_numbers_stay(spark):
    """Made-up table rows: they repeat only rows of equal numbers."""
    rows = [(1, "12 34 56\nTotal 1 2"), (2, "78 90 11\nTotal 3 4"), (3, "12 34 56\nother")]
    got = dict(drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {1: rows[0][1], 2: rows[1][1], 3: "other"}


def test_short_lines_with_a_variable_word(spark):
    """Made-up bylines and statements: three documents make a template of lines that differ, two do not."""
    posted, sold = "Posted by {} in News", "In {} the company sold {} million cars in Europe"
    rows = [(1, posted.format("Alice") + "\n" + sold.format(2021, 45)), (2, posted.format("Bob") + "\nown"),
            (3, sold.format(2020, 44) + "\n" + posted.format("Carol")), (4, "Posted on Monday in News")]
    got = dict(drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {1: rows[0][1], 2: "own", 3: sold.format(2020, 44), 4: rows[3][1]}


def test_short_templates_equal_plain_comparison(spark):
    """Made-up lines of few different words, so that many are alike, against templates spelled out one by one."""
    pick = random.Random(3)
    line = lambda: " ".join(pick.choices(["a", "b", "c", "7", "88"], [4, 4, 2, 1, 1], k=pick.randint(0, 7)))
    rows = [(i, "\n".join(line() for _ in range(6))) for i in range(60)]
    equal, alike = {}, {}

    def templates(text):
        words = text.split()
        masked = ["*" if w.isdigit() else w for w in words]
        fixed, enough = len(words) - masked.count("*"), max(2, (len(words) + 1) // 2)
        out = {tuple(masked)} if fixed >= enough and fixed < len(words) else set()
        return out | {(*masked[:i], "*", *masked[i + 1:]) for i in range(2, len(words))
                      if masked[i] != "*" and fixed - 1 >= max(enough, 3)}

    for doc, text in rows:
        for own in filter(None, text.split("\n")):
            equal.setdefault(own, set()).add(doc)
            for template in templates(own):
                alike.setdefault(template, set()).add(doc)
    want = {doc: "\n".join(own for own in text.split("\n") if not own or (
        doc == min(equal[own]) and not any(len(alike[t]) >= 3 and doc > min(alike[t]) for t in templates(own))))
        for doc, text in rows}
    assert dict(drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == want


def test_short_lines_repeat(spark):
    """Made-up menu lines, and one without spaces between its words."""
    rows = [(1, "Read more\n今日は天気がいいですね"), (2, "Read more\n今日は天気がいいですね\nnew"), (3, "Read less\n\nRead more")]
    got = dict(drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {1: rows[0][1], 2: "new", 3: "Read less\n"}


def test_scores_against_plain_counts(spark):
    texts = ["The cat sat", "the dog sat\ton the mat", None, "", "zebra the zebra", "É é x1 x1", "the cat", "the cat"]
    rows = [(i, t, i % 4 == 3 or i == 4) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, score boolean")
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]
              for _, t, _ in [*rows, rows[1]]]
    counts = Counter(w for own, r in zip(tokens, [*rows, rows[1]]) if not r[2] for w in own)
    total = sum(counts.values())
    want = sorted((r[0], len(own), sum(counts[w] > 0 for w in own), total, round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own), 6))
        for own, r in zip(tokens, [*rows, rows[1]]))
    got = score_documents(docs, F.col("score")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and r.held_out == rows[r.doc_id][2] for r in got)
    assert score_documents(docs.limit(0), F.col("score")).count() == 0
    assert all(r.score < 0 for r in score_documents(docs, F.lit(True)).collect())


def test_mixing_is_a_probability():
    """The 128 one-letter texts exclude each other, and texts like those learned must be likely."""
    learner = Learner()
    for _ in range(20):
        learner.learn(pa.array(["tea", "ten", "toe"] * 50))

    def chance(texts):
        return 10 ** mix_votes(read_texts(pa.array(texts)), votes_of(learner.counts), learner.weights)[0]

    assert chance([chr(b) for b in range(128)]).sum() + chance([""])[0] <= 1 + 1e-6
    known, unknown = chance(["toe", "qzx"])
    assert known > unknown
    # A text's score does not depend on the texts beside it.
    assert np.allclose(chance(["toe", "ten and more " * 9, None]), [chance([t])[0] for t in ("toe", "ten and more " * 9, "")])


def test_votes_equal_plain_log_odds():
    counts = np.random.default_rng(4).integers(0, 9, (50, 16)) ** np.arange(1, 17)[::-1].clip(1, 6)
    for row, votes in zip(counts, votes_of(counts.ravel()).view(np.int8).reshape(50, 16, 4)):
        for value in range(16):
            for bit in range(4):
                size = 8 >> bit
                start = value // size * size
                came, other = row[start:start + size].sum(), row[start ^ size:][:size].sum()
                odds = 8 * math.log((came + 0.1) / (other + 0.1))
                assert abs(votes[value, bit] - max(-127, min(127, odds))) < 0.501


def test_repeated_words_are_looked_up_once():
    class Counting(Model):
        sizes = []

        def base(self, counts):
            self.sizes.append(np.size(counts))
            return super().base(counts)

    hashes = np.zeros(0, np.uint64)
    votes, weights = np.zeros(_FIRST_CELL[-1], np.uint32), Learner.first_weights()
    batch = pa.record_batch({"row": [0], "doc_id": [7], "text": ["tea ten " * 500], "held_out": [True]})
    first = lambda model: list(_score(iter([batch]), type("Shared", (), {"value": model})))
    rare = first(Counting(votes, weights, hashes, hashes.astype(int), 9, 3, 1))[1].column("word").to_numpy().view(np.uint64)
    assert len(rare) == 1000
    Counting.sizes.clear()
    whole, rest = first(Counting(votes, weights, np.unique(rare), np.array([5, 3]), 9, 2, 1))
    assert sum(Counting.sizes) == 3 and rest.num_rows == 0
    expected = 500 * (math.log10(5.5 / 10.5) + math.log10(3.5 / 10.5)) + math.log10(1.5 / 10.5)
    assert math.isclose(whole.column("base")[0].as_py(), expected)


def test_words_before_a_word_count(spark):
    """Made-up pairs of rare words: each second word is foretold by the first, however many pairs there are."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    pairs = [(word(), word()) for _ in range(400)]
    rows = [(i, " ".join(p), False) for i, p in enumerate(pairs * 3)]
    rows += [(5000 + i, f"{a} {b}", True) for i, (a, b) in enumerate(pairs)]
    rows += [(6000 + i, f"{a} {b}", True) for i, (a, b) in enumerate(zip([p[0] for p in pairs], [p[1] for p in pairs[1:] + pairs[:1]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    got = {r.doc_id: r.score for r in score_documents(docs, F.col("held")).collect()}
    assert sum(got[5000 + i] > got[6000 + i] + 1 for i in range(400)) > 380


def test_pipeline_stages_keep_what_is_clean(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = before = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name != "pack":
            assert docs.columns == before.columns and docs.schema.simpleString() == before.schema.simpleString()
        counts.append(docs.select("doc_id").distinct().count())
    assert counts[0] >= 0.95 * before.count() and counts[2] >= 0.7 * before.count()
    assert counts[3] == counts[2]


def test_pipeline_without_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    none.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_repeated_rows_are_kept_once(spark):
    texts = ["a b c d e f g", "a b c d e f g", "quite another text of eight words here", None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(None, "no id", "en", "s", 5)] * 2
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, lang string, source string, n_chars int")
    got = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(r.doc_id for r in got.where("doc_id IS NOT NULL").collect()) == [0, 2, 3, 4]
    assert got.columns == docs.columns and got.where("doc_id IS NULL").count() == 2


def test_weights_learn_from_one_small_portion():
    learner = Learner()
    learner.learn(pa.array([f"the cat sat on the mat with another cat {i % 7}" for i in range(400)]))
    assert (abs(learner.weights - Learner.first_weights())[:4] > 0.001).any(axis=1).all()


def test_votes_follow_the_counts():
    """Every half byte is counted once in each table, and votes are renewed wherever counts have changed."""
    texts = ["the cat sat on the mat", "", None, "another text " * 9, "é" * 40] * 30
    learner = Learner()
    for _ in range(3):
        learner.learn(pa.array(texts))
    assert learner.counts.sum() == 3 * 4 * 2 * sum(len((t or "").encode()) + 1 for t in texts)
    assert (learner.votes == votes_of(learner.counts)).all()
