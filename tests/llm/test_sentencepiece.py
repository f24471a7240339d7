"""Encoding against the sentencepiece library, and exact round trips."""

import os
import random

import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from telemetra.llm.sentencepiece_codec import PieceModel, decode_documents, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts(data_root):
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"), columns=["text"])
    pick = random.Random(5)
    odd = ["", " ", "  a  b ", "\n\n\t", "日本語のテキスト 🎉", "x" * 3000, "ab" * 2000, "\u0000́", "don't stop, 1234.5678",
           " " * 7 + "end", "\r\n", "".join(pick.choices("abcdefghijklmnop", k=5000)), "aaaaaaa bbbbbb " * 40,
           "The International Organization for Standardization", "ﬁ ｆｕｌｌ"]
    return [t for t in table.column("text").to_pylist() if t] + odd


def test_ids_equal_the_library(data_root):
    with open(MODEL, "rb") as file:
        model = PieceModel(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in texts(data_root):
        assert model.encode(text).tolist() == library.encode(text), text[:80]


def test_unigram_path_has_the_best_score():
    """A made-up model of a few pieces; the search must find the library's segmentation."""
    spec = model_format.ModelProto()
    spec.trainer_spec.model_type = 1
    spec.normalizer_spec.remove_extra_whitespaces = False
    spec.pieces.add(piece="<unk>", type=2)
    pick = random.Random(9)
    for piece in ["▁", "a", "b", "c", "ab", "ba", "abc", "▁a", "▁ab", "cab", "bcab", "caa", "aab"]:
        spec.pieces.add(piece=piece, score=-pick.uniform(1, 9))
    model = PieceModel(spec.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    for _ in range(200):
        text = "".join(pick.choices("abc ", k=pick.randint(1, 300)))
        assert model.encode(text).tolist() == library.encode(text)


def test_documents_come_back(spark, data_root):
    rows = [*enumerate([*texts(data_root)[-40:], None]), (0, "again"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int")
    encoded = encode_documents(docs, MODEL)
    assert all(r.restored for r in encoded.collect() if r.ids is not None)
    back = decode_documents(encoded, MODEL).collect()
    assert [tuple(r) for r in back] == rows
    assert encode_documents(docs.limit(0), MODEL).count() == 0
