"""Each operator of this package applied to its whole table: ``(spark, data folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.bpe_codec import decode_with_ranks, encode_with_ranks
from telemetra.llm.collocations import collocations
from telemetra.llm.embedding_dedup import near_duplicate_vectors
from telemetra.llm.html_text import extract_main_text
from telemetra.llm.jaccard import jaccard_components
from telemetra.llm.language_id import fit_dictionaries, identify_languages
from telemetra.llm.line_templates import drop_repeated_lines
from telemetra.llm.mixing_lm import score_documents
from telemetra.llm.packing import pack_documents
from telemetra.llm.sentencepiece_codec import encode_documents
from telemetra.llm.tables import read_corpus
from telemetra.llm.topk_search import nearest_by_inner_product
from telemetra.llm.url_filter import Rule, judge_urls

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    docs = read_corpus(spark, data_dir, "documents", ["doc_id", "text"])
    return pack_documents(docs, tokenizer_file(BYTE_LEVEL_VOCABULARY), capacity=1024, end_id=2)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of 90 percent shared three-word n-grams or more."""
    docs = read_corpus(spark, data_dir, "documents", ["doc_id", "text"])
    return jaccard_components(docs, words=3, percent=90)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    vectors = read_corpus(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_by_inner_product(vectors, query_step=50, k=5)


def deduplicated_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label linked at a cosine of 0.98 or more, with one kept of each group."""
    vectors = read_corpus(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
    return near_duplicate_vectors(vectors, threshold=0.98)


def part_of_documents(parts: int = 5) -> Column:
    """The part, from 0, that a document belongs to when documents are split for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_corpus(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    dictionaries = fit_dictionaries(docs.where(part_of_documents() != 0))
    found = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", (part_of_documents() == 0).alias("held_out"), "lang_pred", "score", "accepted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages", ["page_id", "url", "html"]))


URL_RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"),
             Rule("allow", "org/fr/")]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked."""
    return judge_urls(read_corpus(spark, data_dir, "pages", ["page_id", "url"]), URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has."""
    return drop_repeated_lines(read_corpus(spark, data_dir, "documents", ["doc_id", "text"]))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    docs = read_corpus(spark, data_dir, "documents", ["doc_id", "text"])
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of four fifths of them."""
    docs = read_corpus(spark, data_dir, "documents", ["doc_id", "text"])
    return score_documents(docs, part_of_documents() == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def byte_pair_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_corpus(spark, data_dir, "documents", ["doc_id", "text"])
    return decode_with_ranks(encode_with_ranks(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language among those that occur 100 times."""
    return collocations(read_corpus(spark, data_dir, "documents", ["text", "lang"]))
