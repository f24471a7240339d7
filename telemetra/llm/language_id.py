"""Language identification by compression: a text belongs to the language whose words shorten it most."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
# Each piece starts afresh from the dictionary, so a long text cannot drift into its own vocabulary.
_PIECE = 1024


def distinct_words(text: str) -> bytes:
    """The text's words in lower case, each once: a repeated word is no further evidence."""
    return " ".join(dict.fromkeys(_LETTERS.findall(text.lower()))).encode()


def fit_dictionaries(labelled: DataFrame, sample_docs: int = 256,
                     dictionary_bytes: int = 110 * 1024) -> dict[str, bytes]:
    """A raw-content dictionary for each language of ``labelled(doc_id, text, lang)``.

    It holds the words of up to ``sample_docs`` texts of that language, chosen by a hash of doc_id, until
    ``dictionary_bytes`` are full.  Rows without a text or a language are left out.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("lang", "doc_id").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_docs))
    words: dict[str, bytes] = {}
    texts = usable.join(F.broadcast(chosen), ["lang", "doc_id"]).groupBy("lang", "place").agg(
        F.min("text").alias("text")).orderBy("lang", "place")
    for row in texts.toLocalIterator():
        own = words.get(row["lang"], b"")
        if len(own) < dictionary_bytes:
            words[row["lang"]] = (own + distinct_words(row["text"]) + b" ")[:dictionary_bytes]
    return {lang: own for lang, own in words.items() if own.strip()}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, strategy=zstandard.STRATEGY_LAZY, min_match=4, write_content_size=False,
        write_checksum=False, write_dict_id=False)
    out = []
    for lang, content in dictionaries:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        out.append((lang, zstandard.ZstdCompressor(dict_data=words, compression_params=settings)))
    return out


def identify(text: str | None, compressors: list) -> tuple[str, float]:
    """The language with the smallest compressed size, and by what share it beats the next one."""
    words = distinct_words(text or "")
    if not words or not compressors:
        return UNKNOWN, 0.0
    pieces = [words[i:i + _PIECE] for i in range(0, len(words), _PIECE)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors)
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def _identified(batches: Iterator[pa.RecordBatch], dictionaries, min_margin: float) -> Iterator[pa.RecordBatch]:
    compressors = _compressors(dictionaries.value)
    for batch in batches:
        found = [identify(t.as_py(), compressors) for t in batch.column(batch.num_columns - 1)]
        columns = [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                   pa.array([f[1] for f in found], pa.float64()),
                   pa.array([f[0] != UNKNOWN and f[1] >= min_margin for f in found], pa.bool_())]
        yield pa.record_batch(columns, names=[*batch.schema.names, "lang_pred", "score", "accepted"])


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to ``docs``, whose last column is the text.

    The score, from 0 to 1, is the share by which the best language's size is below the next one's; a
    document is accepted when that is ``min_margin`` or more.  A text that is null or has no letter gives
    ``und``, a score of 0 and no acceptance.  Ties go to the first language in order of name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(partial(_identified, dictionaries=shared, min_margin=min_margin),
                           f"{schema}, lang_pred string, score double, accepted boolean")
