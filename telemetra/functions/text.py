"""String column expressions shared by the jobs.

Spark's ``trim`` removes only spaces, while the stored data is cleaned of
every control character up to U+0020 (tabs, newlines, NUL).  ``strip``
implements that rule with ``btrim`` over that character set, JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character up to U+0020: the set stripped from both ends of text.
_CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def strip(col: Column) -> Column:
    """Remove characters up to U+0020 from both ends (one linear pass, no regex)."""
    return F.btrim(col, F.lit(_CONTROL_AND_SPACE))


def strip_py(text: str | None) -> str:
    """Driver-side twin of :func:`strip` for parameters."""
    if text is None:
        return ""
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return text[start:end]


def utf8_text(binary: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def contains_ci(col: Column, term: str) -> Column:
    """Literal, case-insensitive substring test; ``%`` and ``_`` are plain characters."""
    return F.coalesce(F.contains(F.lower(col), F.lower(F.lit(term))), F.lit(False))


def any_contains_ci(cols: list[Column], term: str) -> Column:
    """True when ``term`` occurs in any of ``cols``; a blank term matches everything."""
    if term == "":
        return F.lit(True)
    cond = F.lit(False)
    for c in cols:
        cond = cond | contains_ci(c, term)
    return cond


def base64_text(binary: Column) -> Column:
    """Standard padded base64 on one line (Spark's ``base64`` wraps at 76 characters)."""
    return F.regexp_replace(F.base64(binary), r"[\r\n]", "")


# Standard alphabet, padded, no white space; the empty string is valid.
BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def strict_unbase64(text: Column) -> Column:
    """Decode strict base64, or null when the text is not valid padded base64."""
    return F.when(text.rlike(BASE64_PATTERN), F.unbase64(text))


def human_size(size_bytes: Column) -> Column:
    """Print a byte count in base 1024: 'N B' below 1 KB, else one decimal and KB, MB or GB."""
    b = size_bytes.cast("double")
    kb, mb, gb = 1024.0, 1024.0**2, 1024.0**3
    return (
        F.when(size_bytes.isNull() | (size_bytes <= 0), F.lit("0 B"))
        .when(b < kb, F.concat(size_bytes.cast("string"), F.lit(" B")))
        .when(b < mb, F.format_string("%.1f KB", b / kb))
        .when(b < gb, F.format_string("%.1f MB", b / mb))
        .otherwise(F.format_string("%.1f GB", b / gb))
    )


def utf8_prefix(text: Column, max_bytes: int) -> Column:
    """The first ``max_bytes`` bytes of the UTF-8 form, dropping a character cut in half."""
    head = F.substring(F.encode(text, "UTF-8"), 1, max_bytes)
    # A cut inside a multi-byte character leaves an incomplete sequence at the end,
    # which make_valid_utf8 turns into U+FFFD; drop that trailing replacement only
    # when the source did not itself contain one at that point.
    decoded = F.make_valid_utf8(head.cast("string"))
    exact = F.startswith(text, decoded)
    return F.when(exact, decoded).otherwise(F.regexp_replace(decoded, "�+$", ""))
