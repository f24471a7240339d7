"""Typed access to JSON records, with strict type checks.

``from_json`` silently turns numbers into strings and fills missing fields
with null, so records are parsed to a VARIANT instead and each field's JSON
type is checked with ``schema_of_variant`` before it is extracted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_TYPES = ("FLOAT", "DOUBLE")


# Stands after the text when it is parsed; no text holds it by chance.
_END_MARK = "end-of-text-7f3a91c2"


def whole_json(text: Column) -> Column:
    """The parsed variant when all of ``text`` is one JSON value, else null.

    ``try_parse_json`` stops after the first complete value and ignores what follows.  As the
    first element of an array that a mark closes, the text must be one value for the mark to come second.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))
    return F.when(F.try_variant_get(array, "$[1]", "string") == _END_MARK,
                  F.try_variant_get(array, "$[0]", "variant"))


def object_doc(text: Column) -> Column:
    """The parsed variant when ``text`` is a JSON object and nothing else, else null."""
    doc = whole_json(text)
    return F.when(F.startswith(F.schema_of_variant(doc), F.lit("OBJECT")), doc)


def field_type(doc: Column, name: str) -> Column:
    """The JSON type name of a top-level field (``STRING``, ``BIGINT`` ...), null when absent."""
    return F.schema_of_variant(F.try_variant_get(doc, f"$['{name}']", "variant"))


def is_string(doc: Column, name: str) -> Column:
    return F.coalesce(field_type(doc, name) == "STRING", F.lit(False))


def is_integer(doc: Column, name: str) -> Column:
    return F.coalesce(field_type(doc, name).isin(*INTEGER_TYPES), F.lit(False))


def is_number(doc: Column, name: str) -> Column:
    t = field_type(doc, name)
    return F.coalesce(t.isin(*INTEGER_TYPES, *FLOAT_TYPES) | F.startswith(t, F.lit("DECIMAL")),
                      F.lit(False))


def is_number_array(doc: Column, name: str) -> Column:
    """A JSON array whose elements are all numbers (an empty array qualifies)."""
    t = field_type(doc, name)
    elem = F.regexp_extract(t, r"^ARRAY<(.*)>$", 1)
    numeric = elem.isin(*INTEGER_TYPES, *FLOAT_TYPES, "VOID") | F.startswith(elem, F.lit("DECIMAL"))
    return F.coalesce(F.startswith(t, F.lit("ARRAY<")) & numeric, F.lit(False))


def get(doc: Column, name: str, spark_type: str) -> Column:
    return F.try_variant_get(doc, f"$['{name}']", spark_type)


class Field:
    """One record field: its output column, accepted spellings, JSON kind and Spark type."""

    def __init__(self, column: str, names: Sequence[str], kind: str, spark_type: str):
        self.column = column
        self.names = tuple(names)
        self.kind = kind
        self.spark_type = spark_type

    def _check(self, doc: Column, name: str) -> Column:
        return {"string": is_string, "integer": is_integer, "number": is_number,
                "number_array": is_number_array}[self.kind](doc, name)

    def present(self, doc: Column) -> Column:
        """True when some spelling holds a value of the right JSON kind."""
        cond = F.lit(False)
        for name in self.names:
            cond = cond | self._check(doc, name)
        return cond

    def value(self, doc: Column) -> Column:
        """The value of the first spelling that holds the right kind."""
        out = F.lit(None).cast(self.spark_type)
        for name in reversed(self.names):
            out = F.when(self._check(doc, name), get(doc, name, self.spark_type)).otherwise(out)
        return out


def camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def snake_or_camel(column: str, kind: str, spark_type: str, extra: Sequence[str] = ()) -> Field:
    return Field(column, (column, camel(column), *extra), kind, spark_type)


def parse_record(doc: Column, fields: Sequence[Field]) -> tuple[Column, Column, list[Column]]:
    """(valid, reason, values) for a record: valid when every field is present with its kind."""
    valid = doc.isNotNull()
    reason = F.when(doc.isNull(), F.lit("not a JSON object"))
    for f in fields:
        ok = f.present(doc)
        reason = reason.when(~ok, F.lit(f"missing or mistyped field {f.column}"))
        valid = valid & ok
    values = [f.value(doc).alias(f.column) for f in fields]
    return valid, reason, values
