"""Standard CSV field extraction as column expressions.

A field is either quoted (``"`` ... ``"``, with ``""`` standing for one quote,
commas allowed inside) or a run of characters holding neither a comma nor a
quote. A line is valid CSV when it is a comma-separated sequence of such
fields; an unclosed quote or a stray quote makes it invalid. Fields are
returned verbatim: never trimmed, quotes removed from quoted fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Possessive repeats, so that a long field needs no deep recursion.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _fields_regex(sep: str) -> tuple[str, str]:
    """The field pattern and the separator pattern for a one-character separator."""
    if len(sep) != 1 or sep == '"':
        raise ValueError("the separator must be one character other than a quote")
    literal = re.escape(sep)
    field = FIELD if sep == "," else '(?:"(?:[^"]++|"")*+"|[^"' + literal + ']*+)'
    return field, literal


def is_csv(line: Column, sep: str = ",") -> Column:
    """True when the whole line is a sequence of well-formed CSV fields."""
    field, s = _fields_regex(sep)
    return line.rlike(r"(?d)\A" + field + "(?:" + s + field + r")*+\z")


def unquote(field: Column) -> Column:
    """Remove the surrounding quotes of a quoted field and undouble inner quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column, sep: str = ",") -> Column:
    """The fields of a valid CSV line, unquoted; null when the line is not valid CSV.

    A line without any quote is always valid and its fields are a plain split
    (the common, cheap case); quoted lines are validated and split by regex.
    """
    field, s = _fields_regex(sep)
    raw = F.regexp_extract_all(line, F.lit(r"(?d)(?:\A|(?<=" + s + "))(" + field + ")(?=" + s + r"|\z)"), 1)
    quoted = F.when(is_csv(line, sep), F.transform(raw, unquote))
    return F.when(~line.contains('"'), F.split(line, s, -1)).otherwise(quoted)


def first_field(line: Column, sep: str = ",") -> Column:
    """The first CSV field of a line, unquoted, even when the rest is malformed."""
    field, _ = _fields_regex(sep)
    return unquote(F.regexp_extract(line, r"(?d)\A(" + field + ")", 1))


def null_if_missing(col: Column, markers: tuple[str, ...] = ("",)) -> Column:
    """Null for the texts that stand for a missing value."""
    return F.when(~col.isin(*markers), col)


def decimal_integer(col: Column) -> Column:
    """A long when the text is a decimal integer (optional minus sign), else null."""
    return F.when(col.rlike(r"\A-?[0-9]+\z"), col.try_cast("bigint"))


def csv_columns(line: Column, names: list[str], sep: str = ",", missing: tuple[str, ...] = ("",)) -> Column:
    """A struct of the named text fields when the line is valid CSV with exactly ``len(names)`` fields.

    Null when the line is not valid CSV or has another number of fields;
    fields equal to one of ``missing`` are null. For many columns, evaluate
    this once per row (``functions.staging.with_evaluated_once``).
    """
    fields = csv_fields(line, sep)
    ok = fields.isNotNull() & (F.size(fields) == len(names))
    return F.when(ok, F.struct(*[null_if_missing(F.get(fields, i), missing).alias(n) for i, n in enumerate(names)]))
