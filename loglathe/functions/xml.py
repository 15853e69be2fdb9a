"""XML row lines: parsing ``<row A="x" />`` elements and writing them back.

Parsing uses Spark's ``from_xml``, which decodes entities and character
references and normalises literal tabs and line breaks in attribute values to
spaces, as XML requires. A line counts as a row only when it is a single
``row`` element with attributes and no content; anything else (the XML
declaration, root tags, truncated or badly quoted rows) is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"
_ROW_SHAPE = r"(?s)\A\s*<row(?:\s[^<]*)?(?:/>|></row\s*>)\s*\z"


def xml_row_struct(line: Column, attributes: Iterable[str]) -> Column:
    """``from_xml`` of a row line: ``_<attribute>`` text fields plus the corrupt-record field."""
    schema = StructType([StructField("_" + a, StringType()) for a in attributes]
                        + [StructField(CORRUPT, StringType())])
    return F.from_xml(line, schema, {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "ignoreSurroundingSpaces": "false",
        "attributePrefix": "_",
        "rowTag": "row",
    })


def is_xml_row(line: Column, parsed: Column) -> Column:
    """True when the line is one well-formed ``row`` element holding only attributes."""
    return line.rlike(_ROW_SHAPE) & parsed.isNotNull() & parsed[CORRUPT].isNull()


def escape_attribute(col: Column) -> Column:
    """Escape text for a double-quoted XML attribute, keeping it on one line."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                     ("\n", "&#xA;"), ("\r", "&#xD;"), ("\t", "&#x9;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out


def attribute(name: str, value: Column) -> Column:
    """`` name="value"`` or the empty text when the value is null."""
    return F.coalesce(F.concat(F.lit(f' {name}="'), escape_attribute(value.cast("string")), F.lit('"')),
                      F.lit(""))


def element(tag: str, attributes: list[tuple[str, Column]], children: Column | None = None) -> Column:
    """A one-line XML element; ``children`` is already-serialised inner XML."""
    attrs = F.concat(*[attribute(n, v) for n, v in attributes]) if attributes else F.lit("")
    if children is None:
        return F.concat(F.lit(f"<{tag}"), attrs, F.lit(" />"))
    return F.concat(F.lit(f"<{tag}"), attrs, F.lit(">"), children, F.lit(f"</{tag}>"))


_ATTRIBUTE = r"""\s([^\s=/<>"']+)\s*=\s*(?:"([^"]*)"|'([^']*)')"""
_CHAR_REF = r"&#(x[0-9a-fA-F]+|[0-9]+);"


def _code_point_text(ref: Column) -> Column:
    """The character of a numeric reference such as ``&#xA;`` or ``&#233;``, via UTF-16."""
    body = F.regexp_extract(ref, r"&#(x?)([0-9a-fA-F]+);", 2)
    is_hex = F.regexp_extract(ref, r"&#(x?)", 1) == F.lit("x")
    cp = F.when(is_hex, F.conv(body, 16, 10)).otherwise(body).cast("bigint")
    high = F.lit(0xD800) + F.shiftright(cp - F.lit(0x10000), 10)
    low = F.lit(0xDC00) + ((cp - F.lit(0x10000)).bitwiseAND(F.lit(0x3FF)))
    units = F.when(cp < 0x10000, F.lpad(F.hex(cp), 4, "0")).otherwise(
        F.concat(F.lpad(F.hex(high), 4, "0"), F.lpad(F.hex(low), 4, "0")))
    return F.decode(F.unhex(units), "UTF-16BE")


def decode_attribute(raw: Column) -> Column:
    """An attribute value as XML reads it: literal tabs and line breaks become spaces, then
    character references and the five named entities are decoded (``&amp;`` last)."""
    normalised = F.regexp_replace(raw, r"\r\n|[\t\n\r]", " ")
    refs = F.array_distinct(F.regexp_extract_all(normalised, F.lit(_CHAR_REF), 0))
    decoded = F.aggregate(refs, normalised, lambda acc, ref: F.replace(acc, ref, _code_point_text(ref)))
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        decoded = F.replace(decoded, F.lit(ent), F.lit(ch))
    return decoded


def xml_attribute_map(line: Column) -> Column:
    """All attributes of a well-formed ``row`` line as a map of decoded text; null for other lines.

    For open-ended rows whose attribute names are not known in advance.
    Well-formedness comes from Spark's XML parser (which also rejects
    repeated attribute names); names and values are then read by pattern.
    """
    parsed = xml_row_struct(line, ["0"])
    names = F.regexp_extract_all(line, F.lit(_ATTRIBUTE), 1)
    values = F.transform(F.arrays_zip(F.regexp_extract_all(line, F.lit(_ATTRIBUTE), 2).alias("d"),
                                      F.regexp_extract_all(line, F.lit(_ATTRIBUTE), 3).alias("s")),
                         lambda v: decode_attribute(F.concat(v["d"], v["s"])))
    return F.when(is_xml_row(line, parsed), F.map_from_arrays(names, values))
