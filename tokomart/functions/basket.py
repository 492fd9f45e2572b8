"""Parsing of the single-quoted basket text into typed order items.

A basket arrives as Python-style text such as
``[{'product_id': 10, 'quantity': 2, 'item_price': 170000}]``. Every single
quote is swapped for a double quote and the result must be JSON. ``read`` gives
the items and tells whether the whole text is valid, from a single parse of an
ordinary basket; odd ones are looked at again by the functions below it. All of it
is built-in expressions and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_FIELDS = ("product_id", "quantity", "item_price")

# JSON whitespace, for finding the first significant character.
_JSON_SPACE = " \t\n\r"

_CHECKED = "v string, broken string"

# NaN and Infinity are not JSON.
_STRICT = {"columnNameOfCorruptRecord": "broken", "allowNonNumericNumbers": "false"}


def json_text(raw: Column | str) -> Column:
    """Basket text with every ' replaced by ", as the loader reads it."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.replace(c, F.lit("'"), F.lit('"'))


def parse(raw: Column | str) -> Column:
    """The quote-swapped text; NULL when it is not exactly one JSON value.

    The parser stops at the end of the first value it expects, so the text is
    read as the field of an object and again as the only element of an array in
    one. Text that closes the first early or goes on behind its value is broken
    in at least one of them.
    """
    text = json_text(raw)
    sound = F.length(F.btrim(text, F.lit(_JSON_SPACE))) > 0
    for before, after in (('{"v":', "}"), ('{"v":[', "]}")):
        checked = F.from_json(F.concat(F.lit(before), text, F.lit(after)), _CHECKED, _STRICT)
        sound = sound & checked.getField("broken").isNull()
    return F.when(sound, text)


def is_malformed(raw: Column | str, parsed: Column | None = None) -> Column:
    """True for a non-NULL basket whose quote-swapped text is not valid JSON."""
    c = F.col(raw) if isinstance(raw, str) else raw
    p = parse(c) if parsed is None else parsed
    return c.isNotNull() & p.isNull()


# Item fields as delivered: numbers, numeric text or missing. Reading each as
# text keeps whatever was delivered; the typed casts come after.
RAW_ITEM = "product_id string, quantity string, item_price string"


_MARKED = f"v array<array<struct<{RAW_ITEM}>>>, broken string"


def _mark(raw: Column) -> Column:
    return F.xxhash64(raw).cast("string")


def read(raw: Column | str) -> Column:
    """A basket read in one pass, for ``items`` and ``malformed`` below.

    The text is read as the first of two elements; the second holds a hash of the
    text. Both come back, and nothing else, only if the text is one JSON value:
    a text that closes the array early or holds several values loses the mark or
    moves it.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    text = F.concat(F.lit('{"v":['), json_text(c), F.lit(',[{"product_id":"'), _mark(c), F.lit('"}]]}'))
    return F.from_json(text, _MARKED, _STRICT)


def _is_plain(raw: Column, read_once: Column) -> Column:
    """Whether the one pass has settled it: an array of objects or null."""
    elements = read_once.getField("v")
    mark = F.get(F.get(elements, F.lit(1)), F.lit(0)).getField("product_id")
    return F.coalesce(read_once.getField("broken").isNull() & (F.size(elements) == 2) & (mark == _mark(raw)), F.lit(False))


def items(raw: Column, read_once: Column) -> Column:
    """The basket's elements with their fields as text, as ``raw_items`` gives them."""
    return F.when(_is_plain(raw, read_once), F.get(read_once.getField("v"), F.lit(0))).otherwise(raw_items(raw))


def malformed(raw: Column, read_once: Column) -> Column:
    """The raw text of a basket that is not valid JSON; NULL for all others."""
    return F.when(~_is_plain(raw, read_once) & is_malformed(raw), raw)


def _first_char(raw: Column) -> Column:
    return F.substring(F.btrim(json_text(raw), F.lit(_JSON_SPACE)), 1, 1)


def is_array(raw: Column | str, parsed: Column | None = None) -> Column:
    """True when the basket is valid JSON whose value is an array."""
    c = F.col(raw) if isinstance(raw, str) else raw
    p = parse(c) if parsed is None else parsed
    return p.isNotNull() & (_first_char(c) == F.lit("["))


def raw_items(raw: Column | str, parsed: Column | None = None) -> Column:
    """The basket's elements with their fields as text; NULL unless a JSON array.

    Every element counts: one that is not an object has NULL fields.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    elements = F.when(is_array(c, parsed), F.from_json(json_text(c), "array<string>"))
    return F.transform(elements, lambda element: F.from_json(element, RAW_ITEM))


def whole_number(text: Column, typ: str) -> Column:
    """Numeric text rounded half to even: '7' gives 7, '1.6' gives 2, out of range gives NULL."""
    return F.bround(text.try_cast("decimal(38,6)"), 0).try_cast(typ)


def typed_item(item: Column) -> dict[str, Column]:
    """product_id bigint, quantity int and item_price double of one raw element.

    A missing or unconvertible field is NULL; the element is kept.
    """
    return {
        "product_id": whole_number(item.getField("product_id"), "bigint"),
        "quantity": whole_number(item.getField("quantity"), "int"),
        "item_price": item.getField("item_price").try_cast("double"),
    }


def shape(raw: Column | str, parsed: Column | None = None) -> Column:
    """Why a basket gives no line, or 'array' when it is a JSON array.

    One of 'null', 'malformed', 'not_array', 'empty', 'array'.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    p = parse(c) if parsed is None else parsed
    return (F.when(c.isNull(), F.lit("null"))
            .when(p.isNull(), F.lit("malformed"))
            .when(_first_char(c) != F.lit("["), F.lit("not_array"))
            .when(F.json_array_length(json_text(c)) == 0, F.lit("empty"))
            .otherwise(F.lit("array")))
