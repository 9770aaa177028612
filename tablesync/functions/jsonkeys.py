"""Reading untidy product-analytics properties by normalised key.

An event's ``properties`` object carries keys in several spellings (``$city`` and ``city``,
``page type`` and ``page-type``).  Keys are rewritten in this order: ``city`` becomes
``src_city``; a leading ``$`` is removed; spaces and hyphens become ``_``.  ``Duration`` is dropped
because it collides with ``duration``.  When two keys end up equal, the first in the text wins.

The object is parsed once into a ``map<string,string>``, which keeps every key in text order
(repeats included).  ``property_by_key`` finds, per row, the first raw key whose normalised form
is the wanted name and looks its value up in the map; a lookup returns the first of repeated
keys.  Values keep their JSON text: a number read as a string becomes its decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RENAMES = {"city": "src_city"}
DROPPED = ("Duration",)


def normalise_key(key: Column) -> Column:
    """The normalised form of one raw key; dropped keys become null."""
    out = key
    for old, new in RENAMES.items():
        out = F.when(key == old, F.lit(new)).otherwise(out)
    out = F.regexp_replace(F.regexp_replace(out, r"^\$", ""), r"[ -]", "_")
    return F.when(key.isin(*DROPPED), F.lit(None).cast("string")).otherwise(out)


def parse_properties(text: Column) -> Column:
    """The JSON object as ``map<string,string>`` in text order; null when it is not an object."""
    return F.from_json(text, "map<string,string>")


def normalised_keys(props: Column) -> tuple[Column, Column]:
    """The raw keys of a parsed object in text order, and their normalised forms."""
    raw = F.map_keys(props)
    return raw, F.transform(raw, normalise_key)


def property_by_key(props: Column, raw_keys: Column, norm_keys: Column, name: str) -> Column:
    """The value of the first key whose normalised form equals ``name``, as JSON text."""
    pos = F.array_position(norm_keys, F.lit(name))
    key = F.when(pos > 0, F.element_at(raw_keys, pos.cast("int")))
    return F.when(key.isNotNull(), F.element_at(props, key))
