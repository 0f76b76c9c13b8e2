"""Column expressions over change envelopes and JSON row images.

All of them are built-in Spark expressions, so they run inside the JVM and
need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_OBJECT = "{}"

# Envelope operation letters and the names the change log uses for them.
OP_NAMES = {"r": "read", "c": "create", "u": "update", "d": "delete"}


def is_json_object(text: Column) -> Column:
    """True when the whole of ``text`` parses as one JSON object (``{}`` included).

    The parser stops after an object's end; inside brackets, anything behind
    it is an error or a second element. A single element that starts with a
    brace is an object, so the text is parsed once.
    """
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & F.coalesce(whole, F.lit(False))


def has_fields(text: Column) -> Column:
    """True when ``text`` is a JSON object with at least one field."""
    return F.coalesce(F.size(F.json_object_keys(text)) > 0, F.lit(False))


def image_has_fields(image: Column, record: Column) -> Column:
    """As :func:`has_fields`, for an ``image`` taken from ``record``, the text of a JSON object.

    In a record without backslashes and single quotes no text holds a quote, so an image
    with one that starts with a brace is an object with a field. Only others are parsed again.
    """
    plain = ~(record.contains("\\") | record.contains("'"))
    return F.when(plain, F.coalesce(image.startswith("{") & image.contains('"'), F.lit(False))).otherwise(has_fields(image))


def relation_of(topic: Column) -> Column:
    """Third dot-separated part of a topic, null when there are fewer parts."""
    parts = F.split(topic, r"\.")
    return F.when(F.size(parts) >= 3, F.element_at(parts, 3))


def op_name(letter: Column) -> Column:
    """r, c, u, d as read, create, update, delete; other text lower-cased."""
    mapped = F.lit(None).cast("string")
    for code, name in OP_NAMES.items():
        mapped = F.when(letter == code, F.lit(name)).otherwise(mapped)
    return F.when(letter.isin(*OP_NAMES), mapped).otherwise(F.lower(letter))


def image_or_empty(image: Column) -> Column:
    """A row image as JSON object text, ``{}`` when null or absent."""
    return F.coalesce(image, F.lit(EMPTY_OBJECT))


def row_image(before: Column, after: Column) -> Column:
    """The image a change describes: after if it has a field, else before."""
    return (
        F.when(has_fields(after), after)
        .when(has_fields(before), before)
        .otherwise(F.lit(EMPTY_OBJECT))
    )


def flag_true(text: Column) -> Column:
    """JSON true or text equal to 'true' in any case; anything else is false."""
    return F.coalesce(F.lower(text) == "true", F.lit(False))


def delivery_rank(topic: Column, value: Column) -> Column:
    """Orders the deliveries of one ``seq``; the highest is the change's record.

    Deliveries of a change are normally identical. Should they differ, an
    intact record beats one without a value, then topic and a hash of the
    value decide, so every job picks the same record for a ``seq``.
    """
    return F.struct(
        value.isNotNull().alias("has_value"),
        topic.alias("topic"),
        F.xxhash64(value).alias("value_hash"),
    )
