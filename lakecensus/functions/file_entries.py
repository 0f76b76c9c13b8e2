"""Decoding of encoded file entries.

A commit lists its files as Base64 texts. Each decodes to UTF-8 text of the
form ``(path,action,size,columns)``. The text between the first ``(`` and
the last ``)`` is split on commas outside double quotes, and one pair of
surrounding double quotes is removed from a field. Every entry counts as one
file of ``size`` bytes, whatever its action.

The expressions work on one entry or, through ``transform`` and
``aggregate``, on a whole ``file_ops`` array without exploding it, so a
commit of hundreds of files stays one row and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer, as a 64-bit parser accepts it.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# One field: runs of characters other than comma and quote, or a quoted run
# that ends at the next quote (or at the end of the text).
_FIELD = r'(?:[^,"]++|"[^"]*+"?+)*+'

# The first, second and third field of an entry's inner text.
FIELD_PATTERNS = {1: rf"^({_FIELD})", 2: rf"^{_FIELD},({_FIELD})", 3: rf"^{_FIELD},{_FIELD},({_FIELD})"}

# Everything around an entry's inner text, which is the group.
AROUND_INNER = r"(?s)^[^(]*+\((.*)\)[^)]*+\z"

# The size in an entry without quotes or inner brackets before it, as nearly all are.
PLAIN_SIZE = r'^\([^,"()]*+,[^,"()]*+,([0-9]{1,18})(?:,|\)\z)'


def _without_gaps(entry: Column, data: Column) -> Column:
    """Whether ``data``, decoded from ``entry``, takes all of its characters.

    Spark's decoder checks alphabet and padding, but skips white space, which
    no entry may have: the length shows it. Padding is optional, but complete
    when present; without it, no single character may be left over.
    """
    n, size = F.length(entry), F.length(data)
    return F.when(entry.endswith("="), n == F.ceil(size / 3) * 4).otherwise((n % 4 != 1) & (size == F.floor(n * 3 / 4)))


def _raw_texts(file_ops: Column) -> Column:
    """Bytes of every entry of a file list as text, unchecked UTF-8; null where an entry is not Base64."""
    decoded = F.transform(file_ops, lambda e: F.try_to_binary(e, F.lit("base64")))
    return F.zip_with(file_ops, decoded, lambda e, data: F.when(_without_gaps(e, data), data.cast("string")))


def decoded_texts(file_ops: Column) -> Column:
    """Text of every entry of a file list, with invalid UTF-8 replaced by U+FFFD; null where an entry is not Base64."""
    return F.transform(_raw_texts(file_ops), F.make_valid_utf8)


def inner_text(text: Column) -> Column:
    """Text between the first '(' and the last ')'; the whole text if absent."""
    return F.regexp_replace(text, AROUND_INNER, "$1")


def _unquote(field: Column) -> Column:
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def field(inner: Column, n: int) -> Column:
    """Field ``n`` (1, 2 or 3) of an inner text, with its quotes.

    Fields are separated by commas outside double quotes. A missing field
    comes back empty, which no valid size is.
    """
    return F.regexp_extract(inner, FIELD_PATTERNS[n], 1)


def parse_size(text: Column) -> Column:
    """A field as BIGINT; null when not a 64-bit signed decimal integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def entry_problem(text: Column, size: Column) -> Column:
    """'not_base64', 'bad_size' or null, from an entry's decoded text and size."""
    return F.when(text.isNull(), F.lit("not_base64")).when(size.isNull(), F.lit("bad_size"))


def entry_sizes(file_ops: Column) -> Column:
    """Size of every entry of a file list, null for an entry that cannot be decoded.

    Each step is its own ``transform`` over the previous step's array, so an
    entry is decoded and searched once: an expression that names another one
    several times would run it as often. Only entries with quotes or brackets
    before the size are cut into fields. The size is ASCII, so the text is not repaired here.
    """
    found = F.transform(_raw_texts(file_ops), lambda x: F.struct(x.alias("text"), F.regexp_extract(x, PLAIN_SIZE, 1).alias("size")))
    return F.transform(
        found,
        lambda x: F.when(x["size"] != "", x["size"].cast("bigint")).otherwise(parse_size(_unquote(field(inner_text(x["text"]), 3)))),
    )


def entries(file_ops: Column, names: tuple[str, ...] = ("path", "action", "size")) -> Column:
    """The fields ``names`` of every entry of a file list, in order; the size is null where it is no number.

    Each step is a transform of its own, so that an entry is decoded and cut
    once, also where a caller filters by its parts.
    """
    inners = F.transform(decoded_texts(file_ops), inner_text)
    places = {"path": 1, "action": 2, "size": 3}
    quoted = F.transform(inners, lambda x: F.struct(*[field(x, places[n]).alias(n) for n in names]))
    texts = F.transform(quoted, lambda x: F.struct(*[_unquote(x[n]).alias(n) for n in names]))
    return F.transform(texts, lambda x: F.struct(*[(parse_size(x[n]) if n == "size" else x[n]).alias(n) for n in names]))


def bad_entries(file_ops: Column) -> Column:
    """Place, reason and text of the entries of a file list that cannot be decoded."""
    sized = F.zip_with(file_ops, entry_sizes(file_ops), lambda e, n: F.struct(e.alias("entry"), n.alias("size")))
    judged = F.transform(
        sized,
        lambda x, i: F.struct(
            i.alias("pos"),
            F.when(x["size"].isNull(), entry_problem(F.element_at(decoded_texts(F.array(x["entry"])), 1), x["size"])).alias("reason"),
            x["entry"].alias("entry"),
        ),
    )
    return F.filter(judged, lambda x: x["reason"].isNotNull())


def files_bytes(file_ops: Column) -> Column:
    """Sum of entry sizes; 0 for an empty list, null when any entry is bad."""
    return F.when(
        file_ops.isNotNull(),
        F.aggregate(entry_sizes(file_ops), F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x)),
    )
