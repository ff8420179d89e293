"""Text columns: stripping, number tests, contact extraction and ASCII case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space stripped from dictionary lines: space, tab, LF, VT, FF, CR.
_ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A quoted item of a contact list: single or double quotes, optional u prefix.
_QUOTED_ITEM = r"""u?'[^']*'|u?"[^"]*\""""

# A readable contact list is a Python list or tuple: only its outer brackets are checked, at its two ends.
_LIST_OPENS, _LIST_CLOSES = r"\A\s*\[", r"\]\s*\z"
_TUPLE_OPENS, _TUPLE_CLOSES = r"\A\s*\(", r"\)\s*\z"

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_SPECIAL_FLOAT = r"^[+-]?(inf|infinity|nan)\z"


def strip_ascii(text: Column) -> Column:
    """Remove outer ASCII white space (space, tab, CR, LF, VT, FF)."""
    return F.regexp_replace(text, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+\\z", "")


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only; other characters are unchanged."""
    return F.translate(text, _UPPER, _LOWER)


def is_integer_text(text: Column) -> Column:
    """True when text reads as an integer: optional sign, digits, outer white space allowed."""
    return F.coalesce(text.rlike(r"^\s*[+-]?[0-9]+\s*\z"), F.lit(False))


def decimal_value(text: Column) -> Column:
    """Read text as a decimal number, or NULL.

    Accepts an optional sign, digits with an optional point, an optional
    exponent and outer white space, and ``inf``, ``infinity`` and ``nan`` in any
    case. Forms such as ``1.5d`` or hexadecimal are rejected.
    """
    t = strip_ascii(text)
    low = F.lower(t)
    return (
        F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        .when(low.rlike(_SPECIAL_FLOAT) & low.contains("nan"), F.lit(float("nan")))
        .when(low.rlike(_SPECIAL_FLOAT) & low.startswith("-"), F.lit(float("-inf")))
        .when(low.rlike(_SPECIAL_FLOAT), F.lit(float("inf")))
    )


def contact_numbers(text: Column) -> Column:
    """Distinct all-digit items quoted in a contact list text, sorted by code point.

    The text looks like a Python list literal, e.g. ``['10123456789', u'']``. It is
    never evaluated: quoted items are scanned left to right, and an item counts
    only if it is one or more ASCII digits. Unquoted numbers, items with spaces,
    ``+``, dashes or full-width digits, and empty items are ignored. NULL text,
    or text without a list's or tuple's outer brackets, gives an empty array. A
    list may be of any length, and one odd item does not hide the others.
    """
    is_list = text.rlike(_LIST_OPENS) & text.rlike(_LIST_CLOSES)
    is_tuple = text.rlike(_TUPLE_OPENS) & text.rlike(_TUPLE_CLOSES)
    readable = F.when(F.coalesce(is_list | is_tuple, F.lit(False)), text).otherwise(F.lit(""))
    items = F.regexp_extract_all(readable, F.lit(_QUOTED_ITEM), 0)
    bodies = F.transform(items, lambda x: F.regexp_extract(x, r"^u?.(.*).\z", 1))
    digits = F.filter(bodies, lambda x: x.rlike(r"^[0-9]+\z"))
    return F.array_sort(F.array_distinct(digits))


def non_empty(text: Column) -> Column:
    """True when text is neither NULL nor empty."""
    return text.isNotNull() & (text != F.lit(""))
