"""Strict conversion of delivered text to staging types.

Rules: surrounding blanks are ignored; integers are an optional minus and
digits; decimals add an optional point followed by one to ``scale`` digits;
dates are ``YYYY-MM-DD``; timestamps are ``YYYY-MM-DD HH:MM:SS`` in UTC; empty
text never converts; values out of range or naming no real day do not
convert. Text columns keep their value exactly. All checks are built-in
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = {"tinyint", "smallint", "int", "integer", "bigint", "long", "short", "byte"}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def convert_text(text: Column, type_name: str) -> Column:
    """``text`` converted to ``type_name`` under the strict rules, or NULL if it does not convert."""
    name = type_name.strip().lower()
    if name == "string":
        return text
    t = _stripped(text)
    if name in _INTEGER_TYPES:
        return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast(name))
    match = _DECIMAL.fullmatch(name)
    if match:
        scale = int(match.group(2))
        fraction = rf"(\.[0-9]{{1,{scale}}})?" if scale > 0 else ""
        return F.when(t.rlike(rf"^-?[0-9]+{fraction}$"), t.try_cast(name))
    if name == "date":
        return F.when(
            t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")
        )
    if name == "timestamp":
        return F.when(
            t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
            F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
        )
    raise ValueError(f"no conversion rule for type {type_name!r}")


def repair_text(text: Column, type_name: str) -> Column:
    """``text`` with local date and number forms rewritten as ``convert_text`` takes them; all else unchanged.

    Dates may be ``DD/MM/YYYY``. Decimals may have a comma before their last digits,
    as many as the type's scale allows, with or without points between groups of
    three digits: ``-1.234,56`` becomes ``-1234.56``.
    """
    name, t = type_name.strip().lower(), _stripped(text)
    if name == "date":
        local = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
        return F.when(t.rlike(local), F.regexp_replace(t, local, "$3-$2-$1")).otherwise(text)
    match = _DECIMAL.fullmatch(name)
    if match and int(match.group(2)) > 0:
        local = rf"^-?([0-9]+|[0-9]{{1,3}}(\.[0-9]{{3}})+),[0-9]{{1,{match.group(2)}}}$"
        return F.when(t.rlike(local), F.translate(t, ",.", ".")).otherwise(text)
    return text


def convert_value(value: Column, actual_type: str, expected_type: str) -> Column:
    """A stored value converted to ``expected_type``: text by the strict rules, other types via their text form."""
    if actual_type.strip().lower() == expected_type.strip().lower():
        return value
    text = value if actual_type.strip().lower() == "string" else value.cast("string")
    return convert_text(text, expected_type)


def fails_conversion(value: Column, actual_type: str, expected_type: str) -> Column:
    """True where ``value`` is not NULL and does not convert to ``expected_type``."""
    return value.isNotNull() & convert_value(value, actual_type, expected_type).isNull()
