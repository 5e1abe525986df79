"""String expressions with the semantics sensor jobs expect, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_SPECIAL = ".$|()[]{}^?*+\\"
_TWO_POW_32 = 4294967296


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _escape(sep: str) -> str:
    return "\\" + sep if sep in _REGEX_SPECIAL else sep


def split_drop_trailing(text: Column | str, sep: str) -> Column:
    """Split on every ``sep`` (one literal character), dropping trailing empty tokens.

    Leading and inner empty tokens stay, an empty string gives ``[""]`` and a
    string made only of separators gives ``[]``.
    """
    s = _col(text)
    esc = _escape(sep)
    stripped = F.regexp_replace(s, f"(?:{esc})+\\z", "")
    return (
        F.when(s == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def split_every(text: Column | str, sep: str | Column) -> Column:
    """Split on every ``sep`` and keep all fields, trailing empty ones included."""
    pattern = F.lit(_escape(sep)) if isinstance(sep, str) else sep
    return F.split(_col(text), pattern, -1)


def trim_blanks(text: Column | str) -> Column:
    """Trim spaces and tabs, and only those, from both ends."""
    return F.regexp_replace(_col(text), r"^[ \t]+|[ \t]+$", "")


def utf16_length(text: Column | str) -> Column:
    """Number of UTF-16 code units, the length a JVM string reports."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def java_string_hash_unsigned(text: Column | str) -> Column:
    """The 32-bit string hash ``h = 31 * h + unit`` over UTF-16 code units, in [0, 2^32).

    Folded with ``aggregate`` over the code units of the UTF-16 encoding. Each
    step reduces modulo 2^32, so values stay below 2^37 and long arithmetic never
    overflows.
    """
    enc = F.encode(_col(text), "UTF-16BE")
    size = F.octet_length(enc)
    positions = F.when(size > 0, F.sequence(F.lit(1), size, F.lit(2))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(
        positions,
        F.lit(0).cast("long"),
        lambda h, i: F.pmod(h * 31 + F.conv(F.hex(F.substring(enc, i, 2)), 16, 10).cast("long"), F.lit(_TWO_POW_32)),
    )


def signed_int32(unsigned: Column) -> Column:
    """Read a value in [0, 2^32) as a signed 32-bit integer."""
    return (F.pmod(unsigned + F.lit(2147483648), F.lit(_TWO_POW_32)) - F.lit(2147483648)).cast("int")


def java_hash_times(text: Column | str, factor: int = 23) -> Column:
    """``hashCode(text) * factor`` with 32-bit wraparound, as a signed int."""
    return signed_int32(java_string_hash_unsigned(text) * factor)


def java_hash_times_sql(arg: str, factor: str) -> str:
    """The same expression as SQL text over a string argument and an int factor."""
    enc = f"encode({arg}, 'UTF-16BE')"
    units = (
        f"CASE WHEN octet_length({enc}) > 0 THEN sequence(1, octet_length({enc}), 2) "
        "ELSE CAST(array() AS ARRAY<INT>) END"
    )
    fold = (
        f"aggregate({units}, 0L, (h, i) -> pmod(h * 31 + "
        f"CAST(conv(hex(substring({enc}, i, 2)), 16, 10) AS BIGINT), 4294967296L))"
    )
    return f"CAST(pmod({fold} * {factor} + 2147483648L, 4294967296L) - 2147483648L AS INT)"
