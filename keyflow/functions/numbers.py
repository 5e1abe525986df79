"""Number formatting shared by sinks and reports.

Temperatures leave the system as text (key-value values, search documents,
CSV and topic messages). The text is the shortest decimal that reads back to the
same double, written the way JVM programs print doubles: at least one digit after
the point, and E notation below 10^-3 or from 10^7 up (``1.0E7``, ``1.0E-4``).
The JVM's own ``Double.toString`` is not always shortest on Java 17, so the digits
come from Python's shortest round-trip ``repr`` in an Arrow-batched UDF.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _digits(x: float) -> tuple[str, int]:
    """Shortest significant digits of |x| and the decimal exponent of the first one."""
    sign, digits, exponent = Decimal(repr(abs(x))).as_tuple()
    text = "".join(map(str, digits)).rstrip("0") or "0"
    trailing = len(digits) - len("".join(map(str, digits)).rstrip("0"))
    exponent += trailing
    return text, len(text) + exponent - 1


def double_text(x: float | None) -> str | None:
    """Shortest round-trip text of a double in JVM notation; ``None`` stays ``None``."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    if x == 0:
        return sign + "0.0"
    digits, exp10 = _digits(x)
    if 1e-3 <= abs(x) < 1e7:
        if exp10 >= 0:
            whole = digits[: exp10 + 1].ljust(exp10 + 1, "0")
            frac = digits[exp10 + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


@F.pandas_udf(T.StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    # Nulls arrive as NaN here; callers map them back to null JVM-side.
    return values.map(double_text)


def shortest_text(col: Column | str) -> Column:
    """Column form of :func:`double_text`. Null stays null, NaN becomes ``NaN``."""
    c = F.col(col) if isinstance(col, str) else col
    # NaN, infinities and nulls are handled JVM-side; only finite values visit Python.
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("NaN"))
        .otherwise(_double_text_udf(c))
    )
