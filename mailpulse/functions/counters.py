"""Reading the opens and clicks counters, which arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
_PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def counter_value(text: Column) -> Column:
    """The number a counter spells (``3``, ``2.0``), else 0.0.

    NULL, empty, ``n/a``, ``-`` and ``NaN`` all read as zero.
    """
    t = F.btrim(text.cast("string"))
    return F.when(t.rlike(_PLAIN_NUMBER), t.cast("double")).otherwise(F.lit(0.0))
