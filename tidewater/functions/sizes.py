"""Readable byte-size labels, computed exactly with integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units in steps of 1024, smallest first.
SIZE_UNITS = ["B", "KiB", "MiB", "GiB", "TiB"]


def human_size(byte_count: Column) -> Column:
    """``0 B``, ``1023 B``, ``1.00 KiB`` ... ``187.24 MiB``.

    Divides by 1024 while the value is at least 1024 and a larger unit exists.
    Bytes print as a whole number; other units with two decimals, rounded to
    nearest with ties to even on the exact quotient.  The divisors are powers
    of two, so shifts and masks on the byte count give the exact quotient and
    remainder with no floating point.
    """
    n = byte_count.cast("bigint")
    label = F.format_string("%d B", n)
    for exponent in range(1, len(SIZE_UNITS)):
        bits = 10 * exponent
        mask = F.lit((1 << bits) - 1)
        half = F.lit(1 << (bits - 1))
        whole = F.shiftright(n, bits)
        scaled = n.bitwiseAND(mask) * F.lit(100)
        hundredths = F.shiftright(scaled, bits)
        rest = scaled.bitwiseAND(mask)
        round_up = (rest > half) | ((rest == half) & (F.pmod(hundredths, F.lit(2)) == 1))
        total = whole * F.lit(100) + hundredths + round_up.cast("bigint")
        text = F.format_string(
            "%d.%02d %s",
            F.floor(total / F.lit(100)).cast("bigint"),
            F.pmod(total, F.lit(100)),
            F.lit(SIZE_UNITS[exponent]),
        )
        label = F.when(n >= F.lit(1 << bits), text).otherwise(label)
    return F.when(n.isNotNull(), label)
