"""Human-readable number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary size units, in increasing powers of 1,024.
SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB")


def round_half_even(sql_expr: str, decimals: int) -> str:
    """Build SQL that rounds a double by scaling, so results are identical on every platform."""
    return f"rint(({sql_expr}) * 1e{decimals}) / 1e{decimals}"


def bytes_to_unit(size_bytes: Column, unit: str) -> Column:
    """Convert a byte count to one of ``SIZE_UNITS``, rounded half up to two decimal places.

    Integer division keeps counts above 2**53 exact.
    """
    divisor = 1024 ** SIZE_UNITS.index(unit)
    scaled = size_bytes.cast("decimal(20,0)") * 100 + divisor // 2
    return ((scaled - scaled % divisor) / divisor / 100).cast("decimal(22,2)")


def readable_size(size_bytes: Column) -> Column:
    """Format a byte count in the largest binary unit not exceeding it, such as ``3.50 MiB``."""
    label = F.concat(bytes_to_unit(size_bytes, "B"), F.lit(" B"))
    for power, unit in enumerate(SIZE_UNITS[1:], start=1):
        unit_label = F.concat(bytes_to_unit(size_bytes, unit), F.lit(f" {unit}"))
        label = F.when(size_bytes >= 1024**power, unit_label).otherwise(label)
    return label
