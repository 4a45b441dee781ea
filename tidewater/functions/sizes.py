"""Human-readable byte sizes in binary units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary units from bytes upward; each step is a factor of 1024.
UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def readable_size(num_bytes: Column) -> Column:
    """Render bytes with two decimals in the largest unit keeping the number >= 1."""
    b = num_bytes.cast("double")
    expr = None
    for power in range(len(UNITS) - 1, 0, -1):
        scale = float(1024**power)
        text = F.concat(F.format_string("%.2f", b / scale), F.lit(" " + UNITS[power]))
        expr = F.when(b >= scale, text) if expr is None else expr.when(b >= scale, text)
    plain = F.concat(F.format_string("%.2f", b), F.lit(" B"))
    return F.when(num_bytes.isNull(), None).otherwise(expr.otherwise(plain))
