"""Window specifications shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import col


def preceding_rows_window(*partition_cols: str, by: Sequence[str]) -> WindowSpec:
    """Return a window over the partition's rows before the current row, ordered by ``by``."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def preceding_loads_window(*partition_cols: str) -> WindowSpec:
    """Return a window over partition rows with a lower ``load_no``. Use on totals, not raw rows."""
    window = Window.partitionBy(*partition_cols).orderBy(col("load_no").cast("bigint"))
    return window.rangeBetween(Window.unboundedPreceding, -1)
