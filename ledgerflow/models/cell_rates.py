"""Online fraud model based on smoothed fraud rates per cell (combination of feature values).

The model state consists only of row and fraud counts per cell. Training on a load adds its counts,
so updates are exact, take a single pass and never reprocess earlier rows.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, least, lit, when, zeroifnull

from ledgerflow.functions.windows import preceding_loads_window
from ledgerflow.models import features
from ledgerflow.schemas import BIGINT, INT, STRING, columns

# Cell hierarchy: each level subdivides the previous level's cells by additional features.
LEVELS = (("type_key",), ("exact_balance", "empty_recipient"), ("night", "size"))
CELL_SCHEMA = columns(
    type_key=columns(type=STRING),
    exact_balance=INT,
    empty_recipient=INT,
    night=INT,
    size=INT,
)
CELL_COUNTS_SCHEMA = columns(CELL_SCHEMA, load_no=INT, rows=BIGINT, frauds=BIGINT)

# Smoothing strength: at this row count, a cell's own rate and its parent's have equal weight.
_PRIOR_ROWS = 20


def build_cell_features() -> list[Column]:
    """Build the ``CELL_SCHEMA`` columns for valid transactions. All but the type are bounded."""
    feature_cols = {
        "type_key": features.type_key(),
        "exact_balance": features.takes_exact_balance(),
        "empty_recipient": features.recipient_had_zero_balance(),
        "night": features.at_night(),
        "size": least(features.log1p_amount("amount") / 1.5, lit(12)),
    }
    return [
        feature_cols[field.name].cast(field.dataType).alias(field.name)
        for field in CELL_SCHEMA
    ]


def add_examples(counts: DataFrame, examples: DataFrame) -> DataFrame:
    """Update the model's counts with ``examples`` (cell columns, ``load_no`` and ``label``).

    New loads are counted separately so that each can be scored from earlier loads. The latest
    existing load also stays separate, as more of its rows may arrive. Older loads are compacted
    under a null ``load_no``, which sorts first, so the state does not grow over time.
    """
    latest_load = counts.agg(F.max("load_no")).scalar()
    history = counts.withColumn(
        "load_no", when(col("load_no") == latest_load, col("load_no"))
    )
    new_counts = examples.withColumns(
        {"rows": col("label").isNotNull().cast("int"), "frauds": zeroifnull("label")}
    )
    return (
        history.unionByName(new_counts.select(*CELL_COUNTS_SCHEMA.names))
        .groupBy(*CELL_SCHEMA.names, "load_no")
        .agg(F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds"))
    )


def score_from_earlier_loads(counts: DataFrame) -> DataFrame:
    """Compute ``fraud_score`` for each load and cell in ``counts``, using only earlier loads.

    Sparse cells are smoothed towards their parent cell's rate. The first load has no training data
    and is not scored.
    """

    def smooth_rate(parent_rate: Column, *cell_keys: str) -> Column:
        window = preceding_loads_window(*cell_keys)
        rows, frauds = (
            zeroifnull(F.sum(name).over(window)) for name in ("rows", "frauds")
        )
        return (frauds + _PRIOR_ROWS * parent_rate) / (rows + _PRIOR_ROWS)

    loads = (
        counts.groupBy("load_no")
        .sum("rows", "frauds")
        .toDF("load_no", "rows", "frauds")
    )
    overall_rate = when(
        count("*").over(preceding_loads_window()) > 0, smooth_rate(lit(0.0))
    )
    # Small enough to broadcast: one row per load in the batch.
    loads = broadcast(loads.select("load_no", overall_rate.alias("overall")).dropna())
    rate = col("overall")
    for cell_keys in accumulate(LEVELS):
        rate = smooth_rate(rate, *cell_keys)
    scored = counts.join(loads, "load_no", "left").withColumn("fraud_score", rate)
    return scored.select("load_no", *CELL_SCHEMA.names, "fraud_score").dropna(
        subset="fraud_score"
    )
