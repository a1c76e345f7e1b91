"""Unsupervised anomaly scoring of transactions relative to their transaction type.

Implements the histogram-based outlier score (Goldstein and Dengel, 2012). Each feature is split
into a fixed number of bins, and transactions in rarer bins score higher. Fitting is one count
aggregation and scoring is one lookup join. Each score includes its top contributing feature.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from ledgerflow.functions.values import (
    HOURS_PER_DAY,
    is_finite,
    is_merchant,
    recipient_balance_delta,
    sender_balance_delta,
)
from ledgerflow.models.features import log1p_amount, takes_exact_balance, type_key
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.versions import get_valid_transactions
from ledgerflow.workspace import materialize

_BINS = 32
_SPECIAL_BIN = _BINS - 1
_MIN_SENDER_HISTORY = 3


def score_anomalies(txns_df: DataFrame) -> DataFrame:
    """Return every valid transaction with its ``anomaly_score`` and ``main_reason``.

    The score sums, over all features, the log ratio of the most frequent bin's count to the count
    of the transaction's bin, within its type. It is 0 for an entirely typical transaction.
    """
    txn_features = _build_transaction_features()
    detail_cols = ("step", "type", "amount")
    valid_df = get_valid_transactions(
        txns_df.withColumns(txn_features), *detail_cols, "nameOrig", *txn_features
    )
    binned_df = _with_sender_amount_deviation(materialize(valid_df)).withColumn(
        "type_key", type_key()
    )
    feature_cols = [*txn_features, "amount_for_sender"]
    cells = {name: col(name) + index * _BINS for index, name in enumerate(feature_cols)}

    model_df = materialize(_compute_cell_surprisal(binned_df, list(cells.values())))
    scores = {name: col("surprise")[cell] for name, cell in cells.items()}
    scores["type"] = log(lit(model_df.agg(F.max("rows")).first()[0]) / col("rows"))
    max_score = greatest(*scores.values())
    reasons = [when(score == col("strongest"), name) for name, score in scores.items()]
    main_reason = when(col("strongest") > 0, coalesce(*reasons)).otherwise("none")
    return (
        lookup_join(binned_df, model_df, "type_key")
        .withColumns({"anomaly_score": sum(scores.values()), "strongest": max_score})
        .select(
            "txn_id", *detail_cols, "anomaly_score", main_reason.alias("main_reason")
        )
    )


def _build_transaction_features() -> dict[str, Column]:
    """Build a bin expression for each feature that depends only on the transaction itself."""
    amount = col("amount")
    balance_share = least(try_divide(amount, "oldbalanceOrg"), lit(1.0))

    def is_mismatch(balance_delta: Column) -> Column:
        return (F.abs(F.abs(balance_delta) - amount) > 0.005).cast("int")

    recipient_mismatch = when(
        ~is_merchant("nameDest"), is_mismatch(recipient_balance_delta())
    ).otherwise(0)
    feature_values = {
        "amount_for_type": log1p(amount),
        "share_of_balance": when(~takes_exact_balance(), 4 * balance_share),
        "recipient_balance": log1p("oldbalanceDest") / 2,
        "hour": pmod("step", lit(HOURS_PER_DAY)) / 2,
        "balance_mismatch": is_mismatch(sender_balance_delta())
        + 2 * recipient_mismatch,
    }
    return {name: _to_bin(value) for name, value in feature_values.items()}


def _with_sender_amount_deviation(txns_df: DataFrame) -> DataFrame:
    """Add the binned excess of the log amount over the mean of the sender's other log amounts."""
    log_amount = log1p_amount("amount")
    sender_stats_df = (
        txns_df.groupBy("nameOrig")
        .agg(count("*").alias("sent"), F.sum(log_amount).alias("log_amounts"))
        .filter(col("sent") > _MIN_SENDER_HISTORY)
    )
    leave_one_out_mean = (col("log_amounts") - log_amount) / (col("sent") - 1)
    joined_df = lookup_join(txns_df, materialize(sender_stats_df), "nameOrig", "left")
    return joined_df.withColumn(
        "amount_for_sender", _to_bin(log_amount - leave_one_out_mean)
    )


def _to_bin(value: Column) -> Column:
    """Clamp and truncate a value to a bin index. Null and non-finite values share a special bin."""
    clamped = greatest(least(value, lit(_SPECIAL_BIN - 1)), lit(0))
    return when(is_finite(value), clamped.cast("int")).otherwise(_SPECIAL_BIN)


def _compute_cell_surprisal(binned_df: DataFrame, cells: list[Column]) -> DataFrame:
    """Return each type's array of cell surprisals (``surprise``) and summed counts (``rows``)."""
    feature_window = Window.partitionBy("type_key", floor(col("cell") / _BINS))
    type_stats_df = (
        binned_df.select("type_key", explode(array(*cells)).alias("cell"))
        .groupBy("type_key", "cell")
        .count()
        .withColumn("rarity", log(F.max("count").over(feature_window) / col("count")))
        .groupBy("type_key")
        .agg(
            map_from_entries(collect_list(struct("cell", "rarity"))).alias("rarities"),
            F.sum("count").alias("rows"),
        )
    )
    all_cells = sequence(lit(0), lit(len(cells) * _BINS - 1))
    return type_stats_df.select(
        "type_key",
        transform(all_cells, lambda cell: try_element_at("rarities", cell)).alias(
            "surprise"
        ),
        "rows",
    )
