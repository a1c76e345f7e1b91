"""A small logistic regression model of the fraud label with interpretable coefficients."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit, map_from_arrays

from ledgerflow.functions.values import is_finite, is_type
from ledgerflow.models.convergence import warn_if_max_iterations_reached
from ledgerflow.models.features import empties_sender, log1p_amount
from ledgerflow.operators.versions import get_valid_transactions
from ledgerflow.schemas import BIGINT, DOUBLE, STRING, columns
from ledgerflow.sources.literals import create_empty_df, create_single_row_df
from ledgerflow.workspace import materialize, scratch_folder

WEIGHTS_SCHEMA = columns(feature=STRING, weight=DOUBLE, training_rows=BIGINT)


def fit_fraud_coefficients(
    txns: DataFrame, penalty: float = 0.0005, max_iterations: int = 500
) -> DataFrame:
    """Fit the model and return one row per feature with its weight in log-odds.

    The result is empty unless both classes are present. The weights minimise the mean logistic loss
    plus an L2 term: ``penalty`` times the sum of squared weights, excluding the intercept. Features
    are not standardized, so each weight is on its feature's original scale.
    """
    spark = txns.sparkSession
    features = _build_features()
    input_cols = ("type", "amount", "oldbalanceOrg", "newbalanceOrig", "isFraud")
    examples = get_valid_transactions(
        txns, *input_cols, where=is_finite("amount", "oldbalanceOrg")
    )
    with scratch_folder(spark) as scratch:
        examples = materialize(examples.drop("txn_id"), scratch)
        row_count, fraud_count = examples.agg(count("*"), F.sum("isFraud")).first()
        if not fraud_count or fraud_count == row_count:
            return create_empty_df(spark, WEIGHTS_SCHEMA)
        vector = array_to_vector(
            array(*[value.cast("double") for value in features.values()])
        )
        estimator = LogisticRegression(
            labelCol="isFraud", regParam=2 * penalty, standardization=False, tol=1e-10
        )
        model = estimator.setMaxIter(max_iterations).fit(
            examples.withColumn("features", vector)
        )
    warn_if_max_iterations_reached(
        "fraud weights", model.summary.totalIterations, max_iterations
    )

    weights = {
        "intercept": model.intercept,
        **dict(zip(features, model.coefficients, strict=True)),
    }
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    summary = create_single_row_df(spark, WEIGHTS_SCHEMA, training_rows=row_count)
    return summary.select(
        explode(weight_map).alias("feature", "weight"), "training_rows"
    )


def _build_features() -> dict[str, Column]:
    return {
        "is_transfer": is_type("TRANSFER"),
        "is_cash_out": is_type("CASH_OUT"),
        "log_amount": log1p_amount("amount"),
        "log_balance": log1p_amount("oldbalanceOrg"),
        "emptied": empties_sender(),
    }
