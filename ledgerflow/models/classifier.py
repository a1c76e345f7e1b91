"""Batch fraud model: train on historical data, save the model and score later transactions.

Uses logistic regression, which ranks rare fraud better than Spark's tree models. All features have
low cardinality, so a single aggregation reduces the transactions to weighted feature combinations,
and the training iterations run over those alone.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from ledgerflow.functions.values import HOURS_PER_DAY, is_type
from ledgerflow.models import features
from ledgerflow.models.convergence import warn_if_max_iterations_reached
from ledgerflow.operators.versions import get_valid_transactions
from ledgerflow.workspace import materialize, scratch_folder

TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

_INPUT_COLUMNS = (
    "step",
    "type",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
)


class NoExamplesError(ValueError):
    """Raised when the training data contains no fraud examples."""


def train(examples: DataFrame, model_path: str, max_iterations: int = 500) -> None:
    """Fit the model on valid, labelled transactions and save it. ``model_path`` must not exist."""
    estimator = LogisticRegression(
        labelCol="isFraud",
        weightCol="count",
        regParam=1e-4,
        tol=1e-4,
        maxIter=max_iterations,
    )
    feature_cols = _build_features()
    combinations = (
        examples.withColumns(feature_cols).groupBy("isFraud", *feature_cols).count()
    )
    with scratch_folder(examples.sparkSession) as scratch:
        combinations = materialize(combinations, scratch)
        if combinations.filter(col("isFraud") == 1).isEmpty():
            raise NoExamplesError(
                "A fraud model needs at least one transaction labelled fraud"
            )
        vectors = combinations.withColumn(
            "features", array_to_vector(array(*feature_cols))
        )
        model = estimator.fit(vectors)
    warn_if_max_iterations_reached(
        "fraud model", model.summary.totalIterations, max_iterations
    )
    model.save(model_path)


def score(txns: DataFrame, model_path: str) -> DataFrame:
    """Score valid transactions with the saved model, adding a ``fraud_score`` between 0 and 1."""
    model = LogisticRegressionModel.load(model_path)
    vectors = txns.withColumn(
        "features", array_to_vector(array(*_build_features().values()))
    )
    fraud_score = vector_to_array(col("probability"))[1]
    return model.transform(vectors).select(
        *txns.columns, fraud_score.alias("fraud_score")
    )


def backtest(txns: DataFrame, model_path: str, training_days: int = 20) -> DataFrame:
    """Train on the first ``training_days`` days and score the later transactions.

    Returns ``txn_id``, ``isFraud`` and ``fraud_score``. If the training data contains no fraud, no
    model is saved and every score is 0.
    """
    is_train = col("step") <= training_days * HOURS_PER_DAY
    holdout = get_valid_transactions(txns, *_INPUT_COLUMNS, "isFraud", where=~is_train)
    try:
        train(
            get_valid_transactions(txns, *_INPUT_COLUMNS, "isFraud", where=is_train),
            model_path,
        )
    except NoExamplesError:
        return holdout.select("txn_id", "isFraud", lit(0.0).alias("fraud_score"))
    return score(holdout, model_path).select("txn_id", "isFraud", "fraud_score")


def _build_features() -> dict[str, Column]:
    """Build the features as small integers. Monetary values are bucketed on a log scale."""
    log_amount = features.log1p_amount("amount")
    log_balance = features.log1p_amount("oldbalanceOrg")
    feature_cols = {
        **{f"is_{name.lower()}": is_type(name) for name in TRANSACTION_TYPES},
        "amount_step": 2 * log_amount,
        "share_of_balance_step": 2 * (log_amount - log_balance),
        "empties_sender": features.empties_sender(),
        "takes_exact_balance": features.takes_exact_balance(),
        "transfer_to_empty_account": is_type("TRANSFER")
        & features.recipient_had_zero_balance(),
        "at_night": features.at_night(),
    }
    return {name: feature.cast("int") for name, feature in feature_cols.items()}
