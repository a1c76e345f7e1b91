"""K-means segmentation of senders by transaction volume and usage pattern."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, log10

from ledgerflow.functions.values import is_finite, is_type
from ledgerflow.models.convergence import warn_if_max_iterations_reached
from ledgerflow.operators.versions import get_valid_transactions
from ledgerflow.workspace import materialize

log = logging.getLogger(__name__)

_KMEANS_RESTARTS = 5


def build_sender_features(txns: DataFrame) -> DataFrame:
    """Build four similarly scaled features per sender: activity, mean amount, two type shares."""
    sent = get_valid_transactions(
        txns, "nameOrig", "type", "amount", where=is_finite("amount")
    )
    return (
        sent.dropna(subset="nameOrig")
        .groupBy("nameOrig")
        .agg(
            log10(1 + count("*")).alias("log_count"),
            log10(1 + avg("amount")).alias("log_mean_amount"),
            avg(is_type("PAYMENT").cast("int")).alias("payment_share"),
            avg(is_type("TRANSFER").cast("int")).alias("transfer_share"),
        )
    )


def segment_senders(
    txns: DataFrame, segments: int = 5, max_iterations: int = 200
) -> DataFrame:
    """Return each sender's features and its k-means ``segment``.

    Segments are numbered from 0 in ascending order of activity, so that runs are comparable.
    """
    senders = materialize(build_sender_features(txns))
    if senders.isEmpty():
        return senders.withColumn("segment", lit(0))
    vectors = VectorAssembler(
        inputCols=senders.columns[1:], outputCol="features"
    ).transform(senders)

    estimator = KMeans(
        k=segments,
        # Each initialization step finds at least one new centroid, even with many identical senders.
        initSteps=segments,
        # The block solver fails if there are fewer distinct senders than segments.
        solver="row",
        maxIter=max_iterations,
        tol=1e-3,
    )
    for seed in range(_KMEANS_RESTARTS):
        model = estimator.setSeed(seed).fit(vectors)
        if all(model.summary.clusterSizes):
            break
    else:
        log.warning(
            "Some of the %d segments are empty after %d attempts",
            segments,
            _KMEANS_RESTARTS,
        )
    warn_if_max_iterations_reached("segments", model.summary.numIter, max_iterations)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return model.transform(vectors).select(*senders.columns, segment)
