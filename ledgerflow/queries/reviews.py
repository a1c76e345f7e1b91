"""Queries that apply investigator verdicts to fraud labels."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import reviews
from ledgerflow.queries.sql import IS_VALID, LATEST_VERSIONS, MEASURES
from ledgerflow.sources.dataset import read_table, transactions


def reviewed_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud using the latest verdicts, with counts of labels added and withdrawn."""
    verdicts = read_table(spark, data_dir, "label_reviews")
    return reviews.summarize_reviewed_transactions(
        transactions(spark, data_dir), verdicts
    )


REVIEWED_FRAUD_SUMMARY_SQL = f"""
    SELECT type, {MEASURES},
        count(*) FILTER (isFraud = 1 AND delivered_label IS DISTINCT FROM 1) AS frauds_added,
        count(*) FILTER (isFraud = 0 AND delivered_label = 1) AS frauds_withdrawn
    FROM (
        SELECT t.isFraud AS delivered_label, t.* REPLACE (coalesce((
            SELECT arg_max(r.isFraud, r.load_no) FROM label_reviews r
            WHERE r.txn_id = t.txn_id AND r.isFraud IN (0, 1)
        ), t.isFraud) AS isFraud)
        FROM {LATEST_VERSIONS} t
    )
    WHERE {IS_VALID} GROUP BY type
"""


def review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verdicts per load that confirmed, added or withdrew a label, or were unusable."""
    verdicts = read_table(spark, data_dir, "label_reviews")
    return reviews.count_review_outcomes_by_load(
        transactions(spark, data_dir), verdicts
    )


REVIEW_OUTCOMES_SQL = """
    SELECT load_no, count(*) AS verdicts,
        count(*) FILTER (verdict IS NULL) AS unusable,
        count(verdict) FILTER (last_label IS NULL) AS unmatched,
        count(last_label) FILTER (verdict = coalesce(last_verdict, last_label)) AS confirmed,
        count(last_label) FILTER (verdict > coalesce(last_verdict, last_label)) AS added,
        count(last_label) FILTER (verdict < coalesce(last_verdict, last_label)) AS withdrawn,
        count(*) FILTER (verdict <> last_verdict) AS reversals
    FROM (
        SELECT load_no, CASE WHEN isFraud IN (0, 1) THEN isFraud END AS verdict,
            (
                SELECT arg_max(coalesce(t.isFraud = 1, false)::INT, t.load_no) FROM wallet_txns t
                WHERE t.txn_id = r.txn_id AND t.load_no <= r.load_no
            ) AS last_label,
            (
                SELECT arg_max(e.isFraud, e.load_no) FROM label_reviews e
                WHERE e.txn_id = r.txn_id AND e.load_no < r.load_no AND e.isFraud IN (0, 1)
            ) AS last_verdict
        FROM (SELECT DISTINCT * FROM label_reviews) r
    )
    GROUP BY load_no
"""
