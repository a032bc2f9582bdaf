"""Predict the cause of a reconciliation break, using earlier analyst reviews as labels.

Each transfer has boolean features derived from the gateway, ledger and bank feeds. A decision tree is trained on
label counts per feature combination, so training cost does not grow with data volume, the model does not depend on
partitioning, and analysts can interpret its rules.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from tallyhouse.config import CREDIT, CREDITED, DEBIT, RECHARGE, TRAINING_CUTOFF
from tallyhouse.functions.times import day_of, moment, to_ticks
from tallyhouse.matching.cross_day import MAX_DAYS_LATE
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources.feeds import (
    bank_credits,
    filter_entries_by_comment,
    filter_not_null,
    read_bank,
    read_gateway,
    read_ledger,
    read_reviews,
)

EVIDENCE_EXPRS = {
    "bank_missing": "bank_credits = 0 AND NOT may_still_settle",
    "bank_late": "settled_on > date(time) OR may_still_settle",
    "bank_short": "bank_amount < amount",
    "bank_over": "bank_amount > amount",
    "debited_back": "bank_debits > 0",
    "withdrawn_by_gateway": "withdrawals > 0",
    "notified_again": "notifications > 1",
    "shares_request": "request_transfers > 1",
    "ledger_missing": "ledger_amount IS NULL",
    "ledger_short": "ledger_amount < request_amount",
    "ledger_over": "ledger_amount > request_amount",
    "stray_credit_fits_transfer": "bank_credits = 0 AND stray_of_amount",
    "stray_credit_fits_request": "bank_credits = 0 AND request_transfers > 1 AND stray_of_request_amount",
}
_TRANSFER_KEY = "transfer_unique_no"
_TIME_TOLERANCE = timedelta(minutes=10)
_TREE_DEPTH = 7


def _summarise_transfers(gateway: DataFrame, bank: DataFrame) -> DataFrame:
    """Aggregate gateway and bank records into one row per credited transfer."""
    combined = union_by_name(
        gateway, bank.withColumnsRenamed({"rrn_num": _TRANSFER_KEY, "amount": "posted"})
    )
    credited_filter = f"FILTER (WHERE status = '{CREDITED}')"
    bank_credit_filter = f"FILTER (WHERE drcr_flag = '{CREDIT}')"
    agg_exprs = (
        f"count(*) {credited_filter} AS notifications",
        f"min(request_id) {credited_filter} AS request_id",
        f"min(client_id) {credited_filter} AS client_id",
        f"min(transfer_timestamp) {credited_filter} AS time",
        f"max(transfer_amt) {credited_filter} AS amount",
        "count_if(status IN ('FAILED', 'RETURNED')) AS withdrawals",
        f"count(*) {bank_credit_filter} AS bank_credits",
        f"sum(posted) {bank_credit_filter} AS bank_amount",
        f"min(value_date) {bank_credit_filter} AS settled_on",
        f"count_if(drcr_flag = '{DEBIT}') AS bank_debits",
    )
    return (
        filter_not_null(combined, _TRANSFER_KEY)
        .groupBy(_TRANSFER_KEY)
        .agg(*map(expr, agg_exprs))
        .where("notifications > 0")
    )


def build_evidence_features(
    gateway: DataFrame, ledger: DataFrame, bank: DataFrame
) -> DataFrame:
    """Return one row per credited transfer, with a boolean column for each feature in `EVIDENCE_EXPRS`.

    The `stray_*` columns flag an unmatched credit for the same retailer and amount at about the same time. A recent
    transfer with neither its own credit nor such a candidate counts as late rather than missing, because the bank
    feed does not yet cover its full settlement window.
    """
    transfers = materialize(_summarise_transfers(gateway, bank))
    recharges = filter_entries_by_comment(ledger, RECHARGE).selectExpr(
        "unique_identification_no AS request_id", "amount_transferred"
    )
    requests = (
        union_by_name(transfers, recharges)
        .groupBy("request_id")
        .agg(
            count(_TRANSFER_KEY).alias("request_transfers"),
            F.sum("amount").alias("request_amount"),
            F.sum("amount_transferred").alias("ledger_amount"),
        )
    )
    credits = bank_credits(bank).selectExpr(
        f"rrn_num AS {_TRANSFER_KEY}", "aggent_id", "amount", "transaction_date"
    )
    time_bucket = to_ticks("transaction_date", _TIME_TOLERANCE)
    unmatched_credits = (
        skew_join(
            credits.distinct(), transfers.select(_TRANSFER_KEY), [_TRANSFER_KEY], "anti"
        )
        .select(
            "aggent_id",
            explode(sequence(time_bucket - 1, time_bucket + 1)),
            "amount",
            lit(True),
        )
        .distinct()
    )

    enriched = skew_join(transfers, requests, ["request_id"], "left").withColumn(
        "slot", to_ticks("time", _TIME_TOLERANCE)
    )
    for amount_col in ("amount", "request_amount"):
        join_keys = ["client_id", "slot", amount_col]
        enriched = skew_join(
            enriched,
            unmatched_credits.toDF(*join_keys, f"stray_of_{amount_col}"),
            join_keys,
            "left",
        )
    is_recent = (
        date_add(day_of("time"), MAX_DAYS_LATE) > bank.agg(F.max("value_date")).scalar()
    )
    has_no_candidate_credit = expr(
        "bank_credits = 0 AND stray_of_amount IS NULL AND stray_of_request_amount IS NULL"
    )
    enriched = enriched.withColumn(
        "may_still_settle", (is_recent & has_no_candidate_credit).eqNullSafe(True)
    )
    return enriched.selectExpr(
        _TRANSFER_KEY,
        *(
            f"({condition}) IS TRUE AS {name}"
            for name, condition in EVIDENCE_EXPRS.items()
        ),
    )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `cause` for each reviewed transfer."""
    latest_cause = F.max(struct("reviewed_at", "review_id", "cause"))["cause"].alias(
        "cause"
    )
    return (
        filter_not_null(reviews, _TRANSFER_KEY, "cause")
        .groupBy(_TRANSFER_KEY)
        .agg(latest_cause)
    )


def predict_causes(evidence_features: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict the most likely cause for each unlabelled transfer. The prediction is null only without training data."""
    dataset = materialize(evidence_features.join(labels, _TRANSFER_KEY, "left"))
    features = array_to_vector(array(*EVIDENCE_EXPRS).cast("array<double>")).alias(
        "features"
    )
    unlabelled = dataset.where("cause IS NULL").select(_TRANSFER_KEY, features)
    training_counts = materialize(
        filter_not_null(dataset, "cause").groupBy(*EVIDENCE_EXPRS, "cause").count()
    )
    causes = sorted(
        row.cause for row in training_counts.select("cause").distinct().collect()
    )
    if not causes:
        return unlabelled.selectExpr(
            _TRANSFER_KEY,
            "string(NULL) AS predicted_cause",
            "double(NULL) AS confidence",
        )

    label = (array_position(lit(causes), col("cause")) - 1).alias("label")
    tree = DecisionTreeClassifier(
        weightCol="count", maxDepth=_TREE_DEPTH, impurity="entropy", seed=0
    )
    return (
        tree.fit(training_counts.select(features, label, "count"))
        .transform(unlabelled)
        .select(
            _TRANSFER_KEY,
            lit(causes)[col("prediction").cast("int")].alias("predicted_cause"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )
    )


def break_cause_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the reviews before `cutoff` and predict a cause for every credited transfer they do not label."""
    evidence_features = build_evidence_features(
        read_gateway(spark, data_dir),
        read_ledger(spark, data_dir),
        read_bank(spark, data_dir),
    )
    training_reviews = read_reviews(spark, data_dir).where(
        col("reviewed_at") < moment(cutoff)
    )
    return predict_causes(evidence_features, get_latest_labels(training_reviews))
