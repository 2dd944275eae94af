"""Per-booking predictions based on features available at booking time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.records import is_not_deleted, rental_span
from forecourt.functions.spans import Span, timestamp_ntz_literal
from forecourt.models.classifier import Classifier
from forecourt.plans.history import get_first_versions, lead_time
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, load_tables
from forecourt.storage.scratch import materialise

# Valid registration types (booking channels), and the default when there is no training data.
REGISTRATION_TYPES = ("APP", "BROKER", "CALL_CENTER", "COUNTER", "WEB")
DEFAULT_REGISTRATION_TYPE = "APP"

_NUM_HASH_FEATURES = 2**13


def cancellation_risk_model(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Predict each new booking's cancellation ``risk``, to gauge how reliable weekly totals are.

    The model is trained on the dealer group, registration type, lead time and rental length of
    earlier bookings.
    """
    tables = load_tables(spark, source, "reservations", "reservation_short")
    canceled = F.expr("count_if(reservation_status = 'CANCELED') > 0 AS canceled")
    registrations = tables["reservation_short"].groupBy("reservation_id")
    bookings = materialise(
        _build_booking_features(tables["reservations"], settings, canceled).join(
            registrations.agg(F.min("reservation_regist_type").alias("entry")),
            "reservation_id",
            "left",
        )
    )
    feature_cols = ["dealer_group", "lead", "length", "entry"]
    model = _train_classifier(
        bookings.filter("is_past"), "canceled", (False, True), feature_cols
    )
    scored = model.probability(bookings.filter("NOT is_past"), "risk", of=True)
    return scored.select("reservation_id", "canceled", F.round("risk", 6).alias("risk"))


def registration_type_model(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Predict the registration type of new bookings and of bookings with no recorded type.

    Bookings without a type are excluded from the weekly report. The type is inferred from lead
    time, rental length, time of day and payment method.
    """
    tables = load_tables(spark, source, "reservations", "reservation_short", "payment")
    known_types = (
        tables["reservation_short"]
        .filter(
            is_not_deleted()
            & F.col("reservation_regist_type").isin(*REGISTRATION_TYPES)
        )
        .groupBy("reservation_id")
        .agg(F.min("reservation_regist_type").alias("known_type"))
    )
    payment_features = (
        tables["payment"]
        .groupBy("reservation_id")
        .agg(
            F.expr("count(pg_tid) > 0 AS paid_online"),
            F.expr("count_if(reservation_count > 0) > 0 AS in_instalments"),
        )
    )
    bookings = materialise(
        _build_booking_features(tables["reservations"], settings)
        .join(known_types, "reservation_id", "left")
        .join(payment_features, "reservation_id", "left")
    )
    is_train = F.expr("is_past AND known_type IS NOT NULL")
    feature_cols = ["lead", "length", "time_of_day", "paid_online", "in_instalments"]
    model = _train_classifier(
        bookings.filter(is_train), "known_type", REGISTRATION_TYPES, feature_cols
    )
    predictions = model.predict(bookings.filter(~is_train), "predicted_type")
    return predictions.select("reservation_id", "known_type", "predicted_type").fillna(
        {"predicted_type": DEFAULT_REGISTRATION_TYPE}
    )


def _build_booking_features(
    reservations: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Build categorical features and a pre-cutoff flag from each reservation's first version."""
    first_versions = get_first_versions(reservations, *extra_aggs)
    return first_versions.select(
        "reservation_id",
        *(name for name in first_versions.columns if name not in reservations.columns),
        (F.col("created_at") < timestamp_ntz_literal(settings.training_cutoff)).alias(
            "is_past"
        ),
        F.col("group_id").alias("dealer_group"),
        F.expr("hour(created_at) DIV 4 AS time_of_day"),
        _log_duration_bucket(lead_time()).alias("lead"),
        _log_duration_bucket(rental_span()).alias("length"),
    )


def _log_duration_bucket(span: Span) -> Column:
    """Bucket a duration in hours on a log2 scale. Returns null unless the span is ordered."""
    return F.when(span.is_ordered(), F.floor(F.log2(span.hours() + 1)))


def _train_classifier(
    train_df: DataFrame,
    label_col: str,
    label_values: Sequence,
    feature_cols: Sequence[str],
) -> Classifier:
    # Feature hashing needs no vocabulary: missing and unseen categories carry no weight.
    encoder = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    # Without standardisation, regularisation shrinks rare categories more than common ones.
    estimator = LogisticRegression(
        regParam=0.001, standardization=False, maxIter=30, tol=1e-4
    )
    return Classifier.train(
        train_df.select(label_col, *feature_cols),
        label_col,
        label_values,
        encoder,
        estimator,
    )
