"""K-means clustering of dealerships by their mix of rental lengths."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.records import RENTAL_LENGTH_BANDS, is_active, rental_span
from forecourt.plans import dimensions
from forecourt.plans.facts import active_version_count_agg, band_version_count_aggs
from forecourt.session import run_concurrently
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, Tables, load_tables
from forecourt.storage.scratch import checkpoint

SHARE_COLUMNS = ("week_share", "month_share", "quarter_share", "longer_share")

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4


def compute_rental_mix(tables: Tables, settings: Settings) -> DataFrame:
    """Compute the share of rentals in each length band for every station with rentals."""
    meets_min_length = rental_span().calendar_days() >= settings.rules.band_starts[0]
    reservation_counts = (
        tables["reservations"]
        .filter(is_active() & meets_min_length)
        .groupBy("reservation_id")
        .agg(active_version_count_agg(), *band_version_count_aggs(settings.rules))
    )
    share_aggs = (
        (F.sum(band_col) / F.sum("versions")).alias(share_col)
        for band_col, share_col in zip(RENTAL_LENGTH_BANDS, SHARE_COLUMNS, strict=True)
    )
    return (
        dimensions.get_assignments(tables)
        .selectExpr("reservation_id", "pickup_station_id AS station_id")
        .distinct()
        .join(reservation_counts, "reservation_id")
        .groupBy("station_id")
        .agg(*share_aggs)
        .join(
            tables["locations"].selectExpr("id AS station_id"),
            "station_id",
            "left_semi",
        )
    )


def dealership_segments(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE, segments: int = 3
) -> DataFrame:
    """Return each dealership's rental mix and ``segment``, for comparison with similar peers.

    Segments are numbered in descending order of their share of short rentals.
    """
    tables = load_tables(spark, source, "reservations", "rental_vehicles", "locations")
    # Centroid initialisation depends on row order, so sort for reproducible results.
    features_df = checkpoint(
        compute_rental_mix(tables, settings)
        .orderBy("station_id")
        .withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    )
    if features_df.isEmpty():
        return features_df.select(
            "station_id", *SHARE_COLUMNS, F.lit(0).alias("segment")
        )

    def fit_kmeans(seed: int) -> KMeansModel:
        # Unlike the default solver, the row solver handles fewer distinct points than clusters.
        return KMeans(k=segments, seed=seed, maxIter=50, solver="row").fit(features_df)

    models = run_concurrently(spark, fit_kmeans, range(_NUM_RESTARTS)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    segment = F.get(F.lit(segment_ids), "prediction").alias("segment")
    return best_model.transform(features_df).select(
        "station_id", *SHARE_COLUMNS, segment
    )
