"""Segment customers by clustering their borrowing behaviour, as an alternative to fixed tiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import start_of_day, full_days_between
from duebook.sources.schemas import BIGINT, Table
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse

MODEL_KEY = "model/borrower_segments"
SEGMENTS = Table(
    "borrower_segments",
    dict.fromkeys(["nro_cliente", "loans", "amount", "idle_days", "segment"], BIGINT),
    key=("nro_cliente",),
)


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the three features, and cluster centres in the standardised feature space."""

    means: Sequence[float]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]] = ((0.0, 0.0, 0.0),)

    @classmethod
    def saved_in(cls, warehouse: Warehouse) -> Segmentation:
        """Load the most recently saved model from the warehouse journal."""
        return cls(**warehouse.journal[MODEL_KEY])

    def point(self) -> list[Column]:
        """Return expressions for a borrower's three standardised features."""
        return [
            (feature - mean) * scale
            for feature, mean, scale in zip(_build_features(), self.means, self.scales)
        ]

    def place(self, borrowers_df: DataFrame) -> DataFrame:
        """Assign each borrower the `segment` with the nearest centre. Also works for borrowers not seen in training."""
        scaled_features = self.point()
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centre))
                for centre in self.centres
            )
        )
        return borrowers_df.withColumn(
            "segment", F.array_position(distances, F.array_min(distances)) - 1
        )


def summarise_borrowers(sources: Sources, as_of: date) -> DataFrame:
    """Return one row per borrower with the number of `loans`, total `amount` and `idle_days` since the latest loan."""
    granted_at = F.col("fecha_otorga_cred")
    as_of_ts = start_of_day(as_of)
    return (
        sources.loans.filter((F.col("monto_solicitado") > 0) & (granted_at < as_of_ts))
        .groupBy("nro_cliente")
        .agg(
            F.count("*").alias("loans"),
            F.sum("monto_solicitado").alias("amount"),
            full_days_between(F.max(granted_at), as_of_ts).alias("idle_days"),
        )
        .join(sources.customers, "nro_cliente", "left_semi")
    )


def fit_segmentation(
    borrowers_df: DataFrame, num_segments: int, seed: int
) -> Segmentation:
    """Standardise the features and fit k-means. Constant features are scaled to 0."""
    feature_stats = borrowers_df.agg(
        *(
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in _build_features()
        )
    ).first()
    base_model = Segmentation(
        means=[mean or 0.0 for mean, _, _ in feature_stats],
        scales=[
            1 / stddev if has_variance else 0.0
            for _, stddev, has_variance in feature_stats
        ],
    )
    if not any(base_model.scales):
        return base_model
    features_df = borrowers_df.select(
        array_to_vector(F.array(*base_model.point())).alias("features")
    )
    kmeans_model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(
        features_df
    )
    return replace(
        base_model,
        centres=sorted(centre.tolist() for centre in kmeans_model.clusterCenters()),
    )


def borrower_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster borrowers by loan recency, frequency and monetary value (RFM), and publish each borrower's segment."""
    warehouse = Warehouse(spark, output)
    with scratch_scope(spark):
        borrowers_df = materialize(
            summarise_borrowers(Sources.of(spark, source), as_of), "borrowers"
        )
        with warehouse.release() as release:
            release.record(
                MODEL_KEY, asdict(fit_segmentation(borrowers_df, segments, seed))
            )
        return warehouse.publish(
            SEGMENTS, Segmentation.saved_in(warehouse).place(borrowers_df)
        )


def _build_features() -> list[Column]:
    return [F.log("loans"), F.log("amount"), F.col("idle_days").cast("double")]
