"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.customers import customer_totals, dated_purchases
from tillbook.sources.scratch import materialize

_MEASURES = ("recency_days", "num_purchases", "spend")


def segment_customers(
    sales: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM measures and ``segment`` from dated sales with a positive amount.

    Features are log-transformed and standardised so that a few very large accounts don't dominate
    the clustering.
    """
    purchases = dated_purchases(sales).filter("quantity > 0 AND price > 0")
    totals = materialize(customer_totals(purchases), "customers")
    latest_day = totals.agg(F.max(F.unix_date("last_purchase"))).first()[0]
    recency = F.lit(latest_day).cast("int") - F.unix_date("last_purchase")
    customers = totals.withColumn("recency_days", recency).select(
        "customer_id", *_MEASURES
    )
    if latest_day is None:
        return customers.withColumn("segment", F.lit(0))

    log_features = [F.log1p(measure) for measure in _MEASURES]
    moments = customers.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    scaled = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    # The row solver handles fewer distinct points than clusters; the block solver doesn't.
    model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        features_df
    )
    return (
        model.transform(features_df)
        .drop("features")
        .withColumnRenamed("prediction", "segment")
    )
