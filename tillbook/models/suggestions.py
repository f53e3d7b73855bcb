"""Naive Bayes models that predict a sale's payment method or category from its other columns.

The model is one sparse weight table per feature, fitted with aggregations and applied with joins.
Labels and features, such as the customer ID, can have arbitrarily high cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join, union_all
from tillbook.models.features import age_band, dated_before, log_band
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize

# Scores are fixed-point integers (millionths), so sums do not depend on aggregation order.
_SCORE_SCALE = 10**6


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes classifier with a prior per label and a weight per observed (value, label)."""

    features: Mapping[str, Column]
    priors: DataFrame
    weights: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_column: str,
        features: Mapping[str, Column],
        smoothing: float = 5.0,
    ) -> NaiveBayes:
        """Fit on labelled rows. Each value gets ``smoothing`` pseudo-counts, split by the priors."""
        features = {f"_{name}": value for name, value in features.items()}
        label_counts = materialize(
            df.groupBy(F.col(label_column).alias("label")).count(), "labels"
        )
        share = F.col("count") / (label_counts.agg(F.sum("count")).first()[0] or 1)
        priors = label_counts.select(
            "label", share.alias("share"), _to_fixed_point(F.log(share)).alias("prior")
        )
        evidence = _to_fixed_point(
            F.log1p(F.col("count") / (smoothing * F.col("share")))
        )

        def fit_feature(name: str) -> DataFrame:
            counts = df.groupBy(
                features[name].alias(name), F.col(label_column).alias("label")
            ).count()
            weights = skew_aware_join(counts, priors, "label").withColumn(
                "evidence", evidence
            )
            return materialize(
                weights.select(name, "label", "prior", "evidence"), "weights"
            )

        weight_tables = run_concurrently(
            df.sparkSession, [partial(fit_feature, name) for name in features]
        )
        return cls(features, priors, dict(zip(features, weight_tables)))

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the most likely label (the lowest on ties), or null if the model has no labels.

        Each distinct feature combination is scored once. Values unseen in training contribute no
        evidence. Among labels with no evidence, only the most frequent needs to be scored.
        """
        feature_names = list(self.features)
        featurized = df.withColumns(dict(self.features))
        combinations = featurized.select(*feature_names).distinct()
        combinations = materialize(
            combinations.withColumn("case_id", F.monotonically_increasing_id()), "cases"
        )
        scored = [
            skew_aware_join(combinations, self.weights[n], n, "inner", null_is_key=True)
            for n in feature_names
        ]
        majority_class = self.priors.orderBy(F.desc("prior"), "label").first()
        if majority_class is None:
            return df.withColumn(
                output_column, F.lit(None).cast(self.priors.schema["label"].dataType)
            )
        fallback = {
            "label": majority_class.label,
            "prior": majority_class.prior,
            "evidence": 0,
        }
        scored.append(
            combinations.withColumns(
                {name: F.lit(value) for name, value in fallback.items()}
            )
        )
        best_labels = (
            union_all(scored)
            .groupBy("case_id", "label")
            .agg((F.max("prior") + F.sum("evidence")).alias("score"))
            .groupBy("case_id")
            .agg(
                F.min_by("label", F.struct(-F.col("score"), "label")).alias(
                    output_column
                )
            )
        )
        predictions = materialize(
            combinations.join(best_labels, "case_id").drop("case_id"), "predictions"
        )
        return skew_aware_join(
            featurized, predictions, feature_names, null_is_key=True
        ).select(*df.columns, output_column)


def _to_fixed_point(score: Column) -> Column:
    return F.floor(score * _SCORE_SCALE)


def _fit_and_predict(
    sales: DataFrame, label_column: str, features: Mapping[str, Column], cutoff: date
) -> DataFrame:
    is_training = dated_before(cutoff) & F.col(label_column).isNotNull()
    model = NaiveBayes.fit(sales.filter(is_training), label_column, features)
    return model.predict(sales.filter(~is_training), "predicted_id").select(
        "invoice_id", F.col(label_column).alias("actual_id"), "predicted_id"
    )


def suggest_payment_methods(sales: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled sales before ``cutoff`` and predict the payment method for the rest."""
    features = {
        "customer": F.col("customer_id"),
        "age": age_band(),
        "amount": log_band("quantity * price", 2),
    }
    return _fit_and_predict(sales, "payment_method_id", features, cutoff)


def suggest_categories(sales: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled sales before ``cutoff`` and predict the category for the rest."""
    features = {
        "price_tag": F.col("price"),
        "price": log_band("price", 4),
        "quantity": log_band("quantity", 5),
        "gender": F.col("gender"),
        "age": age_band(),
    }
    return _fit_and_predict(sales, "category_id", features, cutoff)
