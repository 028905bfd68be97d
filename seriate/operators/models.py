"""Two small count-based models, each fitted with a single aggregation over the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    when,
)

from seriate.sources.folders import materialize


@dataclass(frozen=True)
class Effect:
    """An additive correction per value of `features`, shrunk by half at `prior_rows` examples."""

    features: Sequence[str]
    prior_rows: float


@dataclass(frozen=True)
class RateModel:
    """Predicts a binary label's probability as the base rate plus a smoothed correction per effect.

    Each effect is fitted to the residuals of the preceding effects. Values not seen in training
    get no correction, and null is treated as its own category.
    """

    overall: float
    corrections: Sequence[DataFrame]

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, effects: Sequence[Effect]
    ) -> RateModel:
        features = list(
            dict.fromkeys(name for effect in effects for name in effect.features)
        )
        stats = materialize(
            train_df.groupBy(*features).agg(
                count("*").alias("n"), F.sum(label_col).alias("hits")
            )
        )
        rate = stats.agg(F.sum("hits") / F.sum("n")).first()[0]
        base_rate = 0.5 if rate is None else rate
        stats = stats.withColumn("residual", col("hits") - base_rate * col("n"))
        corrections = []
        for effect in effects:
            window = Window.partitionBy(*effect.features)
            shift = F.sum("residual").over(window) / (
                F.sum("n").over(window) + effect.prior_rows
            )
            stats = stats.withColumn("_shift", shift)
            corrections.append(
                stats.select(struct(*effect.features).alias("_case"), "_shift")
            )
            stats = stats.withColumn(
                "residual", col("residual") - col("_shift") * col("n")
            )
        return cls(
            base_rate,
            [correction.dropDuplicates(["_case"]) for correction in corrections],
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        df = df.withColumn(output_col, lit(self.overall))
        for correction in self.corrections:
            df = (
                df.withColumn(
                    "_case", struct(*correction.schema["_case"].dataType.names)
                )
                .join(correction, "_case", "left")
                .withColumn(output_col, col(output_col) + coalesce("_shift", lit(0.0)))
                .drop("_case", "_shift")
            )
        return df.withColumn(
            output_col, least(greatest(output_col, lit(0.0)), lit(1.0))
        )


@dataclass(frozen=True)
class SuccessorModel:
    """A backoff n-gram model that predicts `following` from the symbols `current` and `previous`.

    The prediction for a symbol pair overrides the one for `current` alone only if it did better in
    training by more than `min_sigmas` standard deviations, which avoids overfitting to rare pairs.
    """

    commonest: str | None
    by_symbol: DataFrame
    by_pair: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, min_sigmas: float = 2.0) -> SuccessorModel:
        counts = materialize(
            train_df.groupBy("current", "previous", "following").count()
        )
        most_frequent = min_by("following", struct(-col("count"), "following"))

        def get_top_successor(*context_cols: str) -> DataFrame:
            totals = counts.groupBy(*context_cols, "following").agg(
                F.sum("count").alias("count")
            )
            return totals.groupBy(*context_cols).agg(
                most_frequent.alias("simple_guess")
            )

        by_symbol = get_top_successor("current")
        baseline_count = F.sum(
            when(col("following") == col("simple_guess"), col("count"))
        )
        pair_hits = F.max("count")
        baseline_hits = coalesce(baseline_count, lit(0))
        is_significant = pair_hits - baseline_hits > min_sigmas * sqrt(
            pair_hits + baseline_hits
        )
        by_pair = (
            counts.join(by_symbol, "current")
            .groupBy(struct("current", "previous").alias("_pair"))
            .agg(when(is_significant, most_frequent).alias("pair_guess"))
        )
        return cls(get_top_successor().first()[0], by_symbol, by_pair)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return (
            df.withColumn("_pair", struct("current", "previous"))
            .join(self.by_pair, "_pair", "left")
            .join(self.by_symbol, "current", "left")
            .withColumn(
                output_col, coalesce("pair_guess", "simple_guess", lit(self.commonest))
            )
            .drop("_pair", "pair_guess", "simple_guess")
        )
