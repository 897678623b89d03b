"""Weight estimation from a record's price, commodity code, country and year.

The model is additive in log price per kilogram: a per-code median, a country effect and a per-code
yearly trend. The first term alone is the baseline. The other two are fitted to clipped residuals,
since some weights are off by a factor of a thousand, and are shrunk towards zero when few records
support them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradesift.models.holdout import TEST, assign_fold, assign_train_test_split
from tradesift.operators.filters import (
    drop_subtotals,
    filter_valid_year,
    is_valid_year,
    require,
    filter_positive,
)
from tradesift.operators.lookup import Lookup
from tradesift.operators.quantiles import exact_quantiles
from tradesift.operators.tidying import normalize_columns
from tradesift.schema import FIELDS
from tradesift.sources.folders import join_path
from tradesift.sources.scratch import stage_as_parquet

IMPUTE = "impute"

# Sentinel key for the global median, which is the fallback for a missing or unseen code.
_ANY_CODE = ""

_MAX_RESIDUAL = 1.0
_MAX_YEARS_FROM_MEAN = 15.0

# Shrinkage halves a term at this record count (country) or sum of squared year offsets (trend).
_COUNTRY_PRIOR = 10
_TREND_PRIOR = 500

# Clipping log values to this magnitude keeps their exponential a finite, positive double.
_MAX_LOG = 700.0


def build_weight_examples(records: DataFrame) -> DataFrame:
    """Return positively priced detail rows with ``weight`` (null unless positive) and ``usage``."""
    priced_df = filter_positive(
        drop_subtotals(normalize_columns(records, "record_id", *FIELDS)), "price"
    )
    weight = F.when(F.col("weight") > 0, F.col("weight")).alias("weight")
    input_cols = ["record_id", "commodity_code", "country", "year", "price"]
    return assign_train_test_split(
        stage_as_parquet(priced_df.select(*input_cols, weight, assign_fold(FIELDS))),
        "weight",
        IMPUTE,
    )


@dataclass(frozen=True)
class WeightModel:
    """Per-code and per-country coefficients, stored as tables because they grow with the data."""

    codes: Lookup
    countries: Lookup

    @classmethod
    def fit(cls, train_df: DataFrame) -> "WeightModel":
        """Fit the terms sequentially on records with a positive price and weight."""
        code = F.col("commodity_code")
        residual = F.col("residual")
        unit_values = train_df.select(
            F.explode(F.array(code, F.lit(_ANY_CODE))).alias("commodity_code"),
            (F.col("price") / F.col("weight")).alias("unit_value"),
        )
        medians = exact_quantiles(
            unit_values, ["commodity_code"], "unit_value", {"median": 0.5}
        )
        log_median = _clip(F.coalesce(F.log("median"), F.lit(-_MAX_LOG)), _MAX_LOG)
        medians = _build_code_lookup(
            medians.select(code, log_median.alias("level"), F.col("n").alias("of_code"))
        )

        stage_residual = F.log("price") - F.log("weight") - F.col("level")
        residuals_df = medians.join(train_df).withColumn(
            "residual", _clip(stage_residual, _MAX_RESIDUAL)
        )
        country_effect = F.sum(residual) / (F.count("*") + _COUNTRY_PRIOR)
        country_aggs = country_effect.alias("markup"), F.count("*").alias("of_country")
        countries = _build_country_lookup(
            require(residuals_df, "country").groupBy("country").agg(*country_aggs)
        )

        stage_residual = residual - F.coalesce("markup", F.lit(0.0))
        n = F.col("n")
        year_offset = _years_from_mean()
        code_window = Window.partitionBy(code)
        mean_year = F.sum(n * F.col("year")).over(code_window) / F.sum(n).over(
            code_window
        )
        slope = F.sum(year_offset * F.col("rest")) / (
            F.sum(n * year_offset * year_offset) + _TREND_PRIOR
        )
        trends = (
            filter_valid_year(countries.join(residuals_df, "left"))
            .groupBy(code, "year")
            .agg(F.count("*").alias("n"), F.sum(stage_residual).alias("rest"))
            .withColumn("mean_year", mean_year)
            .groupBy(code, "mean_year")
            .agg(slope.alias("slope"))
        )
        return cls(
            _build_code_lookup(medians.table.join(trends, "commodity_code", "left")),
            countries,
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``predicted_weight`` and ``baseline_weight`` to normalized, positively priced rows."""
        fallback = self.codes.table.filter(F.col("commodity_code") == _ANY_CODE).first()
        log_baseline = F.log("price") - F.coalesce(
            "level", F.lit(fallback.level if fallback else 0.0)
        )
        trend = F.when(
            is_valid_year(F.col("year")), F.col("slope") * _years_from_mean()
        )
        log_prediction = (
            log_baseline
            - F.coalesce("markup", F.lit(0.0))
            - F.coalesce(trend, F.lit(0.0))
        )
        joined_df = self.countries.join(self.codes.join(records, "left"), "left")
        return joined_df.select(
            *records.columns,
            F.exp(_clip(log_prediction, _MAX_LOG)).alias("predicted_weight"),
            F.exp(_clip(log_baseline, _MAX_LOG)).alias("baseline_weight"),
        )

    def save(self, path: str) -> None:
        """Write the model's tables as Parquet under a new directory."""
        self.codes.table.write.parquet(join_path(path, "codes"))
        self.countries.table.write.parquet(join_path(path, "countries"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WeightModel":
        """Load a model written by ``save``."""
        return cls(
            _build_code_lookup(spark.read.parquet(join_path(path, "codes"))),
            _build_country_lookup(spark.read.parquet(join_path(path, "countries"))),
        )


def holdout_error_aggs() -> list[Column]:
    """Return test set aggregates: row count and mean absolute log error of model and baseline."""
    is_test = F.col("usage") == TEST

    def mean_abs_log_error(prediction_col: str) -> Column:
        return F.avg(F.when(is_test, F.abs(F.log(prediction_col) - F.log("weight"))))

    return [
        F.count_if(is_test).alias("test_rows"),
        mean_abs_log_error("predicted_weight").alias("model_error"),
        mean_abs_log_error("baseline_weight").alias("baseline_error"),
    ]


def _build_code_lookup(coefficients: DataFrame) -> Lookup:
    return Lookup(coefficients, ["commodity_code"], frequency="of_code")


def _build_country_lookup(coefficients: DataFrame) -> Lookup:
    return Lookup(coefficients, ["country"], frequency="of_country")


def _years_from_mean() -> Column:
    """Return the year offset, clipped so outliers like 1900 cannot skew a trend or prediction."""
    return _clip(F.col("year") - F.col("mean_year"), _MAX_YEARS_FROM_MEAN)


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
