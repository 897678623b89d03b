"""Jobs that compute estimates using sketches or models fitted to the records."""

from pyspark.sql import DataFrame, SparkSession

from tradesift.models import category, clusters, weight
from tradesift.models.holdout import TRAIN
from tradesift.operators import sketches
from tradesift.operators.filters import drop_subtotals, filter_positive
from tradesift.operators.tidying import get_complete_details, normalize_columns
from tradesift.sources.figures import report_figures
from tradesift.sources.folders import publish, require_absent
from tradesift.sources.inputs import read_records
from tradesift.sources.scratch import checkpoint, new_scratch_path, stage_as_parquet
from tradesift.sources.tables import create_table


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of price per year and flow."""
    return sketches.approx_price_quantiles(read_records(spark, source))


def approx_distinct_commodities(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate each country's distinct commodity count, per year and across all years.

    Writes a small sketch per country and year to the output and derives all estimates from them.
    """
    yearly_sketches = sketches.build_commodity_sketches(read_records(spark, source))
    return sketches.estimate_distinct_commodities(
        create_table(yearly_sketches, output or new_scratch_path(spark))
    )


def approx_frequent_commodities(
    spark: SparkSession,
    source: str,
    *,
    min_share: float = 0.001,
    max_error: float = 0.00015
) -> DataFrame:
    """Find the most frequent commodity descriptions, with approximate counts."""
    return sketches.find_frequent_commodities(
        read_records(spark, source), min_share, max_error
    )


def impute_missing_weight(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict the weight of every priced record, for imputing missing weights.

    Holds out 20% of the records with a known weight. The model is saved to the output, along with
    the holdout error of both the model and a baseline.
    """
    records = read_records(spark, source, spread_out=True)
    with publish(spark, output or new_scratch_path(spark)) as staging_path:
        examples = weight.build_weight_examples(records)
        model = weight.WeightModel.fit(examples.filter(examples.usage == TRAIN))
        predictions = stage_as_parquet(model.predict(examples))
        model.save(staging_path)
        report_figures(
            spark,
            staging_path,
            predictions.agg(*weight.holdout_error_aggs()).first().asDict(),
        )
    return predictions.select("record_id", "weight", "usage", "predicted_weight")


def score_weights(spark: SparkSession, source: str, *, model: str) -> DataFrame:
    """Predict weights for new records using a model saved by ``impute_missing_weight``."""
    records = filter_positive(
        drop_subtotals(normalize_columns(read_records(spark, source))), "price"
    )
    predictions = weight.WeightModel.load(spark, model).predict(records)
    return predictions.select("record_id", "weight", "predicted_weight")


def predict_missing_category(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict a category for every commodity description, for imputing missing categories.

    Holds out 20% of the labelled descriptions. The model is saved to the output, along with the
    holdout accuracy of both the model and a baseline.
    """
    records = read_records(spark, source)
    with publish(spark, output or new_scratch_path(spark)) as staging_path:
        examples = category.build_category_examples(records)
        model = category.CategoryModel.fit(examples.filter(examples.usage == TRAIN))
        predictions = checkpoint(model.predict(examples))
        model.save(staging_path)
        report_figures(
            spark,
            staging_path,
            predictions.agg(*category.holdout_accuracy_aggs()).first().asDict(),
        )
    return predictions.select("commodity", "category", "usage", "predicted_category")


def score_categories(spark: SparkSession, source: str, *, model: str) -> DataFrame:
    """Predict categories for new records using a model saved by ``predict_missing_category``."""
    descriptions = get_complete_details(
        read_records(spark, source), "commodity"
    ).distinct()
    predictions = category.CategoryModel.load(spark, model).predict(descriptions)
    return predictions.select("commodity", "predicted_category")


def cluster_exporters(
    spark: SparkSession, source: str, output: str | None = None, *, n_clusters: int = 5
) -> DataFrame:
    """Cluster countries by export category mix and write the centroids to the output."""
    records = read_records(spark, source)
    output = output or new_scratch_path(spark)
    require_absent(spark, output)
    clustering = clusters.cluster_profiles(
        clusters.build_export_profiles(records), n_clusters
    )
    create_table(clustering.centres, output)
    return clustering.members
