"""Category prediction from the words of a commodity description.

The model is a decision list (Yarowsky, 1994). Each (position, word) pair is a rule that predicts
one category, and a description is classified by its highest-confidence rule. There is one row per
rule, so joining on a common word never fans out by the number of categories.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesift.functions.text import sha256_digest
from tradesift.models.holdout import TEST, assign_fold, assign_train_test_split
from tradesift.operators.aggregates import most_frequent
from tradesift.operators.filters import drop_subtotals, require
from tradesift.operators.lookup import Lookup
from tradesift.operators.tidying import normalize_columns
from tradesift.sources.scratch import checkpoint

PREDICT = "predict"

# Position 0 is an empty token in every description, so its rule is the most frequent category.
# Positions 1 to 3 are the leading words, and all later words share the last position.
_FIRST_WORD_POSITION = 1
_MAX_WORD_POSITION = 4

# Pseudo-count, in descriptions, for smoothing a rule's confidence towards its position's prior.
_PRIOR_DESCRIPTIONS = 4


def build_category_examples(records: DataFrame) -> DataFrame:
    """Return distinct lowercase descriptions with their most frequent ``category`` and ``usage`` split."""
    details = drop_subtotals(
        normalize_columns(records, "commodity_code", "commodity", "category")
    )
    descriptions = (
        require(details, "commodity")
        .groupBy(F.lower("commodity").alias("commodity"), "category")
        .count()
        .groupBy("commodity")
        .agg(most_frequent("category", "count").alias("category"))
        .select("*", assign_fold(["commodity"]))
    )
    return assign_train_test_split(checkpoint(descriptions), "category", PREDICT)


@dataclass(frozen=True)
class CategoryModel:
    """Rules mapping ``place`` and ``word`` to a category (``guess``) and confidence (``trust``)."""

    rules: Lookup

    @classmethod
    def fit(cls, train_df: DataFrame) -> "CategoryModel":
        """Fit the rules on labelled descriptions.

        Confidence is a rule's precision, excluding the one description that suggested the rule.
        Rules with low support are smoothed towards the precision of all rules at their position.
        """
        counts = (
            _tokenize_descriptions(train_df, "category")
            .groupBy("place", "word", "category")
            .count()
        )
        rules = checkpoint(
            counts.groupBy("place", "word").agg(
                most_frequent("category", "count").alias("guess"),
                (F.max("count") - 1).alias("hits"),
                (F.sum("count") - 1).alias("trials"),
            )
        )
        prior = (F.sum("hits") + 1) / (F.sum("trials") + 2)
        priors = Lookup(rules.groupBy("place").agg(prior.alias("prior")), ["place"])
        smoothed_hits = F.col("hits") + _PRIOR_DESCRIPTIONS * F.col("prior")
        confidence = smoothed_hits / (F.col("trials") + _PRIOR_DESCRIPTIONS)
        scored_rules = priors.join(rules).select(
            "place", "word", "guess", confidence.alias("trust")
        )
        return cls(Lookup(scored_rules, ["place", "word"]))

    def predict(self, descriptions: DataFrame) -> DataFrame:
        """Add ``predicted_category`` to distinct descriptions in the ``commodity`` column.

        ``baseline_category`` is predicted from the first word alone, or null if it is unseen.
        """
        keyed_df = descriptions.withColumn("digest", sha256_digest("commodity"))
        prediction = F.min(F.struct(-F.col("trust"), "place", "guess"))["guess"]
        baseline = F.max(F.when(F.col("place") == _FIRST_WORD_POSITION, F.col("guess")))
        predictions_df = (
            self.rules.join(_tokenize_descriptions(keyed_df, "digest"))
            .groupBy("digest")
            .agg(
                prediction.alias("predicted_category"),
                baseline.alias("baseline_category"),
            )
        )
        return keyed_df.join(predictions_df, "digest", "left").drop("digest")

    def save(self, path: str) -> None:
        """Write the rules as Parquet to a new directory."""
        self.rules.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryModel":
        """Load a model written by ``save``."""
        return cls(Lookup(spark.read.parquet(path), ["place", "word"]))


def holdout_accuracy_aggs() -> list[Column]:
    """Return aggregates for the test row count and the test accuracy of model and baseline."""
    is_test = F.col("usage") == TEST

    def accuracy(prediction_col: str) -> Column:
        is_correct = is_test & (F.col(prediction_col) == F.col("category"))
        return F.try_divide(F.count_if(is_correct), F.count_if(is_test))

    return [
        F.count_if(is_test).alias("test_rows"),
        accuracy("predicted_category").alias("model_accuracy"),
        accuracy("baseline_category").alias("baseline_accuracy"),
    ]


def _tokenize_descriptions(
    descriptions: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Explode each full description into one row per distinct ``place`` and ``word``."""
    words = F.regexp_extract_all(F.lower("commodity"), F.lit(r"\p{L}+"), 0)
    leading = F.slice("words", 1, _MAX_WORD_POSITION - 1)
    trailing = F.array_distinct(F.slice("words", _MAX_WORD_POSITION, F.size("words")))
    tokens = F.posexplode(F.concat(F.array(F.lit("")), leading, trailing)).alias(
        "place", "word"
    )
    return (
        descriptions.withColumn("words", words)
        .select(*passthrough_cols, tokens)
        .withColumn("place", F.least("place", F.lit(_MAX_WORD_POSITION)))
    )
