"""Deterministic train/test split of labelled rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"

_FOLDS = 200


def assign_fold(columns: Sequence[str]) -> Column:
    """Hash ``columns`` into a ``fold``, so that duplicate rows never leak across the split."""
    return F.pmod(F.xxhash64(*columns), F.lit(_FOLDS)).alias("fold")


def assign_train_test_split(
    df: DataFrame, label_col: str, unlabelled_usage: str, test_fraction: float = 0.2
) -> DataFrame:
    """Replace ``fold`` with ``usage``: train or test for labelled rows, else ``unlabelled_usage``.

    Folds are added to the test set greedily, up to ``test_fraction``. A fixed threshold would miss
    that fraction on small datasets, or when one fold holds many duplicates of a single row.
    """
    is_labelled = F.col(label_col).isNotNull()
    fold_sizes = dict(df.filter(is_labelled).groupBy("fold").count().collect())
    remaining_capacity = test_fraction * sum(fold_sizes.values()) + 0.5
    test_folds = []
    for fold in sorted(fold_sizes):
        if fold_sizes[fold] <= remaining_capacity:
            test_folds.append(fold)
            remaining_capacity -= fold_sizes[fold]
    usage = F.when(~is_labelled, unlabelled_usage).when(
        F.col("fold").isin(test_folds), TEST
    )
    return df.withColumn("usage", usage.otherwise(TRAIN)).drop("fold")
