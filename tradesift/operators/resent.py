"""Detect files whose content is duplicated in another file.

A self-join on lines would pair all files that share a header. Two optimizations avoid this while
keeping the result exact. First, lines that occur in the same set of files are collapsed into one
weighted group (``bundle``), so a resent file reduces to a few rows regardless of its size. Second,
only a file's rarest groups generate candidate pairs: if they cover more lines than a match may
lack, every match must share one of them (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesift.functions.text import sha256_digest
from tradesift.operators.lookup import salted_join
from tradesift.operators.ranking import with_prefix_sum
from tradesift.sources.scratch import stage_as_parquet

# File name digests are summed in chunks of this many hex digits.
_HASH_CHUNK_DIGITS = 16


def find_resent_files(lines: DataFrame, min_share: float = 0.9) -> DataFrame:
    """Find pairs where ``other_file`` has at least ``min_share`` of the distinct lines of ``file_name``.

    Line order, duplicates within a file and empty lines are ignored.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    line_groups = stage_as_parquet(_group_lines_by_file_set(lines))
    inverted_index = line_groups.select(
        "bundle", F.col("file_name").alias("other_file")
    )
    min_overlap = F.col("n_distinct") * F.lit(Decimal(str(min_share)))

    # Probe a frequency band only if it and the more frequent bands have enough lines for a match.
    bands = line_groups.groupBy("file_name", "band").agg(
        F.sum("n_lines").alias("n_lines")
    )
    bands = (
        with_prefix_sum(bands, ["file_name"], [], "band", "n_lines")
        .withColumn(
            "n_distinct", F.sum("n_lines").over(Window.partitionBy("file_name"))
        )
        .filter(F.col("n_distinct") - F.col("before") >= min_overlap)
        .select("file_name", "band", "n_distinct")
    )
    candidates = (
        line_groups.join(bands, ["file_name", "band"])
        .join(inverted_index, "bundle")
        .filter(F.col("file_name") != F.col("other_file"))
        .select("file_name", "other_file", "n_distinct")
        .distinct()
    )
    return (
        candidates.join(line_groups, "file_name")
        .join(inverted_index, ["bundle", "other_file"], "semi")
        .groupBy("file_name", "other_file", "n_distinct")
        .agg(F.sum("n_lines").alias("n_shared"))
        .filter(F.col("n_shared") >= min_overlap)
    )


def _group_lines_by_file_set(lines: DataFrame) -> DataFrame:
    """Return one row per file and line group, with ``n_lines`` and ``band`` (log2 file count bucket).

    Lines are identified by their SHA-256. A file set is fingerprinted by summing its file name
    digests chunk by chunk, which avoids collecting a list of files.
    """
    line_hashes = lines.filter(F.col("line") != "").select(
        sha256_digest("line").alias("bundle"), "file_name"
    )
    line_hashes = stage_as_parquet(line_hashes.distinct())
    name_hash = F.sha2("file_name", 256)
    chunks = [
        F.conv(name_hash.substr(start, _HASH_CHUNK_DIGITS), 16, 10)
        for start in range(1, 65, _HASH_CHUNK_DIGITS)
    ]
    fingerprint = F.array(*[F.sum(chunk.cast("decimal(28)")) for chunk in chunks])
    file_sets = line_hashes.groupBy("bundle").agg(
        F.count("*").alias("n_files"), fingerprint.alias("files")
    )
    representatives = file_sets.groupBy("n_files", "files").agg(
        F.count("*").alias("n_lines"), F.min("bundle").alias("bundle")
    )
    line_groups = salted_join(
        line_hashes, stage_as_parquet(representatives), ["bundle"], frequency="n_files"
    )
    band = F.floor(F.log2("n_files")).alias("band")
    return line_groups.select("file_name", "bundle", "n_lines", band)
