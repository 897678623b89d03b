"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages
but the last preserve the input schema. Intermediate results are written as Parquet to the cluster's
shared directory and read back, so losing an executor recomputes at most one stage.

Every stage accepts empty input, and extra columns are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesift.llm.corpus import is_held_out, read_table, build_standard_mix
from tradesift.llm.language import LanguageModel, filter_by_language_score
from tradesift.llm.mixing import apply_mix
from tradesift.llm.packing import get_default_tokenizer_path, pack_documents
from tradesift.llm.repeats import remove_repeats_from_text
from tradesift.llm.simhash import drop_simhash_duplicates
from tradesift.sources.inputs import ensure_parallelism
from tradesift.sources.scratch import stage_as_parquet


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus languages.

    The model is trained on rows with a language label, and each row is scored on its text only.
    If there are no training rows, every text that contains a letter is kept.
    """
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    return filter_by_language_score(ensure_parallelism(docs, "doc_id"), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each SimHash group. Drop rows with a null ID."""
    return drop_simhash_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes and recompute ``n_chars``.

    Documents whose entire text is removed are dropped, as are rows with a null ID.
    """
    deduped_df = remove_repeats_from_text(docs, min_bytes=100)
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source meets its target size.

    A document sampled twice yields two identical rows. Rows with a null ID or no words are dropped.
    """
    return apply_mix(docs, build_standard_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows with a non-null ID into 2048-token sequences and return the pieces."""
    pieces_df = pack_documents(docs, get_default_tokenizer_path(), sequence_tokens=2048)
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir))
    return docs
