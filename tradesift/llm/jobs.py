"""Jobs that apply each operator to a full corpus table and return a compact result for auditing.

For operators that output text or token ids, the job returns lengths and checksums instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesift.llm.corpus import is_held_out, read_table, build_standard_mix
from tradesift.llm.language import LanguageModel
from tradesift.llm.neighbours import find_near_duplicate_vectors
from tradesift.llm.packing import get_default_tokenizer_path, pack_documents
from tradesift.llm.repeats import remove_repeats
from tradesift.llm.search import quantize, top_k_search
from tradesift.llm.sharding import assign_kd_shards
from tradesift.llm.simhash import simhash_groups
from tradesift.llm.toxicity import ToxicityModel
from tradesift.sources.inputs import ensure_parallelism

# Storage overhead per document in addition to its text: the size of its id.
_ID_BYTES = 8

# DuckDB SQL equivalent of ``best_inner_products`` for equal-length vectors, used for cross-checks.
BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its duplicate group."""
    groups = simhash_groups(_read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, folder: str, n_shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, keeping shards nearly equal in byte size.

    The k-d tree splits on language, source and log size. Identical texts form one group.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + _ID_BYTES
    shards = assign_kd_shards(
        read_table(spark, folder, "documents"),
        size,
        [F.col("lang"), F.col("source"), F.log(size)],
        n_shards,
        group=F.unhex(F.md5("text")),
        carried={"text_crc32": F.crc32(F.coalesce("text", F.lit("")))},
    )
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def best_inner_products(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return each query's top ``k`` embeddings by inner product, excluding the query itself.

    The queries are the embeddings whose id is a multiple of ``query_every``.
    """
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks = pack_documents(
        _read_documents(spark, folder), tokenizer_path or get_default_tokenizer_path()
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    model = ToxicityModel.fit(read_table(spark, folder, "documents"), labels)
    return model.score(_read_documents(spark, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language with a model trained without the holdout set."""
    model = LanguageModel.fit(
        read_table(spark, folder, "documents").filter(~is_held_out())
    )
    predictions = _read_documents(spark, folder).select(
        "doc_id", model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.spans").alias("n_spans"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and group, with the audited recall (null if not measured)."""
    result = find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return result.groups.withColumn(
        "audited_recall", F.lit(result.recall).cast("double")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the standard mix and its source target."""
    allocations = build_standard_mix(read_table(spark, folder, "documents")).taken()
    return allocations.select("doc_id", "size", "source_size", "target", "taken")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read document ids and text, repartitioning if needed to use all cores."""
    return ensure_parallelism(
        read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )
