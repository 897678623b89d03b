"""Entity resolution for country names and commodity codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.functions.text import sha256_digest
from tradesift.operators.aggregates import count_by, most_frequent
from tradesift.operators.components import link_by_tag, with_component
from tradesift.operators.counts import get_canonical_names
from tradesift.operators.filters import require, filter_has_code
from tradesift.operators.lookup import Lookup
from tradesift.operators.tidying import normalize_columns
from tradesift.sources.scratch import checkpoint

_CHUNK_LENGTH = 128


def group_country_spellings(records: DataFrame) -> DataFrame:
    """Map each lowercased country spelling to the most frequent one in its connected component.

    Two spellings are linked if their edit distance is one: a single character insertion, deletion
    or substitution.
    """
    lowercased = normalize_columns(records, "country").select(
        F.lower("country").alias("spelling")
    )
    counts = count_by(lowercased, "spelling")
    spellings = checkpoint(counts.withColumn("id", F.monotonically_increasing_id()))
    edges = link_by_tag(_build_single_edit_keys(spellings), "id", ["pattern"])
    return _with_component_aggregates(
        with_component(spellings, "id", edges).drop("id"),
        most_frequent("spelling", "n").alias("usual_spelling"),
        F.sum("n").alias("group_n"),
    )


def propose_aliases(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Suggest a ``country`` for each unmapped spelling that shares a component with a known alias.

    The most frequent known alias in the component determines the country. ``ambiguous`` flags
    components that contain aliases of multiple countries, such as Iran and Iraq.
    """
    spellings = group_country_spellings(records).join(
        get_canonical_names(aliases), "spelling", "left"
    )
    spellings = checkpoint(spellings)
    proposals = (
        require(spellings, "usual")
        .groupBy("usual_spelling")
        .agg(
            most_frequent("usual", "n").alias("country"),
            (F.min("usual") != F.max("usual")).alias("ambiguous"),
        )
    )
    return (
        Lookup(proposals, ["usual_spelling"])
        .join(spellings.filter(F.col("usual").isNull()))
        .select("spelling", "country", "n", "ambiguous")
    )


def commodity_families(records: DataFrame) -> DataFrame:
    """Group commodity codes into families: connected components linked by shared descriptions."""
    code_column = "commodity_code"
    code_descriptions = checkpoint(
        filter_has_code(normalize_columns(records, code_column, "commodity"))
        .distinct()
        .select(code_column, sha256_digest(F.lower("commodity")).alias("description"))
    )
    edges = link_by_tag(
        require(code_descriptions, "description"), code_column, ["description"]
    )
    return _with_component_aggregates(
        with_component(
            code_descriptions.select(code_column).distinct(), code_column, edges
        ),
        F.min(code_column).alias("family_code"),
        F.count("*").alias("n_codes"),
    )


def _build_single_edit_keys(spellings: DataFrame) -> DataFrame:
    """Build blocking keys by hashing every prefix/suffix pair that omits at most one character.

    Two spellings are one edit apart if and only if they share a key, which avoids pairwise
    comparison. Split positions are processed in chunks, and the text outside each chunk is hashed
    only once, which keeps very long spellings cheap.
    """
    spelling = F.col("spelling")
    gap = F.col("gap")
    start = F.col("start")
    chunk, split_pos = F.col("stretch"), F.col("cut")
    chunk_starts = F.sequence(F.lit(0), F.length(spelling) - gap, F.lit(_CHUNK_LENGTH))
    outer_parts = F.left(spelling, start), F.substr(
        spelling, start + _CHUNK_LENGTH + gap + 1
    )
    max_split_pos = F.least(F.length(chunk) - gap, F.lit(_CHUNK_LENGTH - 1))
    return (
        spellings.withColumn("gap", F.explode(F.lit([0, 1])))
        .withColumn("start", F.explode(chunk_starts))
        .withColumn("around", F.concat(*[F.sha2(part, 256) for part in outer_parts]))
        .withColumn("stretch", F.substr(spelling, start + 1, _CHUNK_LENGTH + gap))
        .withColumn("cut", F.explode(F.sequence(F.lit(0), max_split_pos)))
        .withColumn(
            "rest",
            F.concat(F.left(chunk, split_pos), F.substr(chunk, split_pos + gap + 1)),
        )
        .select(
            "id",
            sha256_digest(F.concat_ws(":", "around", "cut", "rest")).alias("pattern"),
        )
    )


def _with_component_aggregates(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Add per-component aggregates to each member, using a join that tolerates skew."""
    components = Lookup(members.groupBy("component").agg(*aggregates), ["component"])
    return components.join(members).drop("component")
