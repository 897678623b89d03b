"""Recover records from malformed lines.

Each possible type of corruption yields a *candidate parse* of a line. A candidate is valid if its
year is valid and its country, flow, unit and category all occur in well-formed lines. A line is
repaired only if one valid candidate outranks all others. Ambiguous lines, such as those with no
separator between price and weight, stay in quarantine.

Fields merged by a missing separator are split after a year or where a known value could end. The
cost scales with the number of distinct known value lengths, so field length needs no limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesift.functions.fields import count_fields, split_plain_fields, quoted_fields
from tradesift.functions.text import sha256_digest, replace, trim
from tradesift.operators.cleaning import (
    EMITTED,
    REJECTED_STATUSES,
    classify_lines,
    clean_fields,
)
from tradesift.operators.filters import filter_valid_year
from tradesift.operators.ingest import compute_once, type_fields
from tradesift.operators.lookup import Lookup, salted_join
from tradesift.operators.quarantine import AREA_COLUMN, QUARANTINE, RECORDS
from tradesift.schema import FIELDS, NUMBER_FIELDS, SEPARATOR, FIELD_COUNT
from tradesift.sources.scratch import stage_as_parquet

FALLBACK_DELIMITERS = ("|", ",")

_COUNTRY, _YEAR, _CODE, _COMMODITY, _CATEGORY = map(
    FIELDS.index, ("country", "year", "commodity_code", "commodity", "category")
)
_WORD_FIELD_INDICES = [
    FIELDS.index(name) for name in ("country", "flow", "unit", "category")
]
_CATEGORICAL_FIELD_INDICES = [*_WORD_FIELD_INDICES, _CODE]
_LEADING_YEAR = r"^\+?0*\d{4}"

# Candidates are ranked by the errors they fix (lower is better). Fully recovered concatenated
# records rank first, and partially recovered ones last.
_ALL_GLUED, _SOME_GLUED = 0, 10


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return the recovered records and the lines that stay in quarantine, distinguished by ``area``.

    A line is malformed if the cleaner rejects or truncates it; ``status`` is the cleaner's result.
    Each record has the applied ``repair`` and a 1-based ``part`` number. A quarantined ``line`` has
    part 0 if nothing was recovered from it, and a null part if only some of its records were.
    Duplicate lines are processed once.
    """
    classified = classify_lines(lines)
    lineage_columns = ["line_id", "file_name", "status"]
    malformed = classified.filter(
        F.col("status").isin(EMITTED, *REJECTED_STATUSES) & ~_is_well_formed()
    )
    malformed = stage_as_parquet(
        malformed.select(
            *lineage_columns, "line", sha256_digest("line").alias("digest")
        )
    )
    distinct_lines = malformed.groupBy("digest", "line").agg(
        F.count("*").alias("copies")
    )
    repaired = stage_as_parquet(
        _select_best_parses(
            stage_as_parquet(_generate_candidate_splits(distinct_lines)),
            _KnownValues(classified),
        )
    )

    joined = salted_join(malformed, repaired, ["digest"], "left", "copies", "line_id")
    records = joined.select(
        *lineage_columns, F.lit(RECORDS).alias(AREA_COLUMN), F.inline("records")
    )
    quarantined = joined.filter(~F.col("is_whole").eqNullSafe(True)).select(
        *lineage_columns,
        F.lit(QUARANTINE).alias(AREA_COLUMN),
        F.when(F.isnull("records"), 0).alias("part"),
        "line",
    )
    return records.unionByName(quarantined, allowMissingColumns=True)


def get_well_formed_records(lines: DataFrame) -> DataFrame:
    """Return the records of the well-formed lines, exactly those that ``repair_lines`` skips."""
    well_formed = classify_lines(lines).filter(_is_well_formed())
    return clean_fields(well_formed).select("line_id", "file_name", *FIELDS)


def _is_well_formed() -> Column:
    return (F.col("status") == EMITTED) & (F.size("fields") == FIELD_COUNT)


class _KnownValues:
    """Lookup of the categorical field values seen in well-formed lines, including blanks."""

    def __init__(self, classified: DataFrame):
        values = F.array(
            *[F.get("fields", index) for index in _CATEGORICAL_FIELD_INDICES]
        )
        counts = (
            classified.filter(_is_well_formed())
            .select(F.posexplode(values).alias("kind", "value"))
            .groupBy("kind", self._cleaned(F.col("value")).alias("value"))
            .agg(F.count("*").alias("uses"))
        )
        self._values = Lookup(counts, ["kind", "value"], frequency="uses")
        lengths = F.to_json(F.collect_set(F.length("value")))
        self._lengths = dict(self._values.table.groupBy("kind").agg(lengths).collect())

    def lengths(self, field_index: int) -> Column:
        """Return the distinct lengths of a field's known values."""
        return F.from_json(
            F.lit(
                self._lengths.get(_CATEGORICAL_FIELD_INDICES.index(field_index), "[]")
            ),
            "array<int>",
        )

    def join(
        self, rows: DataFrame, field_index: int, value: Column, how: str = "semi"
    ) -> DataFrame:
        """Join ``rows`` to a field's known values on ``value``. A left join adds the ``uses`` count."""
        join_keys = {
            "kind": F.lit(_CATEGORICAL_FIELD_INDICES.index(field_index)),
            "value": self._cleaned(value),
        }
        return self._values.join(rows.withColumns(join_keys), how).drop(*join_keys)

    @staticmethod
    def _cleaned(value: Column) -> Column:
        return replace(trim(value), SEPARATOR, " ")


def _generate_candidate_splits(lines: DataFrame) -> DataFrame:
    """Split lines into ``fields`` as the cleaner does and with each applicable ``resplit`` strategy."""
    line = F.col("line")

    def build_split(strategy: str | None, fields: Column, condition: Column) -> Column:
        split = F.struct(
            F.lit(strategy).cast("string").alias("resplit"), fields.alias("fields")
        )
        return F.when(condition, split)

    def is_delimited_by(delimiter: str) -> Column:
        return count_fields(line, delimiter) >= FIELD_COUNT - 1

    splits = F.array(
        build_split(None, quoted_fields(line), F.lit(True)),
        build_split(
            "unclosed_quote",
            split_plain_fields(replace(line, '"')),
            count_fields(line, '"') % 2 == 0,
        ),
        build_split(
            "other_delimiter",
            quoted_fields(replace(line, "\t", SEPARATOR)),
            line.contains("\t"),
        ),
        *[
            build_split("other_delimiter", quoted_fields(line, d), is_delimited_by(d))
            for d in FALLBACK_DELIMITERS
        ],
    )
    return lines.select("digest", "copies", F.inline(splits)).filter(
        F.size("fields") >= FIELD_COUNT - 1
    )


def _select_best_parses(splits: DataFrame, known_values: _KnownValues) -> DataFrame:
    """Return the ``records`` of each line with a unique best parse, and whether it was fully recovered."""
    candidates = _parse_single_records(splits, known_values).unionByName(
        _parse_concatenated_records(splits, known_values)
    )
    candidates = filter_valid_year(
        type_fields(compute_once(candidates, "fields"), ["year"])
    )
    for field_index in _WORD_FIELD_INDICES:
        candidates = known_values.join(
            candidates, field_index, F.get("fields", field_index)
        )
    candidates = known_values.join(candidates, _CODE, F.get("fields", _CODE), "left")

    # Break rank ties by the fewest blank categorical values, unknown codes and invalid numbers.
    is_concatenated = F.col("n_parts") > 1
    candidate_window = Window.partitionBy("digest", "resplit", "n_parts")
    penalties = [F.isnull(FIELDS[index]) for index in _WORD_FIELD_INDICES] + [
        F.isnull("uses") | F.isnull(FIELDS[_CODE])
    ]
    penalties += [
        F.isnull(name) & (trim(F.get("raw", FIELDS.index(name))) != "")
        for name in NUMBER_FIELDS
    ]
    is_complete = ~is_concatenated | (
        F.count("*").over(candidate_window) == F.col("n_parts")
    )
    rank = (
        F.when(~is_concatenated, F.col("rank"))
        .when(is_complete, _ALL_GLUED)
        .otherwise(_SOME_GLUED)
    )
    cost = F.struct(
        (rank + F.nvl2("resplit", F.lit(2), F.lit(0))).alias("rank"),
        F.when(is_concatenated, 0)
        .otherwise(sum(penalty.cast("int") for penalty in penalties))
        .alias("doubts"),
    )
    part = F.when(
        is_concatenated, F.row_number().over(candidate_window.orderBy("part"))
    ).otherwise(1)
    scored_repair = F.struct(
        cost.alias("demerit"), F.concat_ws("+", "resplit", "mend").alias("repair")
    )
    cost_window = Window.partitionBy("digest").orderBy("how.demerit")
    record = F.struct("part", "how.repair", *FIELDS)
    return (
        clean_fields(candidates.withColumn("raw", F.col("fields")))
        .repartition("digest")
        .withColumns({"how": scored_repair, "is_whole": is_complete, "part": part})
        .groupBy("digest", "copies", "n_parts", "part", "is_whole", *FIELDS)
        .agg(F.min("how").alias("how"))
        .withColumn("as_good", F.count_if(F.col("part") == 1).over(cost_window))
        .filter(F.col("as_good") == 1)
        .groupBy("digest", "copies", "is_whole")
        .agg(F.collect_list(record).alias("records"))
    )


def _parse_single_records(splits: DataFrame, known_values: _KnownValues) -> DataFrame:
    """Generate the candidate parses that treat each line as a single record."""
    n_fields = F.size("fields")

    def build_candidate(
        repair: str | None, fields: Column, rank: Column | int = 1
    ) -> Column:
        repair_column = F.lit(repair).cast("string").alias("mend")
        return F.struct(
            repair_column, F.lit(rank).alias("rank"), fields.alias("fields")
        )

    def split_merged_field(field_index: int) -> Column:
        text = trim(F.get("fields", field_index))
        return F.transform(
            _cuts(text, field_index, known_values),
            lambda offset: build_candidate(
                "lost_separator",
                _splice_fields(field_index, 1, _split_at(text, offset)),
            ),
        )

    def drop_blank_field(index: Column) -> Column:
        rank = F.when(F.get("fields", index) == "", 1).otherwise(3)
        return build_candidate(
            "stray_separator", _splice_fields(index, 1, F.array()), rank
        )

    blank_indices = F.filter(
        F.lit(list(range(1, FIELD_COUNT))),
        lambda index: trim(F.get("fields", index)) == "",
    )
    blank_dropped = F.transform(blank_indices, drop_blank_field)
    truncated = build_candidate("surplus_field", F.slice("fields", 1, FIELD_COUNT))
    n_joined = n_fields - FIELD_COUNT + 1
    commodity = F.array(
        F.array_join(F.slice("fields", _COMMODITY + 1, n_joined), SEPARATOR)
    )
    rejoined = build_candidate(
        "stray_separator", _splice_fields(_COMMODITY, n_joined, commodity), rank=2
    )
    candidate_array = (
        F.when(
            n_fields == FIELD_COUNT - 1,
            F.concat(*map(split_merged_field, range(FIELD_COUNT - 1))),
        )
        .when(
            n_fields == FIELD_COUNT,
            F.array(build_candidate(None, F.col("fields"), rank=0)),
        )
        .when(
            n_fields == FIELD_COUNT + 1,
            F.concat(blank_dropped, F.array(truncated, rejoined)),
        )
        .otherwise(F.array(rejoined))
    )
    candidates = splits.select("digest", "copies", "resplit", F.inline(candidate_array))
    return candidates.withColumns({"part": F.lit(0), "n_parts": F.lit(1)})


def _parse_concatenated_records(
    splits: DataFrame, known_values: _KnownValues
) -> DataFrame:
    """Parse each line as ``n_parts`` concatenated records, returning one row per ``part``.

    Two records with no separator between them share a boundary field (``seam``) that holds the
    category of the first and the country of the second. Each boundary is resolved independently.
    """
    n_fields = F.size("fields")
    part = F.col("part")
    step = F.col("step")
    steps = F.array_compact(
        F.array(
            F.lit(FIELD_COUNT - 1), F.when(n_fields % FIELD_COUNT == 0, FIELD_COUNT)
        )
    )
    starts = F.sequence(F.lit(1), n_fields - 1, step)
    records = F.transform(starts, lambda start: F.slice("fields", start, FIELD_COUNT))
    parts = (
        splits.filter(n_fields > FIELD_COUNT)
        .withColumn("step", F.explode(steps))
        .select(
            "*",
            F.size(starts).alias("n_parts"),
            F.posexplode(records).alias("part", "own"),
        )
        .filter(F.size("own") == FIELD_COUNT)
    )
    is_boundary = {
        _COUNTRY: (step < FIELD_COUNT) & (part > 0),
        _CATEGORY: (step < FIELD_COUNT) & (part < F.col("n_parts") - 1),
    }
    boundaries = parts.filter(is_boundary[_CATEGORY]).select(
        trim(F.get("own", _CATEGORY)).alias("seam")
    )
    boundary_lookup = _resolve_record_boundaries(boundaries, known_values)
    for field_index, half_index in ((_CATEGORY, 0), (_COUNTRY, 1)):
        text = F.get("own", field_index)
        parts = boundary_lookup.join(
            parts.withColumn("seam", F.when(is_boundary[field_index], trim(text))),
            "left",
        )
        resolved = F.when(
            is_boundary[field_index], F.get("halves", half_index)
        ).otherwise(text)
        parts = parts.withColumn(FIELDS[field_index], resolved).drop(
            *boundary_lookup.table.columns
        )
    fields = F.concat(
        F.array("country"), F.slice("own", 2, FIELD_COUNT - 2), F.array("category")
    )
    return parts.select(
        "digest", "copies", "resplit", "part", "n_parts", fields.alias("fields")
    ).withColumns({"mend": F.lit("glued_records"), "rank": F.lit(_ALL_GLUED)})


def _resolve_record_boundaries(
    boundaries: DataFrame, known_values: _KnownValues
) -> Lookup:
    """Map each ``seam`` to its ``halves`` if it splits unambiguously into a known category and country."""
    boundary, halves = F.col("seam"), F.col("halves")
    offsets = F.filter(
        known_values.lengths(_CATEGORY), lambda offset: offset <= F.length(boundary)
    )
    splits = F.array_distinct(
        F.transform(offsets, lambda offset: _split_at(boundary, offset))
    )
    candidates = (
        boundaries.groupBy("seam").count().withColumn("halves", F.explode(splits))
    )
    matches = known_values.join(
        known_values.join(candidates, _CATEGORY, halves[0]), _COUNTRY, halves[1]
    )
    unique_match = F.when(F.count("*") == 1, F.min(halves)).alias("halves")
    return Lookup(
        matches.groupBy("seam", "count").agg(unique_match), ["seam"], frequency="count"
    )


def _cuts(text: Column, field_index: int, known_values: _KnownValues) -> Column:
    """Return the candidate offsets for splitting a field that was merged with the next one.

    If no known value or year determines the offset, both ends of the text are tried, so a line
    that is valid either way counts as ambiguous and is not repaired.
    """
    length = F.length(text)
    if field_index == _YEAR:
        offsets = F.array(F.length(F.regexp_extract(text, _LEADING_YEAR, 0)))
    elif field_index in _WORD_FIELD_INDICES:
        offsets = known_values.lengths(field_index)
    elif field_index + 1 in _WORD_FIELD_INDICES:
        offsets = F.transform(
            known_values.lengths(field_index + 1),
            lambda suffix_length: length - suffix_length,
        )
    else:
        endpoints = F.array(F.lit(0), length)
        offsets = (
            F.array_union(endpoints, known_values.lengths(_CODE))
            if field_index == _CODE
            else endpoints
        )
    return F.filter(offsets, lambda offset: offset.between(0, length))


def _split_at(text: Column, offset: Column) -> Column:
    return F.array(trim(F.left(text, offset)), trim(F.substr(text, offset + 1)))


def _splice_fields(start: Column | int, count: Column | int, values: Column) -> Column:
    """Return ``fields`` with ``count`` elements from index ``start`` replaced by ``values``."""
    suffix = F.slice("fields", start + count + 1, F.size("fields"))
    return F.concat(F.slice("fields", 1, start), values, suffix)
