"""Jobs that load text and records into Parquet. Each reads its result back from the new table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradesift.functions.text import trim
from tradesift.operators import record_checks
from tradesift.operators.cleaning import (
    filter_accepted,
    classify_lines,
    clean_fields,
    clean_lines,
    observe_statuses,
)
from tradesift.operators.filters import (
    filter_country,
    filter_flow,
    filter_year,
    require,
)
from tradesift.operators.ingest import (
    drop_headers,
    filter_width,
    name_fields,
    split_plain,
    split_quoted,
)
from tradesift.operators.quarantine import (
    AREA_COLUMN,
    get_quarantined_lines,
    get_valid_records,
    route_cleaned_lines,
)
from tradesift.operators.ranking import with_new_ids, with_stored_position
from tradesift.operators.repair import repair_lines, get_well_formed_records
from tradesift.operators.tidying import normalize_columns
from tradesift.schema import EXPORT, FIELDS, DEFAULT_COUNTRY_SPELLINGS, REPORT_YEAR
from tradesift.sources.figures import report_figures
from tradesift.sources.folders import join_path
from tradesift.sources.inputs import (
    read_lines_with_stable_ids,
    read_records,
    ensure_parallelism,
    with_record_id,
)
from tradesift.sources.scratch import new_scratch_path, stage_as_parquet
from tradesift.sources.tables import (
    create_table,
    rebalance_for_write,
    read_table,
    replace_partition,
    replace_table,
    write_table_version,
)
from tradesift.sources.versions import get_current_version, new_version

QUARANTINE_FOLDER = "_quarantine"

# Spark pads part file numbers to five digits; beyond that, name order no longer matches task order.
_MAX_ORDERED_FILES = 100_000


def ingest_plain(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage raw lines as ten unmodified string columns, using the same parser as the reports."""
    rows = filter_width(
        split_plain(
            drop_headers(ensure_parallelism(read_lines_with_stable_ids(spark, source)))
        )
    )
    return create_table(
        name_fields(rows).select("line_id", *FIELDS), output or new_scratch_path(spark)
    )


def ingest_quoted(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage raw lines as ten trimmed string columns, using the same parser as the cleaning jobs.

    Quoted semicolons are not treated as delimiters. ``n_fields`` identifies lines with extra fields.
    """
    lines = drop_headers(ensure_parallelism(read_lines_with_stable_ids(spark, source)))
    rows = filter_width(split_quoted(lines), exact=False)
    trimmed_columns = [trim(F.col(name)).alias(name) for name in FIELDS]
    staged = name_fields(rows).select(
        "line_id", *trimmed_columns, F.size("fields").alias("n_fields")
    )
    return create_table(staged, output or new_scratch_path(spark))


def load_typed_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean raw text once into a typed table partitioned by year, with nulls for missing values.

    The table replaces the output's previous version, and the cleaning counters are stored with it.
    They are collected after the shuffle so that task retries are not double-counted.
    """
    lines = ensure_parallelism(read_lines_with_stable_ids(spark, source))
    cleaned = clean_fields(classify_lines(lines)).select(
        "line_id", "file_name", *FIELDS, "status"
    )
    counters = Observation()
    table = filter_accepted(
        observe_statuses(rebalance_for_write(cleaned, "year"), counters)
    )
    output = output or new_scratch_path(spark)
    with new_version(spark, output) as version:
        write_table_version(version, table, "year")
        report_figures(spark, version.path, counters.get)
    return read_table(spark, output)


def load_with_repairs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a typed table like ``load_typed_table``, but also repair malformed lines.

    ``repair`` names the fix applied to the source line, and ``part`` numbers concatenated records.
    The first record of a line reuses the line ID, and the others get new IDs. Lines that were not
    fully recovered are written to the new version's ``_quarantine`` directory.
    """
    lines = read_lines_with_stable_ids(spark, source)
    repair_results = stage_as_parquet(repair_lines(ensure_parallelism(lines)))
    first_records = (
        get_well_formed_records(ensure_parallelism(lines))
        .withColumn("part", F.lit(1))
        .unionByName(
            repair_results.filter(F.col("part") == 1), allowMissingColumns=True
        )
        .withColumn("record_id", F.col("line_id"))
    )
    extra_records = with_new_ids(
        repair_results.filter("part > 1"), lines.select("line_id"), ["line_id", "part"]
    )
    columns = ["record_id", "line_id", "part", "file_name", "repair", *FIELDS]
    output = output or new_scratch_path(spark)
    with new_version(spark, output) as version:
        write_table_version(
            version,
            rebalance_for_write(
                first_records.unionByName(extra_records).select(columns), "year"
            ),
            "year",
        )
        get_quarantined_lines(repair_results).write.parquet(
            join_path(version.path, QUARANTINE_FOLDER)
        )
    return read_table(spark, output)


def migrate_archive(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load archived cleaned text into a typed table, converting fill values to nulls.

    A single pass writes records, partitioned by year, to ``area=records`` and all other lines, with
    their origin and rejection reason, to ``area=quarantine``.
    """
    lines = read_lines_with_stable_ids(spark, source, "archive_lines")
    routed = rebalance_for_write(route_cleaned_lines(lines), "year")
    table = create_table(
        routed, output or new_scratch_path(spark), [AREA_COLUMN, "year"]
    )
    return get_valid_records(table).drop("file_name")


def reload_one_year(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    year: int = REPORT_YEAR,
    records: str | None = None,
) -> DataFrame:
    """Overwrite one year's partition with newly cleaned records, even if there are none.

    ``output`` is the target table. If it does not exist, it is initialised from ``records``, which
    defaults to ``source``. Other partitions are untouched, and an interrupted reload changes
    nothing. New records get IDs higher than those in the other partitions. Returns the row count,
    non-null price count and total price per year after the reload.
    """
    lines = read_lines_with_stable_ids(spark, source).select(
        "line_id", "file_name", "line"
    )
    output = output or new_scratch_path(spark)
    if get_current_version(spark, output) is None:
        replace_table(
            rebalance_for_write(read_records(spark, records or source), "year"),
            output,
            "year",
        )
    other_year_records = with_record_id(read_table(spark, output)).filter(
        ~F.col("year").eqNullSafe(year)
    )
    new_records = stage_as_parquet(filter_year(clean_lines(lines), year))
    new_records = with_new_ids(
        new_records, other_year_records.select("record_id"), ["line_id"]
    )
    replace_partition(rebalance_for_write(new_records), output, "year", year)
    prices = normalize_columns(read_table(spark, output), "year", "price")
    return prices.groupBy("year").agg(
        F.count("*").alias("n"),
        F.count("price").alias("n_priced"),
        F.sum("price").alias("total_price"),
    )


def sort_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write records globally sorted by year, country and ID, with file names in the same order.

    The ID is part of the range partitioning key, which spreads a skewed year and country across
    many tasks. Returns each record's position in the sort order.
    """
    sort_keys = ["year", "country", "record_id"]
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_ORDERED_FILES
    )
    records = read_records(spark, source).repartitionByRange(num_partitions, *sort_keys)
    table = create_table(
        records.sortWithinPartitions(*sort_keys), output or new_scratch_path(spark)
    )
    return with_stored_position(table).select(
        "row_position", "record_id", "year", "country"
    )


def extract_country_flow_year(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    flow: str = EXPORT,
    year: int = REPORT_YEAR,
    required: Sequence[str] = ("price",),
) -> DataFrame:
    """Extract the unmodified records underlying a report value for one country, flow and year."""
    records = read_records(spark, source).withColumn(
        "stored", F.struct("record_id", *FIELDS)
    )
    matching_records = (
        normalize_columns(
            records, *dict.fromkeys(["stored", "country", "flow", "year", *required])
        )
        .transform(filter_year, year)
        .transform(filter_country, spellings)
        .transform(filter_flow, flow)
        .transform(require, *required)
        .select("stored.*")
    )
    return create_table(
        rebalance_for_write(matching_records), output or new_scratch_path(spark)
    )


def drop_repeated_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate records, keeping the first loaded copy of each with its occurrence count."""
    deduplicated = record_checks.deduplicate_records(read_records(spark, source))
    return create_table(deduplicated, output or new_scratch_path(spark))


def commodity_catalog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a table of commodity codes with their most common description and category."""
    catalog = record_checks.commodity_catalog(read_records(spark, source))
    return create_table(catalog, output or new_scratch_path(spark))
