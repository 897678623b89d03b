"""Jobs that clean raw deliveries.

``source`` is a text file or directory, a stored table of lines or a data directory. If ``output``
is omitted, the jobs write to a temporary directory in the cluster's shared storage.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradesift.operators import line_checks
from tradesift.operators.cleaning import (
    STATUSES,
    clean_lines,
    parse_clean_lines,
    record_as_line,
)
from tradesift.operators.curation import DISPOSITION_COLUMN, curate
from tradesift.operators.lookup import Lookup
from tradesift.operators.quarantine import (
    AREA_COLUMN,
    get_quarantined_lines,
    route_raw_lines,
)
from tradesift.operators.repair import repair_lines
from tradesift.plans.files import enforce_audit
from tradesift.schema import FIELDS
from tradesift.session import prefer_shuffled_hash_joins
from tradesift.sources.figures import report_figures
from tradesift.sources.folders import join_path, publish, require_absent
from tradesift.sources.inputs import (
    read_lines_with_stable_ids,
    read_lines,
    read_named_table,
    ensure_parallelism,
)
from tradesift.sources.scratch import checkpoint, new_scratch_path
from tradesift.sources.tables import create_table
from tradesift.sources.text import (
    observe_verbatim,
    read_text,
    write_merged_text,
    write_text,
)
from tradesift.sources.versions import new_text_version


def write_cleaned_text(
    lines: DataFrame, path: str, verbatim_observation: Observation | None = None
) -> dict[str, int]:
    """Write cleaned lines to a new text directory in one pass and return the cleaning counters.

    If given, ``verbatim_observation`` collects the ``observe_verbatim`` metric for the output.
    """
    counters = Observation()
    records = clean_lines(ensure_parallelism(lines).select("line"), counters=counters)
    text = records.select(record_as_line())
    write_text(
        (
            text
            if verbatim_observation is None
            else observe_verbatim(text, verbatim_observation)
        ),
        path,
    )
    return counters.get


def clean_transactions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean raw text into lines of ten validated fields, with missing values filled.

    The output directory must not exist and is published only when complete. Header, reject and
    record counts are logged and stored with it. Returns the records as written.
    """
    lines = read_lines(spark, source)
    output = output or new_scratch_path(spark)
    with publish(spark, output) as staging_path:
        report_figures(spark, staging_path, write_cleaned_text(lines, staging_path))
    return parse_clean_lines(read_text(spark, output))


def clean_merge_audit(
    spark: SparkSession, source: str, output: str | None = None, *, files: int = 1
) -> DataFrame:
    """Clean raw text, compact the files and validate that every line has ten fields.

    The merged text replaces the output's ``current`` directory only if it passes the audit;
    otherwise the run fails and the previous version is kept. On HDFS and object stores each file is
    written by one task, so increase ``files`` for large inputs. Returns one row with the cleaning
    counters and the audit counts.
    """
    lines = read_lines(spark, source)
    parts_path = new_scratch_path(spark)
    verbatim_observation = Observation()
    counters = write_cleaned_text(lines, parts_path, verbatim_observation)
    with new_text_version(spark, output or new_scratch_path(spark)) as version:
        write_merged_text(
            read_text(spark, parts_path),
            version.path,
            files,
            verbatim_observation.get["verbatim"],
        )
        report_figures(spark, version.path, counters)
        audit = checkpoint(line_checks.audit_width(read_text(spark, version.path)))
        enforce_audit(audit)
    count_columns = [
        F.lit(counters[status]).cast("bigint").alias(status.lower())
        for status in STATUSES
    ]
    return audit.select(*count_columns, "*")


def cleaning_counters(spark: SparkSession, source: str) -> DataFrame:
    """Count lines by cleaning status as a dry run, without writing any output."""
    return line_checks.count_statuses(read_lines(spark, source))


def quarantine_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean raw text and quarantine each rejected line with its reason, for the sender to correct.

    A single pass writes typed records to ``area=records`` and rejected lines, partitioned by
    status, to ``area=quarantine``. Returns the quarantined lines.
    """
    routed = route_raw_lines(
        ensure_parallelism(read_lines_with_stable_ids(spark, source))
    )
    return get_quarantined_lines(
        create_table(routed, output or new_scratch_path(spark), [AREA_COLUMN, "status"])
    )


def gate_deliveries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_rejected_share: float = 0.05,
) -> DataFrame:
    """Publish cleaned records only from files whose rejection rate is within the threshold.

    Writes ``verdicts`` and ``published`` atomically under the output directory, and returns the
    validation result for each file.
    """
    lines = read_lines_with_stable_ids(spark, source).select(
        "line_id", "file_name", "line"
    )
    with publish(spark, output or new_scratch_path(spark)) as staging_path:
        validation_results = checkpoint(
            line_checks.validate_deliveries(lines, max_rejected_share)
        )
        validation_results.write.parquet(join_path(staging_path, "verdicts"))
        valid_files = Lookup(
            validation_results.filter("passed").select("file_name"), ["file_name"]
        )
        clean_lines(valid_files.join(ensure_parallelism(lines), "semi")).write.parquet(
            join_path(staging_path, "published")
        )
    return validation_results


def repair_rejected_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Repair malformed lines where the fix is unambiguous, and quarantine the rest.

    Handles extra and missing separators, extra fields, unclosed quotes, concatenated records and
    alternative delimiters. Records are written to ``area=records``, and lines that were not fully
    recovered to ``area=quarantine``. Returns the records, numbered by ``part`` within their line,
    plus a row with part 0 for each line that produced no records.
    """
    lines = read_lines_with_stable_ids(spark, source)
    output = output or new_scratch_path(spark)
    require_absent(spark, output)
    table = create_table(repair_lines(ensure_parallelism(lines)), output, [AREA_COLUMN])
    return table.dropna(subset="part").select(
        "line_id", "part", "file_name", "status", *FIELDS
    )


def curate_deliveries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    aliases: str | None = None,
    max_rejected_share: float = 0.05,
) -> DataFrame:
    """Curate raw deliveries into one record per country, year, commodity code and flow.

    The output covers every input line and is partitioned by disposition. ``fate=published`` is the
    analytics table, and ``fate=subtotal`` holds the subtotals. The alias table is read from
    ``aliases``, which defaults to ``source``. For text files, name order is used as delivery order.
    """
    lines = read_lines_with_stable_ids(spark, source)
    country_aliases = read_named_table(spark, aliases or source, "country_aliases")
    output = output or new_scratch_path(spark)
    require_absent(spark, output)
    curated = curate(ensure_parallelism(lines), country_aliases, max_rejected_share)
    # The write already sorts lines by disposition; a sort-merge join would buffer them twice.
    with prefer_shuffled_hash_joins(spark):
        return create_table(curated, output, [DISPOSITION_COLUMN])
