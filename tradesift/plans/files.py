"""Jobs that read, audit, preview, compact and export text files."""

from pyspark.sql import DataFrame, SparkSession

from tradesift.operators import line_checks
from tradesift.operators.cleaning import sanitize_records, record_as_line
from tradesift.operators.filters import filter_valid_year
from tradesift.operators.ranking import with_line_numbers
from tradesift.schema import FIELD_COUNT
from tradesift.sources.figures import log_metrics
from tradesift.sources.inputs import is_text_source, read_lines, read_records
from tradesift.sources.scratch import checkpoint, new_scratch_path
from tradesift.sources.text import read_numbered_text, replace_text


class AuditError(Exception):
    """Raised when cleaned text contains lines with the wrong number of fields."""


def enforce_audit(audit: DataFrame) -> None:
    """Log a single-row audit result and raise ``AuditError`` if it reports malformed lines."""
    counts = audit.first()
    log_metrics(counts.asDict())
    if not counts.ok:
        raise AuditError(
            f"{counts.n_bad} of {counts.n_lines} lines have the wrong width"
        )


def scan_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return every raw line with its file name and line number within that file."""
    lines = _read_raw_lines(spark, source)
    numbered_lines = (
        lines if "line_number" in lines.columns else with_line_numbers(lines, lines)
    )
    return numbered_lines.select("file_name", "line_number", "line")


def audit_width(
    spark: SparkSession, source: str, *, width: int = FIELD_COUNT, strict: bool = False
) -> DataFrame:
    """Count all lines of stored cleaned text and those without exactly ``width`` fields.

    In ``strict`` mode, which the CLI uses, counts are logged and any malformed line fails the run.
    """
    audit = line_checks.audit_width(read_lines(spark, source, "archive_lines"), width)
    if strict:
        audit = checkpoint(audit)
        enforce_audit(audit)
    return audit


def list_malformed(
    spark: SparkSession, source: str, *, width: int = FIELD_COUNT
) -> DataFrame:
    """List the file and line number of every raw line without exactly ``width`` fields."""
    return line_checks.list_malformed(_read_raw_lines(spark, source), width)


def preview_files(spark: SparkSession, source: str, *, limit: int = 5) -> DataFrame:
    """Return the first lines of each cleaned file, split into fields."""
    return line_checks.preview_files(read_lines(spark, source, "archive_lines"), limit)


def compact_files(
    spark: SparkSession, source: str, output: str | None = None, *, files: int = 1
) -> DataFrame:
    """Compact a directory of small text files, leaving every line unchanged.

    On HDFS and object stores each file is written by one task, so increase ``files`` for large
    inputs. The merged text replaces the output's ``current`` directory, and the source files are
    not modified. Returns the lines read back from the output.
    """
    lines = read_lines(spark, source, "archive_lines")
    return replace_text(lines, output or new_scratch_path(spark), files).select("line")


def export_clean_text(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export typed records with valid years as cleaned text, for tools that expect that format.

    Replaces the output's ``current`` directory and returns the lines read back from it.
    """
    records = read_records(spark, source, spread_out=True)
    lines = sanitize_records(filter_valid_year(records)).select(record_as_line())
    return replace_text(lines, output or new_scratch_path(spark)).select("line")


def _read_raw_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read raw lines, adding ``line_number`` without a shuffle if the source is text."""
    reader = (
        read_numbered_text
        if is_text_source(spark, source, "trade_lines")
        else read_lines
    )
    return reader(spark, source)
