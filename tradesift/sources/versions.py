"""Versioned outputs that later runs can replace in full or one partition at a time.

Spark's overwrite mode deletes the old files first, so an interrupted run loses data and readers
can see partial output. Instead, each run writes to its own subfolder and commits by adding a small
numbered log entry to ``_versions``. Readers use the highest number, and data from earlier runs is
never modified or deleted. Each output supports only one writer at a time.

Text is also read by tools unaware of the version log, so its latest folder is named ``current``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tradesift.sources import folders

CURRENT = "current"

_VERSION_LOG_FOLDER = "_versions"
_VERSION_FILE = "_version.json"
_DATA_PREFIX = "version"


@dataclass
class Version:
    """Metadata for one version of an output.

    ``folder`` is the subfolder written by this version. Tables also have a ``schema``, and for
    partitioned tables, ``partitions`` maps each partition to the subfolder that contains it.
    """

    root: str
    number: int
    folder: str
    schema: dict | None = None
    partitions: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def path(self) -> str:
        """The path of the folder written by this version."""
        return folders.join_path(self.root, self.folder)


def get_current_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest committed version of an output, or ``None`` if there is none."""
    name = folders.find_last_name(spark, folders.join_path(root, _VERSION_LOG_FOLDER))
    if name is None:
        return None
    return Version(
        root=root,
        **folders.read_json(spark, folders.join_path(root, _VERSION_LOG_FOLDER, name)),
    )


def resolve_current_path(spark: SparkSession, root: str) -> str:
    """Return the path of the latest version, or ``root`` if it is an unversioned file or folder."""
    version = get_current_version(spark, root)
    if version:
        return (
            version.path
            if folders.exists(spark, version.path)
            else folders.join_path(root, CURRENT)
        )
    if folders.glob_exists(
        spark, folders.join_path(root, f"{_format_version_prefix(1)}-*")
    ):
        raise FileNotFoundError(f"no run has finished writing {root}")
    return root


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield a new version to write to, and commit it as the current one if the block succeeds."""
    previous = get_current_version(spark, root)
    number = previous.number + 1 if previous else 1
    with folders.draft_in(spark, root, _format_version_prefix(number)) as path:
        version = Version(root, number, path.rpartition("/")[2])
        yield version
    log_entry = {key: value for key, value in asdict(version).items() if key != "root"}
    with folders.draft_in(spark, root, "_draft") as staged:
        folders.write_json(spark, staged, log_entry)
        folders.rename_new(
            spark,
            staged,
            folders.join_path(root, _VERSION_LOG_FOLDER, f"{number:012d}.json"),
        )


@contextmanager
def new_text_version(spark: SparkSession, root: str) -> Iterator[Version]:
    """Like ``new_version``, but rename the committed folder to ``current``.

    The previous ``current`` folder is restored to its original name. Fails if ``current`` exists
    but is not a version folder.
    """
    current_path = folders.join_path(root, CURRENT)
    has_current_version = folders.exists(
        spark, folders.join_path(current_path, _VERSION_FILE)
    )
    if not has_current_version:
        folders.require_absent(spark, current_path)
    with new_version(spark, root) as version:
        yield version
        folders.write_json(
            spark,
            folders.join_path(version.path, _VERSION_FILE),
            {"name": version.folder},
        )
    if has_current_version:
        previous_folder = folders.read_json(
            spark, folders.join_path(current_path, _VERSION_FILE)
        )["name"]
        folders.rename_new(
            spark, current_path, folders.join_path(root, previous_folder)
        )
    folders.rename_new(spark, version.path, current_path)


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List older version folders that the current version does not reference, for a retention job."""
    version = get_current_version(spark, root)
    if version is None:
        return []
    referenced_folders = {version.folder, *version.partitions.values()}
    return [
        folders.join_path(root, name)
        for name in folders.list_names(spark, root)
        if name.startswith(f"{_DATA_PREFIX}-")
        and name not in referenced_folders
        and int(name.split("-")[1]) <= version.number
    ]


def _format_version_prefix(number: int) -> str:
    return f"{_DATA_PREFIX}-{number:06d}"
