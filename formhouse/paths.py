"""Path and marker file utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_FOLDERS_PER_PATTERN = 500


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, including the file system scheme."""
    filesystem, path = get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def resolve_path(spark: SparkSession, folder: str, create: bool = False) -> str:
    """Resolve a folder through any Hadoop mount table, for libraries without mount support."""
    filesystem, path = get_fs_and_path(spark, folder)
    if create:
        filesystem.mkdirs(path)
    return filesystem.resolvePath(path).toString()


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a task output folder and return its resolved URI. Raise if it is not empty."""
    if path_exists(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    return resolve_path(spark, folder, create=True)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches anything, on any file system that Spark can read."""
    filesystem, path = get_fs_and_path(spark, pattern)
    return bool(filesystem.globStatus(path))


def build_existing_globs(
    spark: SparkSession, parent: str, folders: Sequence[str]
) -> list[str]:
    """Build globs for the existing ``folders`` under ``parent``. Names must not contain wildcards.

    When glob alternatives contain a slash, Hadoop looks each up directly instead of listing the
    parent.
    """
    offsets = range(0, len(folders), _FOLDERS_PER_PATTERN)
    batches = [
        "/,".join(folders[offset : offset + _FOLDERS_PER_PATTERN]) for offset in offsets
    ]
    patterns = [f"{parent}/{{{batch}/}}" for batch in batches]
    return [pattern for pattern in patterns if path_exists(spark, pattern)]


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's immediate subfolders."""
    filesystem, path = get_fs_and_path(spark, f"{folder}/*")
    statuses = filesystem.globStatus(path) or []
    return [status.getPath().getName() for status in statuses if status.isDirectory()]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    filesystem, path = get_fs_and_path(spark, source)
    if path_exists(spark, target) or not filesystem.rename(
        path, get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not exist."""
    filesystem, path = get_fs_and_path(spark, location)
    filesystem.createNewFile(path)


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Write one short line to a marker file, overwriting any existing content."""
    filesystem, path = get_fs_and_path(spark, location)
    with closing(filesystem.create(path, True)) as stream:
        stream.write(f"{text}\n".encode())


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the line written by :func:`write_marker`, or ``""`` if it is missing or truncated."""
    filesystem, path = get_fs_and_path(spark, location)
    if not filesystem.exists(path):
        return ""
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode().rpartition("\n")[0]


def write_counter(spark: SparkSession, location: str, value: int) -> None:
    """Persist a counter that increments by one.

    Writes alternate between two marker files, so a failed write never loses the previous value.
    """
    write_marker(spark, f"{location}.{value % 2}", str(value))


def read_counter(spark: SparkSession, location: str) -> int:
    """Return the last value fully written by :func:`write_counter`, or 0 if there is none."""
    return max(int(read_marker(spark, f"{location}.{slot}") or 0) for slot in (0, 1))
