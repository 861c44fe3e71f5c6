"""File operations that DataFrame readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.isDirectory(path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file and subfolder names in ``folder``, or an empty list if it doesn't exist."""
    fs, path = _resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def get_modification_time(spark: SparkSession, location: str) -> int:
    fs, path = _resolve_path(spark, location)
    return fs.getFileStatus(path).getModificationTime()


def list_data_files(spark: SparkSession, location: str) -> list[tuple[str, int, int]]:
    """Recursively list the path, size and modification time of non-hidden files at a file, folder or glob path."""
    fs, path = _resolve_path(spark, location)
    files = []
    for match in fs.globStatus(path) or ():
        listing = fs.listFiles(match.getPath(), True)
        while listing.hasNext():
            status = listing.next()
            files.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return sorted(
        file for file in files if not file[0].rpartition("/")[2].startswith(("_", "."))
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    write_text(spark, location, "")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class ManagedFolder:
    """A folder created by this run. Pre-existing folders are rejected, so they can never be deleted."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._system, self._path = _resolve_path(spark, location)
        if self._system.exists(self._path):
            raise FileExistsError(location)
        self._system.mkdirs(self._path)

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the folder, or only its child ``name`` if given."""
        self._system.delete(self._path.suffix(f"/{name}") if name else self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


class ManagedCheckpoint:
    """A new DataFrame checkpoint. Removing it deletes only the folder that the checkpoint created."""

    def __init__(self, rows: DataFrame) -> None:
        self.frame = rows.checkpoint()

    def remove(self) -> None:
        checkpoint_file = (
            self.frame._jdf.queryExecution().logical().rdd().getCheckpointFile()
        )
        if checkpoint_file.isDefined():
            fs, path = _resolve_path(self.frame.sparkSession, checkpoint_file.get())
            fs.delete(path, True)
