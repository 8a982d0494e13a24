"""Versioned output directories on any file system that Spark can write to.

Overwriting a path in place loses the old data if the job fails. Instead, each write goes to a new numbered
subdirectory and becomes visible only once its commit marker exists. This module never deletes or overwrites files.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

COMMIT_MARKER = "_FINISHED"
FOLDER_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]{8})-(?P<extent>whole|part)(?:-(?P<label>[A-Za-z0-9_-]+))?"
)


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class FileSystem:
    """A thin wrapper for Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(sc._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(sc._jvm, "scala.Predef").genericWrapArray
        self._new_array = sc._gateway.new_array
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified absolute path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Fetch a single string to avoid a Py4J round trip per entry; long-running streams create many directories.
        listing = self._as_sequence(
            self._paths_of(self._system.listStatus(self._path(directory)))
        ).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def find(
        self, directory: str, file_names: Collection[str]
    ) -> list[tuple[str, int, int]]:
        """Search recursively for ``file_names`` and return each match's path, size and modification time in ms.

        Unlike Spark's file listing, this includes directories whose names start with ``_`` or a dot.
        """
        level_paths = self._new_array(self._path, 1)
        listing = None
        level_paths[0] = self._path(directory)
        # Listing a file returns the file itself, so the listing stops changing once all directories are expanded.
        while True:
            statuses = self._system.listStatus(level_paths)
            level_paths = self._paths_of(statuses)
            listing, previous_listing = (
                self._as_sequence(level_paths).mkString("\0"),
                listing,
            )
            if listing == previous_listing:
                break
        indexed_paths = enumerate(listing.split("\0"))
        matches = [
            (path, statuses[index])
            for index, path in indexed_paths
            if path.rpartition("/")[2] in file_names
        ]
        return [
            (path, status.getLen(), status.getModificationTime())
            for path, status in matches
        ]

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(path), False).close()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_path) or not self._system.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(f"{path} cannot be renamed to {new_path}.")


@dataclass(frozen=True)
class Output:
    """The output directory of a single write.

    A ``whole`` output is a full snapshot that supersedes all earlier outputs; others replace only their partitions.
    """

    path: str
    number: int
    whole: bool
    label: str | None


class OutputFolders:
    """The versioned outputs under a base directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.files = FileSystem(spark, base_dir)
        self.home = self.files.absolute(base_dir)

    def all(self) -> list[Output]:
        """Return all outputs, including uncommitted ones, oldest first."""
        return [
            self._output(name)
            for name in self.files.names(self.home)
            if FOLDER_NAME_PATTERN.fullmatch(name)
        ]

    def finished(self, after: int = 0) -> list[Output]:
        """Return committed outputs with a version number greater than ``after``, oldest first."""
        return [
            output
            for output in self.all()
            if output.number > after and self._is_finished(output)
        ]

    def newest(self, whole: bool = False) -> Output | None:
        """Return the latest committed output, if any. If ``whole`` is set, consider only full snapshots."""
        candidates = (
            output for output in reversed(self.all()) if output.whole or not whole
        )
        return next(filter(self._is_finished, candidates), None)

    def begin(self, whole: bool = True, label: str | None = None) -> Output:
        """Return the output for the next write without creating its directory."""
        next_version = max((output.number for output in self.all()), default=0) + 1
        name = f"{next_version:08d}-{'whole' if whole else 'part'}" + (
            f"-{label}" if label else ""
        )
        if not FOLDER_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label takes only letters, digits, '-' and '_': {label!r}"
            )
        return self._output(name)

    def finish(self, output: Output) -> None:
        """Commit a fully written output by creating its commit marker."""
        self.files.touch(f"{output.path}/{COMMIT_MARKER}")

    def holders(self, outputs: Iterable[Output]) -> dict[str, Output]:
        """Map each active ``column=value/...`` partition to the last of ``outputs`` that wrote it."""
        output_by_partition = {}
        for output in outputs:
            updates = dict.fromkeys(self._partitions(output), output)
            output_by_partition = (
                updates if output.whole else output_by_partition | updates
            )
        return output_by_partition

    def unused(self) -> list[Output]:
        """Return superseded outputs, oldest first. They are safe to delete in this order."""
        committed = self.finished()
        in_use = set(self.holders(committed).values())
        latest_version = committed[-1].number if committed else 0
        return [
            output
            for output in self.all()
            if output.number < latest_version and output not in in_use
        ]

    def _partitions(self, output: Output) -> list[str]:
        def list_subpartitions(partition: str) -> list[str]:
            names = self.files.names(f"{output.path}/{partition}")
            return [
                f"{partition}/{name}".removeprefix("/") for name in names if "=" in name
            ]

        partitions = list_subpartitions("")
        while partitions and list_subpartitions(partitions[0]):
            partitions = [
                child
                for partition in partitions
                for child in list_subpartitions(partition)
            ]
        return partitions

    def _is_finished(self, output: Output) -> bool:
        return self.files.exists(f"{output.path}/{COMMIT_MARKER}")

    def _output(self, name: str) -> Output:
        match = FOLDER_NAME_PATTERN.fullmatch(name)
        return Output(
            f"{self.home}/{name}",
            int(match["number"]),
            match["extent"] == "whole",
            match["label"],
        )
