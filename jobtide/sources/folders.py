"""Output folders on any Hadoop file system.

Output is written to a hidden staging folder and committed by renaming it into place, so an
interrupted job leaves no partial output. This requires a file system with atomic folder renames
and a single writer per folder at a time.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cached_property
from urllib.parse import quote, unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Replaced output is archived here. Spark ignores names that start with an underscore.
ARCHIVE_DIR = "_superseded"
# Marks completed output that is pending commit while the previous version is archived.
_STAGING_PREFIX = "_incoming-"
_METADATA_FILE = "_note.json"
_ARCHIVE_TIME_FORMAT = "%Y%m%dT%H%M%S%f"


class Folder:
    """A path that Spark can read and write; `folder / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        child = Folder(self.spark, f"{self.path}/{name}")
        child._files = self._files
        return child

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._hadoop_path)

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        return sorted(
            name for name in self.recover() if not name.startswith(("_", "."))
        )

    def recover(self) -> set[str]:
        """Complete any interrupted `install` and return all entry names in the folder."""
        entries = self._files.listStatus(self._hadoop_path) if self.exists() else []
        names = {entry.getPath().getName() for entry in entries}
        pending = {
            unquote(name[len(_STAGING_PREFIX) :])
            for name in names
            if name.startswith(_STAGING_PREFIX)
        }
        for name in pending - names:
            self._admit(name)
        return names | pending

    def note(self) -> dict:
        """Return the metadata written by `write_note`, or an empty dict if there is none."""
        metadata_file = self / _METADATA_FILE
        if not metadata_file.exists():
            return {}
        with closing(self._files.open(metadata_file._hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_note(self, metadata: Mapping) -> None:
        """Write JSON metadata to a staged folder so it is committed together with the data."""
        with closing(
            self._files.create((self / _METADATA_FILE)._hadoop_path, False)
        ) as stream:
            stream.write(json.dumps(dict(metadata)).encode())

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new hidden staging path inside this folder and delete it on exit."""
        staged = self.create() / f"_staging-{uuid4().hex}"
        try:
            yield staged
        finally:
            self._files.delete(staged._hadoop_path, True)

    def adopt(self, staged: "Folder", name: str) -> None:
        """Move a completed file or folder into this folder as `name`, which must not exist yet."""
        if not self._files.rename(staged._hadoop_path, (self / name)._hadoop_path):
            raise OSError(f"Could not rename {staged.path} to {self.path}/{name}")

    def install(self, staged: "Folder", name: str) -> None:
        """Commit staged output as `name`, archiving any previous version."""
        if not (self / name).exists():
            self.adopt(staged, name)
            return
        self._archive(_staging_name(name))
        self.adopt(staged, _staging_name(name))
        self._archive(name)
        self._admit(name)

    def supersede(self, name: str) -> None:
        """Archive the named output, if any, hiding it from readers but keeping it for recovery."""
        self._archive(_staging_name(name))
        self._archive(name)

    def superseded(self, before: datetime) -> list[str]:
        """List the paths of output archived before the given time. These are no longer read."""
        archive = self / ARCHIVE_DIR
        cutoff = f"{before.astimezone(UTC):{_ARCHIVE_TIME_FORMAT}}"
        return [
            (archive / timestamp).path
            for timestamp in archive.names()
            if timestamp < cutoff
        ]

    def _archive(self, name: str) -> None:
        current = self / name
        if current.exists():
            archive = self / f"{ARCHIVE_DIR}/{datetime.now(UTC):{_ARCHIVE_TIME_FORMAT}}"
            archive.create().adopt(current, name)

    def _admit(self, name: str) -> None:
        """Commit pending output. A concurrent reader may already have done so via `recover`."""
        try:
            self.adopt(self / _staging_name(name), name)
        except (OSError, Py4JJavaError):
            if not (self / name).exists():
                raise


class TemporaryFolder(Folder):
    """A temporary folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self._files = parent._files
        self.create()
        self._files.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.cancelDeleteOnExit(self._hadoop_path)
        self._files.delete(self._hadoop_path, True)


def _staging_name(name: str) -> str:
    """Return the staging name, URL-encoded because Spark does not ignore names containing `=`."""
    return f"{_STAGING_PREFIX}{quote(name)}"
