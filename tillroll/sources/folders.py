"""Lightweight file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._root.toString()
        self.name: str = self._root.getName()

    @property
    def address(self) -> str:
        """The fully qualified URI, including the scheme and absolute path."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the non-hidden entries in this directory or a subdirectory, sorted by name."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._child(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a new text file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a new file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target):
            raise FileExistsError(f"{self.location}/{new_name}")
        if not self._files.rename(self._child(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.location}")

    def supersede(self, name: str, replacement_name: str, backup_name: str) -> None:
        """Atomically replace the file `name` with `replacement_name`, so the path always exists.

        The original file is first copied to `backup_name`.
        """
        conf = self._files.getConf()
        hadoop = self._jvm.org.apache.hadoop.fs
        hadoop.FileUtil.copy(
            self._files,
            self._child(name),
            self._files,
            self._child(backup_name),
            False,
            False,
            conf,
        )
        source = self._child(replacement_name)
        target = self._child(name)
        # Some file systems need an explicit OVERWRITE option to rename onto an existing file.
        if not self._files.rename(source, target):
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(self._files.getUri(), conf).rename(
                source, target, options
            )

    def _child(self, name: str) -> JavaObject:
        return self._path(f"{self.location}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/tillroll-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
