"""Small-file operations on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Folders that this application created and is therefore allowed to delete.
_own_paths: set[str] = set()


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def qualified_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def mounted_path(self) -> str | None:
        """Return the OS path, or None if the folder is not on a local or mounted disk."""
        fs, path = self.hadoop()
        uri = fs.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        names = (entry.getPath().getName() for entry in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        fs, path = self.hadoop()
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def create(self) -> "Folder":
        fs, path = self.hadoop()
        fs.mkdirs(path)
        return self

    def claim(self) -> "Folder":
        """Register this application as the owner of a folder it is about to create at a never-used path."""
        _own_paths.add(self.path)
        return self

    def remove_if_own(self) -> bool:
        """Delete the folder if this application owns it or its parent, and return whether it did."""
        if _own_paths.isdisjoint((self.path, self.path.rpartition("/")[0])):
            return False
        fs, path = self.hadoop()
        fs.delete(path, True)
        _own_paths.discard(self.path)
        return True

    def move_to(self, target: "Folder") -> None:
        fs, source = self.hadoop()
        _, destination = target.hadoop()
        if fs.exists(destination) or not fs.rename(source, destination):
            raise FileExistsError(f"Could not move {self.path} to {target.path}")

    def read_json(self, name: str) -> dict:
        fs, path = (self / name).hadoop()
        stream = fs.open(path)
        try:
            return json.loads(
                self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
            )
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        """Atomically write a new JSON file. An existing file is never overwritten."""
        staging_file = self / f".{uuid.uuid4().hex}"
        fs, path = staging_file.hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        staging_file.move_to(self / name)
