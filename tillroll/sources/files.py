"""Small-file I/O and folder listings on any Hadoop file system configured in Spark."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._hadoop_class("fs.Path")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._file_system = self._path_class(self.path).getFileSystem(
            self._configuration
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._statuses(name))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_beginning(self, name: str, max_bytes: int) -> str:
        """Read the first `max_bytes` bytes as text, decompressing based on the file extension."""
        path = self._locate(name)
        codec_factory = self._hadoop_class("io.compress.CompressionCodecFactory")(
            self._configuration
        )
        stream = self._file_system.open(path)
        try:
            if (codec := codec_factory.getCodec(path)) is not None:
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(max_bytes)).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._file_system.create(self._locate(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, raising `FileExistsError` if the target already exists."""
        source = self._locate(name)
        target = self._locate(new_name)
        if self.exists(new_name) or not self._file_system.rename(source, target):
            raise FileExistsError(
                f"Another job has already written {self.path_of(new_name)}"
            )

    def write_from(self, name: str, staged_path: str) -> None:
        """Move the fully written file at `staged_path` to `name`, overwriting any existing file."""
        options = self._hadoop_class("fs.Options$Rename")
        overwrite = self._gateway.new_array(options, 1)
        overwrite[0] = options.OVERWRITE
        context_args = self._file_system.getUri(), self._configuration
        context = self._hadoop_class("fs.FileContext").getFileContext(*context_args)
        context.rename(self._path_class(staged_path), self._locate(name), overwrite)

    def read_record(self, name: str) -> Any:
        return json.loads(self.read_text(name))

    def create_record(self, name: str, record: Any) -> None:
        """Atomically create a JSON file, failing if it already exists."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        self.write_text(temp_name, json.dumps(record, indent=2))
        self._file_system.mkdirs(self._locate(name).getParent())
        self.rename(temp_name, name)

    def _hadoop_class(self, name: str) -> Any:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{name}")

    def _locate(self, name: str) -> Any:
        return self._path_class(self.path_of(name))

    def _statuses(self, name: str) -> list[Any]:
        return (
            list(self._file_system.listStatus(self._locate(name)))
            if self.exists(name)
            else []
        )


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder of `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(
            spark, f"{str(parent).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self._created = self._locate("")
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the folder immediately rather than on exit."""
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)
