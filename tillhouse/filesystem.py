"""File system operations that use the session's Hadoop configuration to support any URI scheme."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def is_hidden(name: str) -> bool:
    """Return whether Spark ignores a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, uri: str, beside: "Location | None" = None):
        self._spark = spark
        self.uri = uri
        self._path_of = (
            beside._path_of if beside else self._java("org.apache.hadoop.fs.Path")
        )
        self._path = self._path_of(uri)
        if beside:
            self._files = beside._files
        else:
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            self._files = self._path.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}", beside=self)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_complete(self) -> bool:
        """Return whether this is a single file or a directory with a committed Spark write."""
        return self.is_file() or (self / SUCCESS_MARKER).exists()

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def qualified_uri(self) -> str:
        """Return the URI with its scheme and host, so it resolves identically on every node."""
        return self._files.makeQualified(self._path).toUri().toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> Iterator[str]:
        """Yield the names visible to Spark: a directory's entries, or the file's own name."""
        if not self.exists():
            return
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not is_hidden(name):
                yield name

    def descendants(self) -> Iterator[str]:
        """Recursively yield relative paths of all files and directories, including hidden ones.

        Each level is listed in the JVM and returned as one string to avoid a Py4J call per file.
        """
        root = self._files.makeQualified(self._path).toString().rstrip("/")
        pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root)
        while entries := self._files.globStatus(
            self._path_of(pattern := f"{pattern}/*")
        ):
            paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
            listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
            yield from f",{listing[1:-1]}".split(f",{root}/")[1:]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.create(self._path).close()

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file via a temp file and rename, so partial writes are never visible."""
        parent_dir, _, name = self.uri.rpartition("/")
        temp_file = Location(self._spark, f"{parent_dir}/_{name}.draft", beside=self)
        stream = self._files.create(temp_file._path)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def copy_to(self, target: "Location") -> None:
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            self._files.getConf(),
        )

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def new_folder(self, name: str) -> "OwnedFolder":
        """Create a subdirectory, raising ``FileExistsError`` if it already exists."""
        subdir = OwnedFolder(self._spark, f"{self.uri}/{name}", beside=self)
        if subdir.exists():
            raise FileExistsError(subdir.uri)
        subdir.make_folder()
        return subdir

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)


class OwnedFolder(Location):
    """A directory created by the current run. The library never deletes any other path."""

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
