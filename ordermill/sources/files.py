"""Small-file I/O and folder listing on any Hadoop-compatible file system."""

from contextlib import ExitStack, closing
from uuid import uuid4

from pyspark.sql import SparkSession

# These stores overwrite objects atomically, but implement rename as a copy.
_OBJECT_STORES = ("s3", "s3a", "gs")


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._make_path = self._java("org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """List the entries that match a glob pattern, in ascending order."""
        file_statuses = self._fs.globStatus(self._child(pattern))
        # Concatenate the paths in the JVM to avoid Py4J round trips for every entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(file_statuses)
        object_array = self._gateway.new_array(
            self._java("java.lang.Object"), len(paths)
        )
        self._java("java.lang.System").arraycopy(paths, 0, object_array, 0, len(paths))
        joined_paths = self._java("org.apache.commons.lang3.StringUtils").join(
            object_array, "\0"
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def read_text(self, name: str) -> str | None:
        """Return the content of a small UTF-8 file, or None if it does not exist."""
        if not self._fs.exists(self._child(name)):
            return None
        with closing(self._fs.open(self._child(name))) as stream:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")

    def replace_text(self, name: str, text: str) -> None:
        """Write a small file atomically, so that readers never see a partial write."""
        scheme = self._fs.getUri().getScheme()
        target_path = self._child(name)
        # Bypass local checksum files, which cannot be updated atomically with the data file.
        fs = self._fs.getRawFileSystem() if scheme == "file" else self._fs
        write_path = (
            target_path
            if scheme in _OBJECT_STORES
            else self._child(f"_draft-{uuid4().hex}")
        )
        with closing(fs.create(write_path)) as stream:
            stream.write(text.encode())
        if write_path is not target_path and not fs.rename(write_path, target_path):
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._java("org.apache.hadoop.fs.FileContext")
            context.getFileContext(fs.getUri(), fs.getConf()).rename(
                write_path, target_path, options
            )

    def create(self) -> str:
        """Create the folder if it does not exist and return its fully qualified path."""
        self._fs.mkdirs(self._path)
        return self._fs.makeQualified(self._path).toString()

    def create_temporary(self, prefix: str, exit_stack: ExitStack | None = None) -> str:
        """Create a temporary subfolder and return its path.

        It is deleted when `exit_stack` closes or the application exits.
        """
        temp_dir = self._child(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        if exit_stack:
            exit_stack.callback(self._fs.delete, temp_dir, True)
        return temp_dir.toString()

    def _child(self, name: str):
        return self._make_path(self._path, name)

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)
