"""Small-file I/O and directory listings for any file system that Spark can access."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from touchledger.functions.metrics import checksum


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a checksum of the file metadata under ``paths``, without opening any files.

    The checksum changes when a file is added, removed or rewritten.
    """
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.agg(checksum(["path", "length", "modificationTime"])).first()[0]


class Folder:
    """A directory on Hadoop-compatible storage. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        root = self._new_path(location)
        self._storage = root.getFileSystem(sc._jsc.hadoopConfiguration())
        self.location = self._storage.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of ``name``."""
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists. Defaults to checking this directory."""
        return self._storage.exists(self._locate(name))

    def make(self, name: str) -> None:
        """Create a subdirectory, including any missing parents."""
        self._storage.mkdirs(self._locate(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the basenames of the paths that match a glob pattern, in ascending order."""
        statuses = self._storage.globStatus(self._locate(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str | None:
        """Return the text last written to ``name`` by ``replace_text``, or None if missing."""
        existing_path = next(
            (path for path in (name, f"{name}.next") if self.exists(path)), None
        )
        if existing_path is None:
            return None
        stream = self._storage.open(self._locate(existing_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, name: str, text: str) -> None:
        """Atomically replace a small file by writing a temporary file and renaming it.

        Some file systems delete the destination before renaming. If a job fails between the two
        steps, ``read_text`` falls back to the temporary file.
        """
        is_new = not self.exists(name)
        tmp_path = self._locate(f"{name}.first" if is_new else f"{name}.next")
        stream = self._storage.create(tmp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            tmp_path.toUri(), self._storage.getConf()
        )
        context.rename(tmp_path, self._locate(name), options)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        if self.exists(new_name) or not self._storage.rename(
            *map(self._locate, (name, new_name))
        ):
            raise FileExistsError(
                f"{self.path(name)} cannot become {self.path(new_name)}"
            )

    def _locate(self, name: str):
        return self._new_path(self.path(name))
