"""Stored files as a Spark data source, listed by tasks.

Storage holds a folder for each bucket, with landed files under
``input/<batch folder>/``. The driver lists only those folders; tasks share them and
list their files, at any depth. Unlike Spark's own file sources this one also
shows empty files and those whose names start with '_' or '.'.

As a stream the source gives each file once its contents have settled, and again
whenever it is replaced: a batch holds the files modified in its span of time.
That span is all the progress there is to keep, so no list of seen files grows.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from sluice.presets import INPUT_PREFIX

#: Microseconds between a file's time stamp and the moment it is sure to be listed, unless told otherwise.
SETTLED = 60_000_000
#: How many tasks share the folders to list, at most.
MOST_TASKS = 64


def open_storage(url: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as Spark takes it, and the folder's path there."""
    url = re.sub("^s3[an]:", "s3:", url.rstrip("/"))
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", url))


class Folder:
    """One folder to list, and which of its files to give: those modified after `since`, up to `until`."""

    def __init__(self, bucket: str, path: str, deep: bool, since: int = -1, until: int | None = None):
        self.bucket, self.path, self.deep, self.since, self.until = bucket, path, deep, since, until


class Share(InputPartition):
    """The folders that one task lists."""

    def __init__(self, folders: list[Folder]):
        self.folders = folders


class _Listing(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["path"]
        self.batches = set(options["batches"].split(",")) if "batches" in options else None

    def folders(self, since: int = -1, until: int | None = None) -> list[Share]:
        storage, root = open_storage(self.url)
        found = []
        for bucket in storage.get_file_info(fs.FileSelector(root)):
            top = f"{bucket.path}/{INPUT_PREFIX.rstrip('/')}"
            if bucket.type != fs.FileType.Directory or storage.get_file_info(top).type != fs.FileType.Directory:
                continue
            if self.batches is None:
                found.append(Folder(bucket.base_name, top, False, since, until))
            found += [Folder(bucket.base_name, f.path, True, since, until) for f in storage.get_file_info(fs.FileSelector(top))
                      if f.type == fs.FileType.Directory and (self.batches is None or f.base_name in self.batches)]
        # Starting a task takes longer than listing a folder of some files.
        return [Share(found[n::MOST_TASKS]) for n in range(min(len(found), MOST_TASKS))]

    def partitions(self) -> list[Share]:
        return self.folders()

    def read(self, share: Share) -> Iterator[tuple]:
        storage, root = open_storage(self.url)
        for folder in share.folders:
            start = len(f"{root}/{folder.bucket}/")
            for file in storage.get_file_info(fs.FileSelector(folder.path, recursive=folder.deep)):
                modified = (file.mtime_ns or 0) // 1000
                if file.type == fs.FileType.File and folder.since < modified and (folder.until is None or modified <= folder.until):
                    yield folder.bucket, file.path[start:], file.path, file.size, modified


class _Arrivals(_Listing, DataSourceStreamReader):
    def __init__(self, options: dict):
        super().__init__(options)
        self.settled = int(options.get("settled", SETTLED))

    def initialOffset(self) -> dict:
        return {"until": -1}

    def latestOffset(self) -> dict:
        return {"until": time.time_ns() // 1000 - self.settled}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        return self.folders(start["until"], end["until"])


class StoredFiles(DataSource):
    """Spark's view of the listing: ``spark.read`` or ``spark.readStream`` with format ``stored_files``."""

    @classmethod
    def name(cls) -> str:
        return "stored_files"

    def schema(self) -> str:
        return "bucket string, object_key string, path string, size_bytes long, modified long"

    def reader(self, schema) -> DataSourceReader:
        return _Listing(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Arrivals(self.options)


def _as_objects(files: DataFrame) -> DataFrame:
    """The listing in the shape of the ``landed_objects`` table; a replaced file is a new object."""
    return files.select(F.xxhash64("bucket", "object_key", "modified").alias("object_id"), "bucket", "object_key", "path", "size_bytes",
                        F.timestamp_micros("modified").alias("uploaded_at"))


def stored_files(spark: SparkSession, root: str, batches: list[str] | None = None) -> DataFrame:
    """The landed files of all buckets under a storage root, or of some batch folders only."""
    spark.dataSource.register(StoredFiles)
    reader = spark.read.format(StoredFiles.name())
    if batches is not None:
        reader = reader.option("batches", ",".join(batches))
    return _as_objects(reader.load(root))


def arriving_files(spark: SparkSession, root: str, settled: int = SETTLED) -> DataFrame:
    """A stream of the landed files under a storage root, each whenever it is stored.

    `settled` is how many microseconds old a file must be. It has to cover the clocks'
    differences and the time that storage takes to show a file with its time stamp.
    """
    spark.dataSource.register(StoredFiles)
    return _as_objects(spark.readStream.format(StoredFiles.name()).option("settled", settled).load(root))
