"""Write rows as files of their own: workbooks to hand over, tables whose columns differ.

Spark's table writers give every file one schema.  Here each row names a file and holds its
bytes, and the tasks write them side by side.  A set of files is written under a new version
folder, which counts once it is complete, so a second run replaces the first and a stopped run
shows nothing.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from cartonledger.session import ship_package
from cartonledger.sinks.tables import latest_version, next_version

FILE_COLUMNS = "file_path string, content binary"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a plain path or address, and the path within it."""
    local = re.match(r"(file:/*)?(?=/)|file:/*", path)
    if local and local.end():
        path = "/" + path[local.end():].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class FileTreeWriter(DataSourceWriter):
    """Writes ``content`` to ``file_path`` below a new folder."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, rows) -> WriterCommitMessage:
        """Each file gets its name once it is whole, so attempts of one task don't mix."""
        store, folder = file_system(self.folder)
        store.create_dir(f"{folder}/_writing")
        for row in rows:
            part, target = f"{folder}/_writing/{uuid.uuid4().hex}", f"{folder}/{row.file_path}"
            with store.open_output_stream(part) as out:
                out.write(row.content)
            store.create_dir(target.rsplit("/", 1)[0])
            store.move(part, target)
        return WriterCommitMessage()

    def commit(self, messages) -> None:
        """Mark the folder as complete, like Spark's own writers do."""
        store, folder = file_system(self.folder)
        store.create_dir(f"{folder}/_writing")
        store.delete_dir(f"{folder}/_writing")
        store.open_output_stream(f"{folder}/_SUCCESS").close()

    def abort(self, messages) -> None:
        """Take back the folder, which this write made."""
        store, folder = file_system(self.folder)
        if store.get_file_info(folder).type != fs.FileType.NotFound:
            store.delete_dir(folder)


class FileTree(DataSource):
    """Sink for rows of ``file_path`` and ``content``."""

    @classmethod
    def name(cls) -> str:
        return "file_tree"

    def writer(self, schema, overwrite) -> FileTreeWriter:
        return FileTreeWriter(self.options["path"])


def write_files(files: DataFrame, path: str) -> str:
    """Write every row (``file_path``, ``content``) as a file and return their folder.

    The folder is the next version below ``path``; earlier versions stay on disk.
    """
    spark = files.sparkSession
    ship_package(spark)
    spark.dataSource.register(FileTree)
    folder = next_version(spark, path)
    files.select("file_path", "content").write.format("file_tree").mode("append").save(folder)
    return folder


def read_files(spark, path: str, pattern: str = "*") -> DataFrame:
    """``file_path`` (below the version folder) and ``content`` of the newest complete set of files.

    Spark passes over files without content.
    """
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete set of files under {path}")
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder))
    version = folder.rsplit("/", 1)[1]
    return found.selectExpr(f"substring_index(path, '/{version}/', -1) as file_path", "content")
