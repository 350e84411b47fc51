"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from hangarcast.errors import OutputError
from hangarcast.runtime import unique_shared_path, create_local_df

NAMES_PER_PAGE = 100_000


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a local disk or mounted share rather than in remote storage."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it is missing, and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, percent-encoded as in the URIs Spark reports, without a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/")


def iter_name_pages(spark: SparkSession, folder: str) -> Iterator[list[str]]:
    """Yield a folder's entry names in bounded pages, including empty files. A missing folder yields nothing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return
    entries = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    paths = _java_class(spark, "scala.Predef").genericWrapArray(entries)
    for start in range(0, paths.length(), NAMES_PER_PAGE):
        # Concatenate in the JVM, because fetching entries one by one over Py4J is slower than the listing itself.
        joined_paths = paths.slice(start, start + NAMES_PER_PAGE).mkString("\0")
        yield [path.rpartition("/")[2] for path in joined_paths.split("\0")]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder."""
    return sorted(name for page in iter_name_pages(spark, folder) for name in page)


def list_names_df(spark: SparkSession, folder: str) -> DataFrame:
    """Return a folder's entry names as a `file_name` column, including the empty files that Spark scans skip.

    Names are staged to Parquet page by page to support folders of any size.
    """
    schema = "file_name string"
    staging_path = unique_shared_path(spark, "file-names")
    make_folder(spark, staging_path)
    for page in iter_name_pages(spark, folder):
        create_local_df(spark, zip(page), schema).write.mode("append").parquet(
            staging_path
        )
    return spark.read.schema(schema).parquet(staging_path)


def sample_parquet_columns(rows: DataFrame) -> set[str] | None:
    """Return the lowercase column names common to a Parquet scan's first and last files, or None if it has no files."""
    spark = rows.sparkSession
    files = rows._jdf.inputFiles()
    return (
        set.intersection(
            *(read_file_columns(spark, files[i]) for i in {0, len(files) - 1})
        )
        if len(files)
        else None
    )


def read_file_columns(spark: SparkSession, uri: str) -> set[str]:
    """Return the lowercase column names of a Parquet file, including the partition columns in its path."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(
        _java_class(spark, "java.net.URI")(uri)
    )
    reader = _java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getFileMetaData()
        .getSchema()
    )
    names = [
        *map(schema.getFieldName, range(schema.getFieldCount())),
        *re.findall("/([^/=]+)=", uri),
    ]
    return {name.lower() for name in names}


def require_replaceable(
    spark: SparkSession, path: str, own_names: Sequence[str]
) -> None:
    """Raise `OutputError` if `path` is a file, or contains a non-hidden entry matching no pattern in `own_names`.

    Spark's overwrite mode deletes everything at the target, so a mistyped path could otherwise destroy input data.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    if not fs.isDirectory(hadoop_path):
        raise OutputError(f"{path} is a file, not the folder of an earlier output")
    for name in chain.from_iterable(iter_name_pages(spark, path)):
        if not re.fullmatch("|".join(["[._].*", *own_names]), name):
            raise OutputError(
                f"{path} holds {name}, which is not part of an earlier output"
            )


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(rows._jdf.inputFiles())


def has_file_with_suffix(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Return whether the folder contains a non-hidden file ending in `suffix`, stopping at the first match."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return False
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if entry.isFile() and name.endswith(suffix) and not name.startswith((".", "_")):
            return True
    return False


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of `path` in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return the timestamp of the folder's `_SUCCESS` marker in epoch milliseconds, or None if it is missing."""
    return get_modification_time(spark, f"{folder}/_SUCCESS")


def get_path_fingerprint(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Return the file count, total bytes and modification time of `path`, to detect added or removed files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ()
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getFileCount(),
        summary.getLength(),
        get_modification_time(spark, path),
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def atomic_rename(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a staged file or folder to `path`. An existing target is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    atomic_rename(spark, temp_path, path)
