"""Read and write folders of small text files as DataFrames of `file_path` and `file_text`.

Paths are relative to the folder. Characters that prevent Spark from listing a file, such as a
leading dot or underscore, are percent-encoded on disk. This also prevents path traversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.storage import resolve_folder

_WHOLE_FILE_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}
# (pattern, escape sequence) pairs, in the order they are applied when escaping.
_PATH_ESCAPES = (
    ("%", "%25"),
    (":", "%3A"),
    (r"(?<![^/])/|/\z", "%2F"),
    (r"(?<![^/])\.", "%2E"),
    (r"(?<![^/])_", "%5F"),
)


def _escape_path(path: Column) -> Column:
    for pattern, escape in _PATH_ESCAPES:
        path = F.regexp_replace(path, pattern, escape)
    return path


def _unescape_path(path: Column) -> Column:
    for _, escape in reversed(_PATH_ESCAPES):
        path = F.replace(path, F.lit(escape), F.lit(chr(int(escape[1:], 16))))
    return path


def percent_decode(text: Column | str) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _select_file_columns(text_df: DataFrame, folder: str) -> DataFrame:
    root = resolve_folder(text_df.sparkSession, folder).root.rstrip("/") + "/"
    full_path = percent_decode("_metadata.file_path")
    relative_path = F.substr(full_path, F.instr(full_path, root) + len(root))
    return text_df.select(
        _unescape_path(relative_path).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("file_text"),
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every non-empty file in `folder` as `file_path, landed_at, file_text`."""
    return _select_file_columns(
        spark.read.format("text").load(folder, **_WHOLE_FILE_OPTIONS), folder
    )


def read_folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the same columns as `read_folder`, emitting each new file once."""
    return _select_file_columns(
        spark.readStream.format("text").load(folder, **_WHOLE_FILE_OPTIONS), folder
    )


def write_folder(files_df: DataFrame, folder: str) -> None:
    """Write each row as a file from the executors, overwriting any existing file at that path."""
    target_folder = resolve_folder(files_df.sparkSession, folder)
    target_folder.create()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["name"], batch["file_text"]):
                target_folder.write_text(name.as_py(), text.as_py())
            yield batch.select(["name"])

    escaped_df = files_df.select(
        _escape_path(F.col("file_path")).alias("name"), "file_text"
    )
    written_df = escaped_df.hint("rebalance").mapInArrow(write_batches, "name string")
    written_df.write.format("noop").mode("append").save()


def restore_folder(files_df: DataFrame, folder: str) -> DataFrame:
    """Write a file table to `folder` and return it with the contents read back from disk.

    Any other columns of `files_df` are preserved, as are its empty files, which Spark does not list.
    """
    write_folder(files_df, folder)
    restored_df = read_folder(files_df.sparkSession, folder).select(
        "file_path", "file_text"
    )
    if set(files_df.columns) != set(restored_df.columns):
        restored_df = restored_df.join(files_df.drop("file_text"), "file_path")
    return restored_df.unionByName(files_df.filter(F.col("file_text") == "")).select(
        *files_df.columns
    )


def file_name(path: Column | str = "file_path") -> Column:
    return F.substring_index(path, "/", -1)
