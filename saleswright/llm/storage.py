"""Intermediate tables and raw files in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame

from saleswright.session import new_work_dir


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written once to the shared work folder and read back.

    Later steps read the same rows however often they run, and a lost
    executor costs only its own tasks.
    """
    spark = table.sparkSession
    path = f"{new_work_dir(spark, purpose)}/table"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


#: Stores that Spark and Arrow name differently.
_SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/", "wasbs://": "abfss://"}


def arrow_uri(path: str) -> str:
    """The name under which Arrow knows a path that Spark can open."""
    for ours, theirs in _SCHEMES.items():
        if path.startswith(ours):
            return theirs + path[len(ours) :].lstrip("/")
    return path


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))


def write_bytes(path: str, parts, attempt: int) -> None:
    """Write one file under a name of this attempt, then move it into place.

    A repeated or speculative task leaves one whole file.
    """
    files, target = _located(path)
    draft = f"{target}.attempt-{attempt}"
    with files.open_output_stream(draft, compression=None) as out:
        for part in parts:
            out.write(part)
    files.move(draft, target)


def make_folder(path: str) -> None:
    files, target = _located(path)
    files.create_dir(target, recursive=True)


def list_files(path: str, ending: str) -> list[str]:
    """The paths in a folder that end in ``ending``, in order."""
    files, target = _located(path)
    names = sorted(f.base_name for f in files.get_file_info(fs.FileSelector(target)))
    return [f"{path}/{name}" for name in names if name.endswith(ending)]


def open_file(path: str):
    """A file of the shared folder, open for reading at any offset."""
    files, target = _located(path)
    return files.open_input_file(target)


@contextmanager
def new_files(paths: list[str], attempt: int) -> Iterator[list]:
    """Open a draft for each path, and move all into place at the end.

    A repeated or speculative task leaves whole files.
    """
    places = [_located(path) for path in paths]
    drafts = [files.open_output_stream(f"{target}.attempt-{attempt}", compression=None) for files, target in places]
    yield drafts
    for draft, (files, target) in zip(drafts, places):
        draft.close()
        files.move(f"{target}.attempt-{attempt}", target)


def mapped_array(path: str, kind: str) -> np.ndarray:
    """A file of numbers, mapped into memory where the store has local paths.

    From any other store the file is read whole. A missing file has no numbers.
    """
    files, target = _located(path)
    found = files.get_file_info(target)
    if not found.size:
        return np.zeros(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(target, kind, "r")
    with files.open_input_file(target) as file:
        return np.frombuffer(file.read(), kind)
