"""Rules on object names and folder prefixes in the lake bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Object names that are bookkeeping, not data: folder entries, commit markers
# and Parquet summary files.
NON_DATA_SUFFIXES = ("/", "_SUCCESS", "_metadata", "_common_metadata")

# Temporary objects written by a file sink before it commits them.
TEMPORARY_PREFIXES = (".inprogress/", ".pending/")

MARKER_NAME = "_SUCCESS"

# URI scheme of the object store that holds the lake.
DEFAULT_SCHEME = "gs://"


def is_data_object(name: Column) -> Column:
    """True for data files: anything that is not a folder entry, marker or summary."""
    cond = F.lit(True)
    for suffix in NON_DATA_SUFFIXES:
        cond = cond & ~name.endswith(suffix)
    return cond


def is_final_object(name: Column) -> Column:
    """False for objects a writer has not committed yet (by their leading folder)."""
    cond = F.lit(True)
    for prefix in TEMPORARY_PREFIXES:
        cond = cond & ~name.startswith(prefix)
    return cond


def is_marker(name: Column) -> Column:
    return name.endswith(MARKER_NAME)


def folder_of(name: Column) -> Column:
    """Name up to and including its last '/', or the whole name plus '/' without one."""
    return F.when(F.instr(name, "/") > 0, F.regexp_extract(name, r"^(.*/)", 1)).otherwise(
        F.concat(name, F.lit("/")))


def object_uri(bucket: Column, name: Column, scheme: str = DEFAULT_SCHEME) -> Column:
    return F.concat(F.lit(scheme), bucket, F.lit("/"), name)


def folder_glob_uri(bucket: Column, prefix: Column, scheme: str = DEFAULT_SCHEME) -> Column:
    """URI of every object under a folder, as a load job takes it."""
    return F.concat(F.lit(scheme), bucket, F.lit("/"), prefix, F.lit("*"))


def partition_date(prefix: Column) -> Column:
    """First ``dt=YYYY-MM-DD`` date text in a path, or null."""
    return F.nullif(F.regexp_extract(prefix, r"dt=(\d{4}-\d{2}-\d{2})", 1), F.lit(""))


def partition_hour(prefix: Column) -> Column:
    """First ``hour=`` followed by one or two digits, as an integer, or null."""
    return F.nullif(F.regexp_extract(prefix, r"hour=(\d{1,2})", 1), F.lit("")).try_cast("int")


def ancestor_folders(name: Column) -> Column:
    """Every folder prefix of an object name: 'a/b/c' gives ['a/', 'a/b/'].

    Exploding this array turns "name starts with prefix" into an equi-join on
    the prefix, so no pairwise comparison of names and folders is needed.
    """
    parts = F.split(name, "/")
    n = F.size(parts)
    folders = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )
    return F.when(n > 1, folders).otherwise(F.array().cast("array<string>"))


def parent_folder(prefix: Column) -> Column:
    """A prefix cut back to its last '/', the folder every matching name lies in."""
    return F.regexp_extract(prefix, r"^(.*/)", 1)
