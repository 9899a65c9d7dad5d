"""Column expressions for archive hours and the paths of the lake's layers.

An archive hour has three spellings:

* the source hour ``yyyy-MM-dd-HH`` (zero-padded), the fact table's
  partition value and the key everything joins on;
* the raw key ``<root>/raw/yyyy-MM-dd/HH/events.json.gz``;
* the download URL ``<base>/yyyy-MM-dd-H.json.gz``, whose hour is not padded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_FILE_NAME = "events.json.gz"
RAW_SUFFIX = ".json.gz"

# raw/YYYY-MM-DD/HH/NAME anywhere in a path; groups are the date, the hour and the name.
RAW_PATH_PATTERN = r"raw/(\d{4}-\d{2}-\d{2})/(\d{2})/([^/]+)$"
# The same with the date and the hour as one group.
RAW_HOUR_PATTERN = r"raw/(\d{4}-\d{2}-\d{2}/\d{2})/[^/]+$"

SOURCE_HOUR_FORMAT = "yyyy-MM-dd-HH"


def source_hour_of_path(path: Column) -> Column:
    """``yyyy-MM-dd-HH`` of a raw-layer path, or NULL when the path has no hour."""
    return F.nullif(F.translate(F.regexp_extract(path, RAW_HOUR_PATTERN, 1), "/", "-"), F.lit(""))


def file_name_of_path(path: Column) -> Column:
    return F.regexp_extract(path, RAW_PATH_PATTERN, 3)


def hour_start(source_hour: Column) -> Column:
    """The UTC start of an archive hour as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(source_hour, F.lit(SOURCE_HOUR_FORMAT))


def source_hour_of_time(ts: Column) -> Column:
    return F.date_format(ts, SOURCE_HOUR_FORMAT)


def source_hour_date(source_hour: Column) -> Column:
    """The date part of a source hour."""
    return F.to_date(F.substring(source_hour, 1, 10))


def partition_key(root: str, hour_ts: Column, file_name: str = RAW_FILE_NAME) -> Column:
    """Raw-layer object key ``<root>/raw/yyyy-MM-dd/HH/<file_name>``.

    The file name must end in ``.json.gz``; anything else is refused before a
    plan is built.
    """
    if not file_name.endswith(RAW_SUFFIX):
        raise ValueError(f"raw file name must end with {RAW_SUFFIX}: {file_name!r}")
    return F.concat_ws(
        "/", F.lit(root.rstrip("/")), F.lit("raw"), F.date_format(hour_ts, "yyyy-MM-dd/HH"), F.lit(file_name)
    )


def checked_source_hour_of_key(path: Column) -> Column:
    """Source hour of a raw key; raises inside the query when the name is not ``*.json.gz``."""
    name = file_name_of_path(path)
    return F.when(
        name.endswith(RAW_SUFFIX), source_hour_of_path(path)
    ).otherwise(F.raise_error(F.concat(F.lit("raw file name must end with .json.gz: "), path)))


def archive_url(base_url: str, hour_ts: Column) -> Column:
    """Download URL of an hour; the hour is not zero-padded."""
    return F.concat(F.lit(base_url.rstrip("/") + "/"), F.date_format(hour_ts, "yyyy-MM-dd-H"), F.lit(RAW_SUFFIX))


def layer_path(root: str, layer: str, source_hour: Column) -> Column:
    """``<root>/<layer>/source_hour=<hour>``, derived from the root and the hour only."""
    return F.concat(F.lit(f"{root.rstrip('/')}/{layer}/source_hour="), source_hour)


def clean_path(root: str, source_hour: Column) -> Column:
    return layer_path(root, "clean", source_hour)


def rejects_path(root: str, source_hour: Column) -> Column:
    return layer_path(root, "rejects", source_hour)
