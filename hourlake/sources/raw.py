"""The raw layer: hourly gzip archives of JSON lines, stored unchanged under their hour's key.

* ``fetch_archives`` downloads the archive of every hour of a manifest in
  parallel on the executors and lands each complete download;
* ``land_lines`` writes a table of archive lines back into the raw layout
  (one gzip file per archive file, lines in order);
* ``read_raw_lines`` reads landed files as ``file_path, line_no, line``.

A file is only ever replaced by a complete, valid gzip: it is staged on the
executor, decompressed again in full, and only then stored under its key, on
any file system that Arrow knows. Every landing is logged in a small file of its
own, so a stream also sees an hour that lands again. A failed download, a truncated file or an empty answer
leaves any earlier copy in place and is reported as a status row. A retried task stores the same file again, which is harmless.

Gzip is not splittable, so each archive file is read by one task; the
cluster parallelises across hours.
"""

from __future__ import annotations

import base64
import binascii
import gzip
import io
import itertools
import os
import re
import shutil
import sys
import tempfile
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.paths import RAW_PATH_PATTERN

LAND_SCHEMA = "file_path string, raw_key string, n_lines bigint, n_bytes bigint, status string"
FETCH_SCHEMA = "source_hour string, url string, raw_key string, status string, http_status int, n_bytes bigint, n_lines bigint, error string"

# Relative part of a raw key below the lake root: raw/yyyy-MM-dd/HH/name.
RAW_RELATIVE = r"(raw/\d{4}-\d{2}-\d{2}/\d{2}/[^/]+)$"

# One small text file for each archive that landed, holding its key.
LANDINGS = "landings"

# The task functions below are shipped with their helpers by value, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOWNLOAD_TIMEOUT_SECONDS = 60
# zlib's default level: standard gzip at a fraction of level 9's CPU cost.
GZIP_LEVEL = 6
CHUNK_BYTES = 1 << 20
LANDED_AT_ONCE = 1000


def _check_gzip(source: BinaryIO) -> int:
    """Decompress an archive in full; returns its number of lines.

    Raises unless it consists of one or more complete gzip members and nothing else.
    """
    n, last = 0, b"\n"
    data = source.read(CHUNK_BYTES)
    if not data:
        raise EOFError("empty archive")
    while data:
        member = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not member.eof:
            text = member.decompress(data, CHUNK_BYTES)
            n, last = n + text.count(b"\n"), text[-1:] or last
            data = member.unused_data or member.unconsumed_tail or source.read(CHUNK_BYTES)
            if not (member.eof or data or text):
                raise EOFError("truncated archive")
    return n + (last != b"\n")


def file_system(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a lake's root and the root's path there.

    A path without a scheme is on this machine or a mounted share; ``file``, ``s3`` (also ``s3a``), ``gs`` and ``hdfs``
    addresses are taken, any other scheme raises.
    """
    root = root.rstrip("/")
    if not re.match(r"\w[\w+.-]*:", root):
        return fs.LocalFileSystem(), root
    address = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", root))
    return fs.FileSystem.from_uri(address)


def _publish(files: fs.FileSystem, base: str, staged: str, key: str) -> tuple[str, int]:
    """Store a staged file under ``key`` if it is a complete gzip, and log that it landed; otherwise leave any earlier copy.

    An object store shows an upload only once it is complete. Elsewhere the file
    arrives under a hidden name, which Spark's listings skip, and is then renamed.
    """
    try:
        with open(staged, "rb") as source:
            n_lines = _check_gzip(source)
    except (OSError, EOFError, zlib.error):
        return "invalid", 0
    folder, name = f"{base}/{key}".rsplit("/", 1)
    files.create_dir(folder, recursive=True)
    at_once = files.type_name in ("s3", "gcs")
    target = f"{folder}/{name}" if at_once else f"{folder}/.{name}.tmp-{uuid.uuid4().hex}"
    with open(staged, "rb") as source, files.open_output_stream(target, compression=None) as out:
        shutil.copyfileobj(source, out, CHUNK_BYTES)
    if not at_once:
        files.move(target, f"{folder}/{name}")
    files.create_dir(f"{base}/{LANDINGS}", recursive=True)
    with files.open_output_stream(f"{base}/{LANDINGS}/{uuid.uuid4().hex}.txt") as out:
        out.write(f"{key}\n".encode())
    return "landed", n_lines


def _joined(lines: pa.Array) -> pa.Buffer:
    """The bytes of lines with newlines between them; no line becomes a Python object."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "\n")[0].as_buffer()


def land_lines(lines: DataFrame, root: str, n_files_per_task: int | None = None) -> DataFrame:
    """Write archive lines into ``<root>/raw/yyyy-MM-dd/HH/<name>``, one gzip file per ``file_path``.

    ``file_path`` must hold the raw-relative key ``raw/yyyy-MM-dd/HH/name``.
    Rows are hash-partitioned by file and sorted by line number, then each
    task streams its files to disk batch by batch, so no file is ever held in
    memory whole. Returns one status row per file (``landed`` or
    ``invalid``); the result is lazy, so callers materialise it once.
    """
    file_system(root)  # an unknown scheme fails here, not in a task
    # More parts than cores: a core whose archives are small takes another part.
    n = 4 * lines.sparkSession.sparkContext.defaultParallelism if n_files_per_task is None else n_files_per_task

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(root)
        out: list[tuple] = []
        current, fh, n_written = None, None, 0
        with tempfile.TemporaryDirectory() as folder:
            staged = os.path.join(folder, "archive.gz")

            def close():
                if fh is not None:
                    fh.close()
                    status, _ = _publish(files, base, staged, current)
                    out.append((current, f"{base}/{current}", n_written, os.path.getsize(staged), status))

            for batch in batches:
                # The copy of the joined lines stays small.
                for at in range(0, batch.num_rows, LANDED_AT_ONCE):
                    part = batch.slice(at, LANDED_AT_ONCE)
                    runs, start = pc.run_end_encode(part["file_path"]), 0
                    for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                        if path is not None:
                            if path != current:
                                close()
                                current, fh, n_written = path, gzip.open(staged, "wb", compresslevel=GZIP_LEVEL), 0
                            fh.write(_joined(part["line"].slice(start, end - start)))
                            fh.write(b"\n")
                            n_written += end - start
                        start = end
            close()
        columns = zip(*out) if out else [[]] * 5
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["file_path", "raw_key", "n_lines", "n_bytes", "status"])

    relative = F.regexp_extract(F.col("file_path"), RAW_RELATIVE, 1)
    return (
        lines.select(relative.alias("file_path"), "line_no", "line")
        .repartition(n, "file_path")
        .sortWithinPartitions("file_path", "line_no")
        .mapInArrow(write, LAND_SCHEMA)
    )


def number_lines(text: DataFrame) -> DataFrame:
    """Line numbers (from 1) of lines read from whole, unsplit files.

    ``text`` has ``value`` and ``file_path``. A gzip file is read in order by a
    single task, so within one (file, task) the increasing row id counts lines;
    the per-file offsets are one row per file, aggregated and broadcast.
    """
    t = text.select(
        F.col("file_path"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_rid"),
        F.spark_partition_id().alias("_pid"),
    )
    first = t.groupBy("file_path", "_pid").agg(F.min("_rid").alias("_first"))
    return t.join(F.broadcast(first), ["file_path", "_pid"]).select(
        "file_path", (F.col("_rid") - F.col("_first") + 1).alias("line_no"), "line"
    )


def read_raw_lines(spark: SparkSession, root: str, hours: list[str] | None = None) -> DataFrame:
    """Landed archive lines as ``file_path`` (raw-relative key), ``line_no`` and ``line``.

    ``hours`` (``yyyy-MM-dd-HH``) limits the read to those hours' folders.
    """
    base = root.rstrip("/")
    if hours is None:
        paths = [f"{base}/raw/*/*/*.json.gz"]
    else:
        paths = [f"{base}/raw/{h[:10]}/{h[11:13]}/*.json.gz" for h in hours]
    text = (
        spark.read.option("lineSep", "\n")
        .option("wholetext", "false")
        .text(paths)
        .select("value", F.regexp_extract(F.col("_metadata.file_path"), RAW_RELATIVE, 1).alias("file_path"))
    )
    return number_lines(text)


def _download(url: str, dest: str, timeout: int) -> tuple[int | None, int | None, str | None]:
    """Stream ``url`` into ``dest`` chunk by chunk; returns (HTTP status, bytes, error)."""
    from urllib.error import HTTPError, URLError
    from urllib.request import urlopen

    try:
        with urlopen(url, timeout=timeout) as r, open(dest, "wb") as out:
            n = 0
            while True:
                chunk = r.read(CHUNK_BYTES)
                if not chunk:
                    break
                out.write(chunk)
                n += len(chunk)
            return getattr(r, "status", 200) or 200, n, None
    except HTTPError as e:
        return e.code, None, f"http {e.code}"
    except (URLError, OSError, ValueError) as e:
        reason = getattr(e, "reason", e)
        return None, None, f"{type(reason).__name__}: {reason}"


def fetch_archives(manifest: DataFrame, root: str, timeout: int = DOWNLOAD_TIMEOUT_SECONDS) -> DataFrame:
    """Download every hour of ``manifest`` (``source_hour``, ``url``) into the raw layer.

    Hours are spread over the executors; each task downloads its hours in
    chunks, validates the gzip and moves it into place. Status per hour:
    ``landed``, ``missing`` (404 or no such file), ``failed`` (any other
    error, a timeout included) or ``invalid`` (not a complete gzip). A failed
    download writes nothing. ``http(s)://`` and ``file://`` URLs are taken.
    The result is lazy: materialise it once, since each evaluation downloads.
    """
    file_system(root)  # an unknown scheme fails here, not in a task

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = file_system(root)
        for pdf in batches:
            rows = []
            for hour, url in zip(pdf["source_hour"], pdf["url"]):
                key = f"raw/{hour[:10]}/{hour[11:13]}/events.json.gz"
                with tempfile.TemporaryDirectory() as folder:
                    staged = os.path.join(folder, "archive.gz")
                    code, n_bytes, err = _download(url, staged, timeout)
                    if n_bytes is None:
                        missing = code == 404 or (err or "").startswith("FileNotFoundError")
                        rows.append((hour, url, f"{base}/{key}", "missing" if missing else "failed", code, None, None, err))
                        continue
                    status, n_lines = _publish(files, base, staged, key)
                rows.append((hour, url, f"{base}/{key}", status, code, n_bytes, n_lines if status == "landed" else None, None))
            yield pd.DataFrame(
                rows, columns=["source_hour", "url", "raw_key", "status", "http_status", "n_bytes", "n_lines", "error"]
            ).astype({"http_status": "Int32", "n_bytes": "Int64", "n_lines": "Int64"})

    n = max(1, manifest.sparkSession.sparkContext.defaultParallelism)
    return manifest.select("source_hour", "url").repartition(n).mapInPandas(run, FETCH_SCHEMA)


def _decoded(body: str | None) -> bytes:
    """The bytes of a base64 text; none if it isn't one."""
    try:
        return base64.b64decode(body or "", validate=True)
    except (binascii.Error, ValueError):
        return b""


def latest_valid_responses(responses: DataFrame) -> DataFrame:
    """The latest response of each ``source_hour`` that answered 200 with a complete archive.

    ``responses`` has a unique ``response_id``, ``source_hour``, ``received_at``, ``http_status`` and ``body``, the
    archive's bytes as base64 text. Only ids and times are shuffled to choose the responses.
    """

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keep = []
            for body in pdf["body"]:
                try:
                    keep.append(_check_gzip(io.BytesIO(_decoded(body))) >= 0)
                except (EOFError, zlib.error):
                    keep.append(False)
            yield pdf.loc[keep, ["response_id", "source_hour", "received_at"]]

    answered = responses.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    kinds = {f.name: f.dataType.simpleString() for f in responses.schema.fields}
    valid = answered.select("response_id", "source_hour", "received_at", "body").mapInPandas(
        complete, ", ".join(f"{c} {kinds[c]}" for c in ("response_id", "source_hour", "received_at"))
    )
    last = valid.groupBy("source_hour").agg(F.max(F.struct("received_at", "response_id"))["response_id"].alias("response_id"))
    return answered.join(last.select("response_id"), "response_id", "left_semi")


LINE_BATCH = 10_000


def response_lines(responses: DataFrame) -> DataFrame:
    """The lines of every response that answered 200 with a complete archive, ready to be parsed.

    ``response_id, received_at, file_path, line_no, line``; ``file_path`` is the raw key of the response's hour. Each archive begins with
    an empty line of number 0, so one without lines shows as well. Lines leave a task in batches, however large the archive is.
    """
    schema = pa.schema([("response_id", pa.int64()), ("received_at", pa.timestamp("us", "UTC")), ("file_path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, received, hour, body in zip(*batch.columns, strict=True):
                data, at = _decoded(body.as_py()), 0
                try:
                    _check_gzip(io.BytesIO(data))
                except (EOFError, zlib.error):
                    continue
                key = f"raw/{hour.as_py()[:10]}/{hour.as_py()[11:13]}/events.json.gz"
                lines = itertools.chain([b""], gzip.GzipFile(fileobj=io.BytesIO(data)))
                while some := [x.rstrip(b"\n").decode(errors="replace") for x in itertools.islice(lines, LINE_BATCH)]:
                    n = len(some)
                    columns = [pa.repeat(number, n), pa.repeat(received, n).cast(schema.types[1]), pa.repeat(key, n), pa.array(range(at, at + n), pa.int64()), pa.array(some)]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)
                    at += n

    answered = responses.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    source = answered.select("response_id", F.col("received_at").cast("timestamp").alias("received_at"), "source_hour", "body")
    return source.mapInArrow(run, "response_id long, received_at timestamp, file_path string, line_no long, line string")


def land_responses(responses: DataFrame, root: str) -> DataFrame:
    """Store the archive of each response (``source_hour``, ``body``) unchanged under its hour's raw key.

    There is at most one response for an hour. Returns ``source_hour, status``; the result is
    lazy, so callers materialise it once.
    """
    file_system(root)  # an unknown scheme fails here, not in a task

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = file_system(root)
        for pdf in batches:
            rows = []
            for hour, body in zip(pdf["source_hour"], pdf["body"]):
                with tempfile.TemporaryDirectory() as folder:
                    staged = os.path.join(folder, "archive.gz")
                    with open(staged, "wb") as out:
                        out.write(_decoded(body))
                    status, _ = _publish(files, base, staged, f"raw/{hour[:10]}/{hour[11:13]}/events.json.gz")
                rows.append((hour, status))
            yield pd.DataFrame(rows, columns=["source_hour", "status"])

    return responses.select("source_hour", "body").mapInPandas(run, "source_hour string, status string")


__all__ = ["land_lines", "read_raw_lines", "number_lines", "fetch_archives", "latest_valid_responses", "response_lines", "land_responses", "RAW_PATH_PATTERN"]
