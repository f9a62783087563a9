"""Timetable archives: member extraction and CSV scans aligned by header name.

Archives are unzipped inside ``mapInPandas`` tasks, one archive at a time,
and each wanted member is written as its own file under a folder named after
the archive's landing path, through ``pyarrow.fs`` so the folder may be on
any shared file system. Each extracted member is then parsed by the task that
holds its row of the manifest, column by column name, so neither the members'
names nor their rows pass through one machine.
"""

from __future__ import annotations

import csv
import io
import itertools
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.paths import path_key
from punctual.session import file_system, ship_package

TIMETABLE_MEMBERS = ("stops.txt", "routes.txt", "trips.txt", "stop_times.txt")

#: Bytes of a member copied at a time.
COPY_BYTES = 1 << 20

#: CSV rows handed over at a time.
ROWS_AT_ONCE = 20_000

EXTRACT_SCHEMA = (
    "path string, member string, n_bytes long, n_lines long, header string, file string, "
    "error string"
)


def _join(*parts: str) -> str:
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(parts))


def _extract_batches(out_dir: str, members: tuple[str, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = file_system(out_dir)
        for batch in batches:
            rows = []
            for path, key, content in zip(batch["path"], batch["key"], batch["content"]):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(bytes(content)))
                    names = set(archive.namelist())
                except Exception as exc:
                    rows.append({"path": path, "member": None, "n_bytes": None, "n_lines": None,
                                 "header": None, "file": None,
                                 "error": f"{type(exc).__name__}: {exc}"})
                    continue
                folder = _join(base, key)
                filesystem.create_dir(folder, recursive=True)
                for member in members:
                    if member not in names:
                        continue
                    target = _join(folder, member)
                    try:
                        with (
                            archive.open(member) as source,
                            filesystem.open_output_stream(target) as out,
                        ):
                            first = source.readline()
                            out.write(first)
                            n_bytes, n_lines = len(first), first.count(b"\n")
                            while part := source.read(COPY_BYTES):
                                out.write(part)
                                n_bytes += len(part)
                                n_lines += part.count(b"\n")
                    except (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, NotImplementedError) as exc:
                        rows.append({"path": path, "member": member, "n_bytes": None,
                                     "n_lines": None, "header": None, "file": None,
                                     "error": f"{type(exc).__name__}: {exc}"})
                        continue
                    rows.append({
                        "path": path,
                        "member": member,
                        "n_bytes": n_bytes,
                        "n_lines": n_lines,
                        "header": first.rstrip(b"\r\n").decode("utf-8-sig", errors="replace"),
                        "file": target if "://" not in out_dir else _join(out_dir, key, member),
                        "error": None,
                    })
            yield pd.DataFrame(rows, columns=["path", "member", "n_bytes", "n_lines", "header",
                                              "file", "error"])

    return run


def extract_members(
    archives: DataFrame,
    out_dir: str,
    members: tuple[str, ...] = TIMETABLE_MEMBERS,
    path_col: str = "path",
) -> DataFrame:
    """Write the wanted members of every archive under ``out_dir``; one row per member.

    Rows: archive ``path``, ``member``, ``n_bytes`` (uncompressed length),
    ``n_lines`` (line terminators, header included), ``header`` (first
    line), ``file`` (where it was written) and ``error`` (an archive that
    cannot be opened gives one row with the error and no member, a damaged
    member one with its name, and all others are written). Absent
    members give no row; other members are ignored. The folder of an archive
    is its landing path from ``gtfs/`` on, so the layout mirrors landing.
    """
    ship_package(archives.sparkSession)
    src = archives.select(
        F.col(path_col).alias("path"), path_key(path_col).alias("key"), "content"
    )
    return src.mapInPandas(_extract_batches(out_dir, tuple(members)), EXTRACT_SCHEMA)


def header_names(header: str) -> list[str]:
    """Column names of a header line; a column without a name is called ``_c<position>``."""
    names = next(csv.reader([header]), [])
    return [name or f"_c{i}" for i, name in enumerate(names)]


def column_names(members: DataFrame) -> dict[str, list[str]]:
    """The columns of each member name over all archives, in order of first appearance.

    Only the distinct headers are collected, of which a feed has a few. Names that
    differ in upper and lower case are one column.
    """
    found: dict[str, dict[str, str]] = {}
    for member, header in sorted(members.select("member", "header").distinct().collect()):
        for name in header_names(header):
            found.setdefault(member, {}).setdefault(name.lower(), name)
    return {member: list(names.values()) for member, names in found.items()}


def _parse(file: str, columns: list[str]) -> Iterator[list[list[str | None]]]:
    """The values of ``columns``, a list for each, of up to ``ROWS_AT_ONCE`` rows at a time."""
    csv.field_size_limit((1 << 31) - 1)
    filesystem, path = file_system(file)
    with filesystem.open_input_stream(path, compression=None) as source:
        lines = io.TextIOWrapper(source, encoding="utf-8-sig", errors="replace", newline="")
        places: dict[str, int] = {}
        for i, name in enumerate(header_names(lines.readline().rstrip("\r\n"))):
            places.setdefault(name.lower(), i)
        wanted = [places.get(name.lower()) for name in columns]
        rows = (row for row in csv.reader(lines) if len(row) > 1 or (row and row[0].strip()))
        while part := list(itertools.islice(rows, ROWS_AT_ONCE)):
            yield [[row[i] or None if i is not None and i < len(row) else None for row in part] for i in wanted]


def member_rows(members: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of extracted CSV members: ``columns`` as text after ``_path`` and ``_member``.

    ``members`` are rows of :func:`extract_members` without an error. Columns are found by
    header name; one that a file lacks is null, and so is an empty field. Quoted fields keep
    commas and doubled quotes become one. Fields missing at the end of a row are null,
    surplus ones are left out, blank lines are skipped.
    """
    spark = members.sparkSession
    ship_package(spark)
    names = ["_path", "_member", *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, member, file in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for values in _parse(file, columns):
                    n = len(values[0])
                    yield pa.RecordBatch.from_arrays([pa.array(v, pa.string()) for v in ([path] * n, [member] * n, *values)], names)

    # A manifest is small and would be one task; its members are not.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = members.select("path", "member", "file").repartition(tasks, "file")
    escaped = (name.replace("`", "``") for name in names)
    return spread.mapInArrow(run, ", ".join(f"`{name}` string" for name in escaped))
