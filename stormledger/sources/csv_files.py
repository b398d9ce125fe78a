"""Read and write CSV: UTF-8 with a header, quotes doubled inside quoted fields, ISO dates, empty fields for null."""

import csv
import uuid
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from stormledger.operators.ordering import number_presorted_rows
from stormledger.schemas import CITY_LIST, LOCATIONS
from stormledger.session import checkpoint_reliably
from stormledger.sources.files import Folder

# Fields may contain line breaks, so files are not splittable and each is read by a single task.
MAX_FILE_ROWS = 100_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Default values for the optional city list columns.
_CITY_LIST_DEFAULTS = {
    "country": None,
    "iso2": None,
    "admin_name": "",
    "capital": None,
    "population": None,
    "population_proper": None,
}


@dataclass(frozen=True)
class Promises:
    """Caller guarantees about CSV files that enable read optimizations.

    ``same_header`` skips the per-file header scan; a file with a different header fails the read.
    ``single_line`` declares that no field contains a line break, so large files can be split across tasks.
    """

    same_header: bool = False
    single_line: bool = False


def write_csv(
    df: DataFrame, path: str, line_end: str = "\n", keep_empty_text: bool = False
) -> None:
    """Write a DataFrame to a new directory as CSV that round-trips through ``read_csv``.

    Empty strings are written like null, or as ``""`` with ``keep_empty_text``. Maps are serialized as JSON.
    Each file contains at most ``MAX_FILE_ROWS`` rows.
    """
    json_cols = {
        field.name: F.to_json(field.name)
        for field in df.schema
        if isinstance(field.dataType, MapType)
    }
    options = {
        "maxRecordsPerFile": MAX_FILE_ROWS,
        "lineSep": line_end,
        "emptyValue": '""' if keep_empty_text else "",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    df.withColumns(json_cols).write.options(**_DIALECT, **options).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    defaults: Mapping[str, Any] | None = None,
    keep_empty_text: bool = False,
    promises: Promises = Promises(),
) -> DataFrame:
    """Read a CSV file or directory, returning the columns of ``schema`` plus a ``stretch`` column.

    Columns are resolved by name from each file's header, so column order and extra columns are ignored.
    Missing columns are filled from ``defaults``. The read fails if a missing column has no default or a
    value cannot be parsed as its type. Files are opened only on executors. ``stretch`` identifies the
    row's input split and sorts by file name, then by offset within the file.
    """
    paths_by_header = (
        _files_by_header(spark, path, promises.same_header)
        if Folder(spark, path).exists()
        else {}
    )
    if not paths_by_header:
        raise FileNotFoundError(f"no CSV file with a header at {path}")
    # Spark also reads quoted empty strings as null by default, so set nullValue to an unused sentinel to keep them.
    null_value = uuid.uuid4().hex if keep_empty_text else ""
    reader = spark.read.options(**_DIALECT, mode="FAILFAST", nullValue=null_value)
    reader = reader.options(
        multiLine=not promises.single_line, enforceSchema=not promises.same_header
    )
    dfs = [
        _read_files_with_header(reader, paths, header, schema, defaults or {})
        for header, paths in paths_by_header.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def read_runs(
    spark: SparkSession,
    path: str,
    schema: StructType,
    run: date | None = None,
    keep_empty_text: bool = False,
    promises: Promises = Promises(),
) -> DataFrame:
    """Read a data layer stored as CSV.

    Archives include ``run_date`` and ``source_seq`` for each row. Single-run files may omit both:
    pass ``run`` to supply the run date and assign ``source_seq`` in line order.
    """
    defaults = None if run is None else {"run_date": run, "source_seq": None}
    df = read_csv(spark, path, schema, defaults, keep_empty_text, promises)
    if run is not None:
        df = number_presorted_rows(
            df.drop("source_seq"), "source_seq", F.col("stretch")
        )
    return df.select(*schema.names)


def write_city_list(locations: DataFrame, path: str) -> None:
    """Write the city list without line numbers, in files whose names sort in line order."""
    write_csv(
        locations.orderBy("line_no").select(*CITY_LIST.names), path, line_end="\r\n"
    )


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a city list, assigning a 1-based ``line_no`` across all files in file name order."""
    cities_df = read_csv(spark, path, CITY_LIST, _CITY_LIST_DEFAULTS)
    return number_presorted_rows(cities_df, "line_no", F.col("stretch")).select(
        *LOCATIONS.names
    )


def _files_by_header(
    spark: SparkSession, path: str, same_header: bool
) -> dict[str, list[str]]:
    """Map each distinct header line to its input paths. Files are listed individually only if headers differ."""
    lines_df = spark.read.text(path).filter(F.col("_metadata.file_block_start") == 0)
    if same_header:
        return {row.value: [path] for row in lines_df.take(1)}
    numbered_df = lines_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("serial")
    )
    headers_df = checkpoint_reliably(
        numbered_df.groupBy("file_path").agg(
            F.min_by("value", "serial").alias("header")
        )
    )
    if len(distinct_headers := headers_df.select("header").distinct().take(2)) < 2:
        return {row.header: [path] for row in distinct_headers}
    header_groups = (
        headers_df.groupBy("header").agg(F.collect_list("file_path")).collect()
    )
    return {header: list(map(unquote, paths)) for header, paths in header_groups}


def _read_files_with_header(
    reader: DataFrameReader,
    paths: list[str],
    header_line: str,
    schema: StructType,
    defaults: Mapping[str, Any],
) -> DataFrame:
    header = next(csv.reader([header_line.removeprefix("\N{BOM}")]))
    if missing := [
        name for name in schema.names if name not in header and name not in defaults
    ]:
        raise ValueError(f"{paths[0]} lacks the columns {missing}")
    name_counts = Counter(map(str.lower, header))
    unique_names = [
        name if name_counts[name.lower()] == 1 else f"{name}_{position}"
        for position, name in enumerate(header)
    ]
    fields = [
        schema[name] if name in schema.names else StructField(unique_name, StringType())
        for name, unique_name in zip(header, unique_names)
    ]
    df = reader.schema(StructType(fields)).csv(paths)
    columns = [
        (
            field.name
            if field.name in header
            else F.lit(defaults[field.name]).cast(field.dataType).alias(field.name)
        )
        for field in schema
    ]
    split_key = F.format_string(
        "%s\t%020d", "_metadata.file_name", "_metadata.file_block_start"
    )
    return df.select(*columns, split_key.alias("stretch"))
