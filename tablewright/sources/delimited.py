"""Read CSV datasets in any dialect and write them losslessly."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_and,
    bool_and,
    bool_or,
    col,
    concat,
    concat_ws,
    is_valid_utf8,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    replace,
    shiftleft,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablewright.errors import InputError
from tablewright.functions.columns import column, quoted
from tablewright.functions.values import BOOLEAN_PATTERN, DECIMAL_PATTERN, parse_as
from tablewright.operators.reshaping import union_by_name
from tablewright.operators.validation import CATEGORICAL_SUFFIX
from tablewright.runtime.reuse import run_concurrently
from tablewright.runtime.sizing import collect_bounded
from tablewright.sources.files import list_names
from tablewright.sources.split_csv import ENCODINGS, SplitFiles
from tablewright.sources.store import (
    get_current_version,
    find_latest_version,
    load_report,
    new_version,
    save_report,
)

# RFC 4180. Spark's defaults would escape quotes with a backslash and trim values.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
MAX_DETECTED_FILES = 1_000_000
INFINITY_PATTERN = r"\A[+-]?Infinity\z"

# Bit flags for the types a string can be parsed as. A column gets the first type compatible with all its values.
AS_INTEGER, AS_DECIMAL, AS_BOOLEAN = 1, 2, 4
INFERRED_TYPES = {
    AS_INTEGER: LongType(),
    AS_DECIMAL: DoubleType(),
    AS_BOOLEAN: BooleanType(),
}


@dataclass(frozen=True)
class Dialect:
    """Format settings for a CSV dataset.

    `names` supplies the column names for files without a header. Any other setting that is None is detected per file.
    Spark's own reader can split a file only if it has no `line_breaks_in_values`; `SplitFiles` reads the others.
    """

    separator: str | None = ","
    names: Sequence[str] | None = field(default=None, hash=False)
    encoding: str | None = "UTF-8"
    line_breaks_in_values: bool | None = None

    @property
    def needs_split_reader(self) -> bool:
        """Whether Spark would read each file in a single task and `SplitFiles` supports the dialect."""
        is_supported = self.encoding in ENCODINGS and len(self.separator.encode()) == 1
        return is_supported and bool(self.line_breaks_in_values)

    def options(self) -> dict[str, str | bool]:
        """Return the Spark CSV reader options for this dialect."""
        return {
            "header": self.names is None,
            "sep": self.separator,
            "encoding": self.encoding,
            "multiLine": self.line_breaks_in_values,
            "escape": '"',
        }


DEFAULT_DIALECT = Dialect()
EXPORT_DIALECT = Dialect(line_breaks_in_values=True)
AUTO_DETECT_DIALECT = Dialect(separator=None, encoding=None)


def _get_null_marker(n_columns: int) -> str:
    """Return the null marker. It is empty except for single-column tables, where readers would skip the blank line."""
    return r"\N" if n_columns == 1 else ""


def export_csv(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str | bool
) -> str:
    """Write a UTF-8 CSV dataset with headers as a new version of `folder`, and return its path."""
    with new_version(df.sparkSession, folder) as path:
        writer = df.write.partitionBy(*partition_by).option(
            "nullValue", _get_null_marker(len(df.columns))
        )
        writer.options(**WRITE_OPTIONS | options).csv(path)
    return path


def to_csv_line(fields: Column) -> Column:
    """Format an array of strings as one CSV record, writing nulls as empty fields."""

    def quote_if_needed(value: Column) -> Column:
        quoted_value = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n]'), quoted_value).otherwise(value)

    return array_join(transform(fields, quote_if_needed), ",", "")


def append_csv_lines(lines: DataFrame, header: Column, path: str) -> None:
    """Append a column of preformatted CSV records to a directory, starting each file with the `header` line.

    Unlike Spark's CSV writer, this does not need a column per field, so records can be arbitrarily wide.
    """
    is_first_row = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    lines.toDF("line").select(
        concat_ws("\n", when(is_first_row, header), "line")
    ).write.mode("append").text(path)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the current version of an `export_csv` dataset, failing on records that don't match the schema."""
    # Spark distinguishes a quoted empty string from an empty field only if the null marker is non-empty.
    null_marker = _get_null_marker(len(schema)) or "\x00"
    reader = spark.read.options(
        **EXPORT_DIALECT.options(), lineSep="\n", nullValue=null_marker, mode="FAILFAST"
    )
    return reader.csv(get_current_version(spark, folder), schema).selectExpr(
        *map(quoted, schema.names)
    )


def detect_dialects(
    spark: SparkSession, path: str | list[str], overrides: Dialect = AUTO_DETECT_DIALECT
) -> list[tuple[Dialect, list[str]]]:
    """Group a dataset's files by detected dialect and header, in a single pass that scales to any file size.

    A file is UTF-16 if it starts with that byte order mark, UTF-8 if it is entirely valid UTF-8, and ISO-8859-1
    otherwise. The separator is a semicolon if the first line contains one, and a comma otherwise.
    """
    line = col("value")
    first_line = col("first_line")
    line_order = struct("_metadata.file_block_start", monotonically_increasing_id())
    has_bom = F.hex(substring(first_line.cast("binary"), 1, 2)).isin("FFFE", "FEFF")
    files = (
        spark.read.text(path)
        .filter(line != "")
        .select("_metadata.file_path", line, line_order.alias("place"))
        .groupBy("file_path")
        .agg(
            min_by(line, "place").alias("first_line"),
            bool_and(is_valid_utf8(line)).alias("is_utf8"),
            bool_or(regexp_count(line, lit('"')) % 2 == 1).alias("has_open_quote"),
        )
        .select(
            "file_path",
            when(has_bom, "UTF-16")
            .when(col("is_utf8"), "UTF-8")
            .otherwise("ISO-8859-1")
            .alias("encoding"),
            when(first_line.contains(";"), ";").otherwise(",").alias("separator"),
            (has_bom | col("has_open_quote")).alias("has_line_breaks"),
            xxhash64(first_line if overrides.names is None else lit(0)).alias("header"),
        )
    )
    paths_by_dialect = defaultdict(list)
    for file in sorted(
        collect_bounded(files, MAX_DETECTED_FILES, "files of unknown dialect")
    ):
        dialect = Dialect(
            separator=overrides.separator or file.separator,
            names=overrides.names,
            encoding=overrides.encoding or file.encoding,
            line_breaks_in_values=bool(overrides.line_breaks_in_values)
            or file.has_line_breaks,
        )
        paths_by_dialect[dialect, file.header].append(unquote(file.file_path))
    return [(dialect, paths) for (dialect, _), paths in paths_by_dialect.items()]


def fields_to_columns(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand the `fields` array into string columns. Missing fields are null and extra fields are dropped."""
    return records.selectExpr(
        *(f"get(fields, {index}) as {quoted(name)}" for index, name in enumerate(names))
    )


def read_csv_text(
    spark: SparkSession, path: str | list[str], dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read a CSV dataset with all columns as strings. Empty strings and `NaN` become null."""
    if None in (dialect.encoding, dialect.separator, dialect.line_breaks_in_values):
        groups = detect_dialects(spark, path, dialect)
        if not groups:
            raise InputError(f"there is no data in {path}")
        return union_by_name(
            read_csv_text(spark, files if len(groups) > 1 else path, fmt)
            for fmt, files in groups
        )
    reader = spark.read.options(**dialect.options())
    if dialect.names is not None:
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in dialect.names])
        )
    raw_df = reader.csv(path)
    if dialect.needs_split_reader:
        paths = [path] if isinstance(path, str) else path
        parsed = SplitFiles(
            spark,
            paths,
            dialect.separator,
            dialect.encoding,
            dialect.names is None,
            lenient=True,
        )
        # Fall back to Spark's best-effort parsing for undecodable bytes and unclosed quotes.
        if parsed.files.dropna(subset="fault").isEmpty():
            raw_df = fields_to_columns(parsed.records, raw_df.columns)
    return raw_df.selectExpr(
        *(f"nullif({quoted(name)}, 'NaN') as {quoted(name)}" for name in raw_df.columns)
    )


def _compatible_type_mask(value: Column) -> Column:
    return (
        when(parse_as(value, LongType()).isNotNull(), AS_INTEGER | AS_DECIMAL)
        .when(value.rlike(DECIMAL_PATTERN) | value.rlike(INFINITY_PATTERN), AS_DECIMAL)
        .when(value.rlike(BOOLEAN_PATTERN), AS_BOOLEAN)
        .otherwise(0)
    )


def infer_schema(raw_df: DataFrame, as_text: Collection[str] = ()) -> StructType:
    """Infer the narrowest type that fits every value of each column, in a single pass over all rows.

    All-null columns are inferred as double. Columns listed in `as_text` or with a `:string` name suffix remain
    strings, and the suffix is stripped.
    """
    cells = raw_df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, raw_df.columns))})) as (place, cell)"
    ).dropna()
    type_masks = dict(
        cells.groupBy("place")
        .agg(bit_and(_compatible_type_mask(col("cell"))))
        .collect()
    )
    schema = StructType()
    for index, name in enumerate(raw_df.columns):
        type_mask = (
            0
            if name in as_text or name.endswith(CATEGORICAL_SUFFIX)
            else type_masks.get(index, AS_DECIMAL)
        )
        data_type = next(
            (candidate for bit, candidate in INFERRED_TYPES.items() if type_mask & bit),
            StringType(),
        )
        schema.add(name.removesuffix(CATEGORICAL_SUFFIX), data_type)
    return schema


def apply_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast string columns to `schema` by position. Values that cannot be cast become null."""
    if len(schema) != len(raw_df.columns):
        raise InputError(
            f"expected {len(schema)} columns but found {len(raw_df.columns)}"
        )
    return raw_df.select(
        *(
            column(name).try_cast(f.dataType).alias(f.name)
            for name, f in zip(raw_df.columns, schema)
        )
    )


def read_csv(
    spark: SparkSession,
    path: str,
    dialect: Dialect = DEFAULT_DIALECT,
    schema: StructType | None = None,
    as_text: Collection[str] = (),
) -> DataFrame:
    """Read a typed DataFrame from a CSV file, directory or versioned export on any file system Spark supports.

    Pass the `schema` from an earlier read to skip inference. Columns listed in `as_text` keep their leading zeros.
    """
    raw_df = read_csv_text(spark, find_latest_version(spark, path) or path, dialect)
    return apply_schema(raw_df, schema or infer_schema(raw_df, as_text))


def load_folder(
    spark: SparkSession,
    folder: str,
    dialects: Mapping[str, Dialect] | None = None,
    schema_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Read each file or subdirectory in `folder` as a dataset and register it as a temp view of the same name.

    If `schema_dir` is set, each schema is inferred on the first load only and cached there for later loads.
    """
    entries = {
        re.sub(r"\.csv(\.\w+)?\Z", "", entry): entry
        for entry in list_names(spark, folder)
    }

    def load_dataset(name: str) -> DataFrame:
        schema_path = f"{schema_dir}/{name}"
        has_cached_schema = schema_dir and find_latest_version(spark, schema_path)
        schema = (
            StructType.fromJson(load_report(spark, schema_path))
            if has_cached_schema
            else None
        )
        df = read_csv(
            spark,
            f"{folder}/{entries[name]}",
            (dialects or {}).get(name, DEFAULT_DIALECT),
            schema,
        )
        if schema_dir and not has_cached_schema:
            save_report(spark, schema_path, df.schema.jsonValue())
        df.createOrReplaceTempView(quoted(name))
        return df

    return dict(zip(entries, run_concurrently(spark, load_dataset, entries)))
