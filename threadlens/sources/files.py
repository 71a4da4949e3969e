"""File sinks and readers: JSON lines (plain or gzip), CSV and text.

Writers take the output path and mode as parameters.  ``n_files`` sets the
number of output parts with a shuffle (``repartition``) rather than
``coalesce``, so the upstream work keeps its parallelism and only the final
write is narrowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Stands in for a quoted empty field while reading CSV, so that it is not taken for null.
_EMPTY_TEXT_MARKER = "\u0000\u0001empty\u0001\u0000"


def _parts(df: DataFrame, n_files: int | None) -> DataFrame:
    return df if n_files is None else df.repartition(n_files)


def write_json(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    compression: str | None = None,
    n_files: int | None = None,
) -> None:
    """Write JSON lines; ``compression='gzip'`` gives ``.json.gz`` parts.

    Null fields are left out of each record, as Spark's JSON writer does.
    """
    writer = _parts(df, n_files).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_json(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str | None = None,
    base_path: str | None = None,
    mode: str = "PERMISSIVE",
    glob: str | None = None,
) -> DataFrame:
    """Read JSON lines with a fixed schema (or inferred when ``schema`` is None).

    ``base_path`` keeps ``key=value`` folder columns such as ``year`` when
    single partition folders are read.  ``glob`` filters file names.
    """
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.json(paths)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    header: bool = True,
    n_files: int | None = None,
) -> None:
    """Write CSV; nulls are written as empty fields and empty text is quoted ("")."""
    (
        _parts(df, n_files)
        .write.mode(mode)
        .option("header", str(header).lower())
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read CSV; an unquoted empty field is null and ``""`` is empty text.

    With a header and a schema, every field is read as text and each schema
    column is taken from the header column of the same name and cast to its
    type, so a file with reordered columns still reads correctly and a
    missing column fails the read.  Without a header the schema applies by
    position.  ``multiLine`` keeps quoted line breaks inside a field; each
    part file is then read by one task, and writers produce many parts.
    """
    reader = (
        spark.read.option("header", str(header).lower())
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_TEXT_MARKER)
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )

    def restore_empty(c):
        return F.when(c == F.lit(_EMPTY_TEXT_MARKER), F.lit("")).otherwise(c)

    if schema is not None and header:
        fields = (schema if isinstance(schema, StructType) else _ddl_struct(spark, schema)).fields
        raw = reader.csv(path)
        cols = []
        for f in fields:
            c = F.col(f"`{f.name}`")
            c = restore_empty(c) if isinstance(f.dataType, StringType) else c.try_cast(f.dataType)
            cols.append(c.alias(f.name))
        return raw.select(*cols)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: restore_empty(F.col(c)) for c in text})


def _ddl_struct(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def write_text(df: DataFrame, path: str, mode: str = "overwrite", n_files: int | None = None) -> None:
    """Write a single string column as text lines."""
    _parts(df, n_files).write.mode(mode).text(path)
