"""Reading raw tables and writing clean and final ones.

All readers declare their schema, so no job pays for schema inference and
every column has the type the cleaners expect.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.schemas import RAW_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; NaN becomes NULL."""
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw contact-centre table from ``base/<table>.<fmt>`` in its raw layout."""
    schema = RAW_SCHEMAS[table]
    path = f"{base.rstrip('/')}/{table}.{fmt}"
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        df = csv_scan(spark, path, schema)
    return conform(df, schema)


def read_raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The four raw tables by name."""
    return {t: read_raw(spark, base, t) for t in RAW_SCHEMAS}


def csv_scan(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Read CSV with a header; empty fields are NULL and padding is kept.

    With ``schema`` every file's columns are found by the names in its own
    header, after :func:`normalize_header`, so files may order them as they
    like and hold others too. A file that lacks a declared column, or has two
    of one name, raises :class:`ValueError`. Without a header the schema holds
    by position; without a schema types are inferred.
    """
    reader = (spark.read.option("header", header).option("escape", '"')
              .option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    if schema is None:
        return normalize_headers(reader.option("inferSchema", True).csv(path))
    if not header:
        return reader.schema(schema).csv(path)
    declared = {f.name: f for f in schema.fields}
    layouts: dict[tuple[str, ...], list[str]] = {}
    # only the head of each file is read here
    for file in spark.read.text(path).inputFiles():
        names = tuple(normalize_header(c) for c in reader.option("inferSchema", False).csv(file).columns)
        wrong = [c for c in declared if names.count(c) != 1]
        if wrong:
            raise ValueError(f"{file}: header must name once each of {wrong}")
        layouts.setdefault(names, []).append(file)
    parts = []
    for names, files in layouts.items():
        layout = T.StructType([declared.get(c, T.StructField(f"other_{i}", T.StringType())) for i, c in enumerate(names)])
        parts.append(reader.schema(layout).option("enforceSchema", True).csv(files).select(*declared))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def normalize_header(name: str) -> str:
    """Trim, lower-case, spaces to ``_`` and ``%`` to ``pct``."""
    n = name.strip().lower().replace(" ", "_").replace("%", "pct")
    return re.sub(r"_+", "_", n)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def load_tables(spark: SparkSession, files: dict[str, str], database: str,
                fmt: str = "csv") -> dict[str, DataFrame]:
    """Load each file into ``database.<table>``, replacing the table.

    ``files`` maps a raw table name to its file.  The database is created if
    missing.  Returns the loaded tables read back from the catalog.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    out = {}
    for table, path in files.items():
        schema = RAW_SCHEMAS[table]
        if fmt == "csv":
            df = csv_scan(spark, path, schema)
        else:
            df = conform(spark.read.format(fmt).load(path), schema)
        df.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{table}`")
        out[table] = spark.table(f"`{database}`.`{table}`")
    return out


def table_scan(spark: SparkSession, table: str, url: str | None = None,
               properties: dict | None = None, partition_column: str | None = None,
               bounds: tuple[int, int] | None = None, partitions: int = 8) -> DataFrame:
    """A whole table from the catalog, or from a JDBC ``url`` when given."""
    if url is None:
        return spark.table(table)
    return jdbc_read(spark, url, table, properties, partition_column, bounds, partitions)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, bounds: tuple[int, int] | None = None,
              partitions: int = 8) -> DataFrame:
    """Read a relational table; a numeric partition column splits the scan."""
    props = dict(properties or {})
    if partition_column and bounds:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0],
                               upperBound=bounds[1], numPartitions=partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10000) -> None:
    """Replace ``table`` in a relational database with ``df``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def materialize(df: DataFrame, table: str, path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table (CREATE TABLE AS SELECT) and return it read back.

    With ``path`` the table is a Parquet folder at that location, else a
    catalog table.  Writing cuts the lineage: later jobs read the stored rows.
    """
    w = df.write.mode("overwrite").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path is not None:
        w.save(path)
        return df.sparkSession.read.parquet(path)
    w.saveAsTable(table)
    return df.sparkSession.table(table)


def typed_append(df: DataFrame, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> None:
    """Append ``df`` cast to ``schema`` (values that do not fit become NULL)."""
    cols = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in (partition_by or []) if c not in schema.fieldNames()]
    w = df.select(*cols, *extra).write.mode("append").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


NULL_MARKER = "\\N"


def export_quoted_csv(df: DataFrame, path: str, null_value: str = NULL_MARKER) -> None:
    """Headerless CSV, every field in double quotes, ``\\n`` line ends.

    NULL is written as the quoted marker ``null_value`` (``\\N`` by default)
    so an empty string stays distinct from NULL when read back with
    :func:`read_quoted_csv` and the same marker.
    """
    (df.write.mode("overwrite")
       .option("header", False).option("quoteAll", True).option("escape", '"')
       .option("lineSep", "\n").option("nullValue", null_value)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("dateFormat", "yyyy-MM-dd")
       .csv(path))


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType,
                    null_value: str = NULL_MARKER) -> DataFrame:
    """Read a folder written by :func:`export_quoted_csv` with its schema."""
    return (spark.read.schema(schema).option("header", False).option("escape", '"')
            .option("nullValue", null_value)
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row and no index column, replacing ``path``."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`export_csv` with its schema."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("dateFormat", "yyyy-MM-dd")
            .csv(path))
