"""Reading export files directly: typed JSON and CSV, by format, tagged with their market.

These serve exports kept as whole files (rather than as landing lines).
CSV binds fields by position to the declared schema, header names ignored;
JSON binds by exact key. Reads are permissive: a bad value becomes null, a short
CSV row is padded with nulls and a long one is cut. Each row keeps the base
name of its file, decoded from the URL form Spark reports, so the market
number is read from the real name ('Market 1 Orders.csv' is market 1, not 201).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.text import extension_of_name, standalone_number
from mercato.operators.cleaning import normalize_columns
from mercato.operators.parse import NUMBER, decimals_as_text
from mercato.sources.landing_files import decoded_file_name


def _with_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file_name", decoded_file_name(F.col("_metadata.file_name")))


def read_json_typed(spark: SparkSession, paths: list[str], raw_schema: T.StructType) -> DataFrame:
    """Multi-line JSON arrays with a declared schema of raw keys."""
    return _with_name(spark.read.schema(raw_schema).option("multiLine", "true").json(paths))


def read_json_inferred(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Multi-line JSON arrays, schema inferred from the records."""
    return _with_name(spark.read.option("multiLine", "true").json(paths))


def read_csv_typed(spark: SparkSession, paths: list[str], raw_schema: T.StructType,
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Headed CSV bound by position to a declared schema; text that is not a decimal number becomes null."""
    reader = (spark.read.schema(decimals_as_text(raw_schema)).option("header", "true").option("mode", "PERMISSIVE")
              .option("escape", '"').option("timestampFormat", timestamp_format)
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("enforceSchema", "true"))
    rows = _with_name(reader.csv(paths))
    decimals = [f.name for f in raw_schema.fields if isinstance(f.dataType, T.DoubleType)]
    text = {name: F.col(f"`{name}`") for name in decimals}
    return rows.withColumns({name: F.when(c.rlike(NUMBER), c.try_cast("double")) for name, c in text.items()})


def read_csv_inferred(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Headed CSV, names from the header and types inferred."""
    return _with_name(spark.read.option("header", "true").option("inferSchema", "true")
                      .option("escape", '"').csv(paths))


def raw_schema(fields) -> T.StructType:
    """Schema of an entity under its raw export names."""
    return T.StructType([T.StructField(raw, typ, True) for raw, _, typ in fields])


def read_by_format(spark: SparkSession, paths: list[str], fields) -> DataFrame:
    """Read an entity's files whatever their format (by the text after the last dot),
    normalise column names and tag the market. Unknown formats are skipped."""
    schema = raw_schema(fields)
    csv = [p for p in paths if p.rsplit(".", 1)[-1].lower() == "csv"]
    json = [p for p in paths if p.rsplit(".", 1)[-1].lower() == "json"]
    parts = []
    if csv:
        parts.append(read_csv_typed(spark, csv, schema))
    if json:
        parts.append(read_json_typed(spark, json, schema))
    if not parts:
        stored = T.StructType([T.StructField(n, t, True) for _, n, t in fields])
        return spark.createDataFrame([], stored.add("file_name", T.StringType()).add("market", T.IntegerType())
                                     .add("file_format", T.StringType()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = normalize_columns(out.select(*schema.fieldNames(), "file_name"))
    renamed = out.toDF(*[n for _, n, _ in fields], "file_name")
    return (renamed.withColumn("market", standalone_number("file_name"))
            .withColumn("file_format", extension_of_name("file_name")))
