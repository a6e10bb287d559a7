"""Read CSV exports from files or from a table of raw lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    every,
    inline,
    left,
    length,
    lit,
    min_by,
    posexplode,
    translate,
    when,
)

from marketlake.functions.csv_records import (
    DIALECT,
    field_count,
    split_record,
    type_inference_checks,
    cast_field,
)
from marketlake.functions.text import empty_as_null
from marketlake.schemas import Columns, to_ddl, quoted

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
SPARK_TYPES = {
    "integer": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp",
    "string": "string",
}


@dataclass(frozen=True)
class CsvFiles:
    """CSV files with a header row. If ``columns`` is omitted, the schema is inferred from all values.

    ``multiline`` allows line breaks inside quoted fields, but each file must then be read by a single task.
    """

    path: str
    columns: Columns | None = None
    multiline: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.options(
            **DIALECT, header=True, enforceSchema=False, multiLine=self.multiline
        )
        if self.columns:
            reader = reader.schema(to_ddl(dict.fromkeys(self.columns, "string")))
        raw_df = reader.csv(self.path)
        return typed(raw_df, self.columns or infer_columns(raw_df))

    def header(self, spark: SparkSession) -> list[str]:
        return spark.read.options(**DIALECT, header=True).csv(self.path).columns

    def lines(self, spark: SparkSession) -> DataFrame:
        """Return the unparsed lines as ``line_text``, excluding the header. All files must have the same header."""
        lines = spark.read.text(self.path, lineSep="\n").withColumnRenamed(
            "value", "line_text"
        )
        is_header = translate("line_text", f'{BYTE_ORDER_MARK}"\r', "") == ",".join(
            self.header(spark)
        )
        files = lines.groupBy("_metadata.file_path").agg(
            bool_or(is_header).alias("has_header")
        )
        if mismatched_file := files.filter(~col("has_header")).first():
            raise ValueError(
                f"{mismatched_file.file_path} does not have the header of the other files."
            )
        return lines.filter(~is_header)


def export_lines(csv_lines: DataFrame, entity: str) -> DataFrame:
    """Select an entity's non-header lines from a table of ``entity, file_name, line_no, line_text``."""
    return csv_lines.filter((col("entity") == entity) & (col("line_no") != 1))


def with_record(lines: DataFrame) -> DataFrame:
    """Add a ``record`` column with each line's trailing carriage return stripped, and drop empty records."""
    line = col("line_text")
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return lines.filter(~line.isin("", "\r")).withColumn("record", record)


def parse_lines(lines: DataFrame, columns: Columns) -> DataFrame:
    """Parse each record into a typed row. Empty and malformed fields become null, and the row is kept."""
    return typed(
        with_record(lines).select(inline(array(split_record(col("record"), columns)))),
        columns,
    )


def typed(raw_df: DataFrame, columns: Columns) -> DataFrame:
    return raw_df.select(
        *(
            cast_field(col(quoted(name)), data_type).alias(name)
            for name, data_type in columns.items()
        )
    )


def infer_columns(raw_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest Spark type for each string column."""
    values = raw_df.select(
        posexplode(array(*map(quoted, raw_df.columns))).alias("position", "value")
    )
    types_by_position = {
        row.position: row.inferred_type
        for row in _infer_types(values, ["position"]).collect()
    }
    return {
        name: SPARK_TYPES[types_by_position.get(position, "string")]
        for position, name in enumerate(raw_df.columns)
    }


def infer_export_types(csv_lines: DataFrame) -> DataFrame:
    """Infer each exported entity's schema, taking names from its first file's header and types from all its values.

    Columns that are unnamed in the header are listed with a null name.
    """
    records = with_record(csv_lines)
    header_lines = records.filter(col("line_no") == 1)
    headers = header_lines.groupBy("entity").agg(
        min_by("record", "file_name").alias("record")
    )
    max_field_count = headers.agg(F.max(field_count(col("record")))).first()[0] or 1
    field_names = [f"field_{position}" for position in range(max_field_count)]

    def explode_fields(df: DataFrame, value_column: str) -> DataFrame:
        split_df = df.select(
            "entity", inline(array(split_record(col("record"), field_names)))
        )
        return split_df.select(
            "entity", posexplode(array(*field_names)).alias("position", value_column)
        )

    inferred_types = _infer_types(
        explode_fields(records.filter(col("line_no") != 1), "value"),
        ["entity", "position"],
    )
    return (
        explode_fields(headers, "column_name")
        .join(headers, "entity")
        .filter(col("position") < field_count(col("record")))
        .join(inferred_types, ["entity", "position"], "left")
        .select(
            "entity",
            (col("position") + 1).alias("column_position"),
            "column_name",
            coalesce("filled_count", lit(0)).alias("filled_count"),
            coalesce("inferred_type", lit("string")).alias("inferred_type"),
        )
    )


def _infer_types(values: DataFrame, group_keys: list[str]) -> DataFrame:
    candidate_types = [
        when(every(check), data_type)
        for data_type, check in type_inference_checks(col("value")).items()
    ]
    return (
        values.filter(empty_as_null(col("value")).isNotNull())
        .groupBy(*group_keys)
        .agg(
            count("*").alias("filled_count"),
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        )
    )
