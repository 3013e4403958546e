"""Read and write CSV files, mainly the archived exports of historical readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.columns import evaluate_once
from kerbside.functions.parsing import to_finite, to_boolean, to_integer
from kerbside.functions.tags import null_if_missing
from kerbside.schemas import READINGS
from kerbside.sources.files import validate_save_mode

# The fields of an export line, in file order.
EXPORT_FIELDS = (
    "route_tag",
    "predictable",
    "heading",
    "speed_kmhr",
    "lat",
    "lon",
    "id",
    "direction_tag",
    "agency_tag",
    "read_time",
    "key",
)

# Default Spark CSV options for exports; the caller's options take precedence.
EXPORT_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

CsvOptions = Mapping[str, str] | None


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, options: CsvOptions = None
) -> DataFrame:
    """Read CSV files with the given schema and Spark CSV options."""
    return spark.read.schema(schema).options(**(options or {})).csv(path)


def write_export_files(lines_df: DataFrame, folder: str, mode: str = "error") -> None:
    """Write stored export lines as text, partitioned by source file name."""
    sorted_df = lines_df.sortWithinPartitions("file_name", "line_id").select(
        "file_name", "line_text"
    )
    sorted_df.write.mode(validate_save_mode(mode)).partitionBy("file_name").text(folder)


def read_export(
    spark: SparkSession,
    path: str,
    rejects_folder: str,
    options: CsvOptions = None,
    mode: str = "error",
) -> DataFrame:
    """Load readings from the export files under ``path`` using ``parse_export_lines``.

    The file path and text of each rejected line are written to a Parquet table in
    ``rejects_folder``. ``mode`` applies to that write and must be one of ``SAVE_MODES``.
    """
    reader = spark.read.options(**{"recursiveFileLookup": "true", **(options or {})})
    lines_df = reader.text(path).select(
        "_metadata.file_path", F.col("value").alias("line_text")
    )
    readings_df, rejected_df = parse_export_lines(lines_df, options)
    rejected_df.write.parquet(rejects_folder, validate_save_mode(mode))
    return readings_df.select(*READINGS.columns)


def parse_export_lines(
    lines_df: DataFrame, options: CsvOptions = None, require_key: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse ``line_text`` and return (readings, rejected lines), passing other columns through.

    Headers and empty lines are skipped. Unparseable values become null. A line is rejected
    if it has the wrong number of fields, or has no key when ``require_key`` is set.
    """
    options = {
        **EXPORT_OPTIONS,
        **(options or {}),
        "columnNameOfCorruptRecord": "_corrupt",
    }
    schema = ", ".join(f"{name} string" for name in (*EXPORT_FIELDS, "_corrupt"))
    records_df = lines_df.filter(
        ~F.col("line_text").isin("", options["sep"].join(EXPORT_FIELDS))
    )
    parsed_df = records_df.withColumn(
        "_fields", evaluate_once(F.from_csv("line_text", schema, options))
    )
    fields = {name: null_if_missing(f"_fields.{name}") for name in EXPORT_FIELDS}

    is_invalid = F.col("_fields._corrupt").isNotNull()
    if require_key:
        is_invalid |= fields["key"].isNull()

    typed_fields = {
        **fields,
        "reading_key": fields["key"],
        "predictable": to_boolean(
            fields["predictable"], true=("True", "1"), false=("False", "0")
        ),
        "heading": to_integer(fields["heading"]),
        "speed_kmhr": to_integer(fields["speed_kmhr"]),
        "lat": to_finite(fields["lat"]),
        "lon": to_finite(fields["lon"]),
        "read_time": F.try_to_timestamp(
            fields["read_time"], F.lit(options["timestampFormat"])
        ),
    }
    passthrough_cols = [name for name in lines_df.columns if name != "line_text"]
    reading_cols = [typed_fields[name].alias(name) for name in READINGS.columns]
    readings_df = parsed_df.filter(~is_invalid).select(*reading_cols, *passthrough_cols)
    return readings_df, parsed_df.filter(is_invalid).select(*lines_df.columns)
