"""One-off migration of data written by legacy loaders."""

from dataclasses import replace

from pyspark.sql import DataFrame

from kerbside.functions.tags import null_if_missing
from kerbside.operators.merge import keep_greatest
from kerbside.schemas import EXPORT_LINES, READINGS
from kerbside.session import run_concurrently
from kerbside.sources.database import Database
from kerbside.sources.export import CsvOptions, parse_export_lines

REJECTED_LINES = replace(EXPORT_LINES, name="rejected_export_lines")

_TAG_COLUMNS = ("route_tag", "id", "direction_tag", "agency_tag")


def import_export(
    database: Database, lines: DataFrame, options: CsvOptions = None
) -> None:
    """Backfill readings from export lines and convert placeholder tags in stored rows to null.

    Lines are deduplicated by key, keeping the highest ``line_id``. Existing readings are never
    replaced. Malformed lines and lines without a key are written to the ``REJECTED_LINES`` table.
    """
    parsed, rejected = parse_export_lines(lines, options, require_key=True)
    deduplicated = keep_greatest(parsed, READINGS.key, ["line_id"]).select(
        *READINGS.columns
    )

    def migrate(existing: DataFrame) -> DataFrame:
        cleaned = existing.withColumns(
            {name: null_if_missing(name) for name in _TAG_COLUMNS}
        )
        return cleaned.unionByName(
            deduplicated.join(existing, "reading_key", "left_anti")
        )

    run_concurrently(
        database.spark,
        [
            lambda: database.table(READINGS).rewrite(migrate),
            lambda: database.open(REJECTED_LINES).upsert(rejected),
        ],
    )
