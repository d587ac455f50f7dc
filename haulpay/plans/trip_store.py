"""Trip storage that applies corrections incrementally, without rewriting the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.operators.corrections import PRECEDENCE, winning_corrections
from haulpay.operators.joins import filter_newer_records
from haulpay.schemas import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    REPORT_KEY,
    TRIP_FIELDS,
    TRIP_COLUMNS,
)
from haulpay.sources.batches import KeyedTable

_SCHEMA = (
    f"{ROW_KEY_FIELDS}, {TRIP_FIELDS}, correction_id bigint, corrected_at timestamp_ntz, "
    "is_deleted boolean"
)


class TripStore:
    """The current values of every trip, and the correction that last set them.

    A deleted trip is kept as a tombstone so that an older, late-arriving update cannot restore
    it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, _SCHEMA, ROW_KEY)

    def load(self, trips: DataFrame) -> None:
        """Create the table from the original trips if it does not already exist."""
        if not self._table.exists():
            default_columns = dict.fromkeys(PRECEDENCE, F.lit(None)) | {
                "is_deleted": F.lit(False)
            }
            self._table.create(trips.withColumns(default_columns))

    def merge(self, corrections: DataFrame) -> None:
        """Upsert and soft-delete trips, ignoring corrections no newer than the stored version."""
        stored = self._table.read(within=corrections.select(*REPORT_KEY))
        # Predicate pushdown uses Parquet statistics to skip reading the original trips.
        corrected = stored.filter(F.col("correction_id").isNotNull())
        updates = filter_newer_records(
            winning_corrections(corrections), corrected, ROW_KEY, PRECEDENCE
        )
        self._table.merge(self._table.next_batch_id(), updates)

    def read(self, reports: DataFrame | None = None) -> DataFrame:
        """Return the current trips, optionally filtered to the given ``report_id`` values."""
        current = self._table.read(reports).filter(~F.col("is_deleted"))
        return current.select(*ROW_KEY, *TRIP_COLUMNS, "correction_id")
