"""Streaming jobs that maintain activity date lists and bitmaps from hits.

Both are merged by union, so results are independent of arrival order and batch boundaries.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.bitmaps import BITMAP_DAYS
from varve.functions.dates import date_sql
from varve.plans.activity import model
from varve.plans.hits import with_event_day, normalize_keys
from varve.sources.tables import TableSpec, Warehouse
from varve.streaming.runner import MicroBatch, StreamJob


def _with_last_active(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "dates_active[0] AS last_active")


def _combine_bitmaps(rows: DataFrame) -> DataFrame:
    bitmap_union = F.expr("bit_or(datelist_int) AS datelist_int")
    return model.flag_devices(rows.groupBy(*model.DEVICE_LISTS.key).agg(bitmap_union))


CURRENT_USER_DATES = TableSpec(
    name="current_user_dates",
    schema={"user_id": "string", "dates_active": "array<date>", "last_active": "date"},
    key=("user_id",),
    shard_by=("user_id",),
    combine=lambda df: _with_last_active(model.USER_LISTS.combine(df)),
)

CURRENT_DEVICE_BITMAPS = TableSpec(
    name="current_device_bitmaps",
    schema={
        **dict.fromkeys(model.DEVICE_LISTS.key, "string"),
        "datelist_int": "bigint",
        "activity_bitmap": "string",
        "dim_is_monthly_active": "boolean",
        "dim_is_weekly_active": "boolean",
    },
    key=model.DEVICE_LISTS.key,
    shard_by=model.DEVICE_LISTS.key,
    combine=_combine_bitmaps,
)

PENDING_DEVICE_DAYS = TableSpec(
    name="device_days_ahead",
    schema={"user_id": "string", "device_id": "string", "day": "date"},
    partition_by="day",
)

_DEVICE_KEY = ("user_id", "device_id")


class UserDates(StreamJob):
    """Maintain each user's list of active dates, with no cutoff for late hits."""

    name = "user_dates"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_event_day(stream).selectExpr("user_id", "day")

    def apply(self, batch: MicroBatch) -> None:
        date_lists_df = _with_last_active(model.user_lists(batch.rows))
        batch.upsert(self.table(CURRENT_USER_DATES), date_lists_df)


class DeviceBitmapsJob(StreamJob):
    """Maintain an activity bitmap per user, device and browser as of a given date.

    Hits after ``as_of`` are buffered in a pending table. Resuming with a later date shifts the
    stored bitmaps and merges in the pending hits up to that date.
    """

    name = "device_bitmaps"

    def __init__(self, warehouse: Warehouse, devices: DataFrame, as_of: date):
        super().__init__(warehouse)
        self.devices = devices
        self.as_of = as_of

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_event_day(stream).selectExpr("user_id", "device_id", "day")

    def resume(self) -> None:
        """Advance the stored bitmaps to ``as_of`` and record that date in the same commit."""
        table, pending_table = map(
            self.table, (CURRENT_DEVICE_BITMAPS, PENDING_DEVICE_DAYS)
        )
        due_days = [day for day in pending_table.partitions() if day <= self.as_of]
        metadata = {"as_of": str(self.as_of)}
        if (stored_as_of := table.notes().get("as_of")) is None:
            table.note(metadata)
        elif (elapsed_days := (self.as_of - date.fromisoformat(stored_as_of)).days) < 0:
            raise ValueError(
                f"the bitmaps stand at {stored_as_of} and cannot be turned back"
            )
        elif elapsed_days > 0:
            shifted_bitmap = F.shiftright(
                "datelist_int", min(elapsed_days, BITMAP_DAYS)
            )
            shifted_df = table.read().withColumn("datelist_int", shifted_bitmap)
            table.replace(
                _combine_bitmaps(
                    shifted_df.union(self._bitmaps(pending_table.read(due_days)))
                ),
                notes=metadata,
            )
        pending_table.drop(due_days)

    def apply(self, batch: MicroBatch) -> None:
        pending_df = normalize_keys(
            batch.rows.filter(f"day > {date_sql(self.as_of)}"), *_DEVICE_KEY
        )
        # Write pending hits first so none are lost if the job resumes mid-batch with a later as_of.
        batch.append(self.table(PENDING_DEVICE_DAYS), pending_df.distinct())
        batch.upsert(self.table(CURRENT_DEVICE_BITMAPS), self._bitmaps(batch.rows))

    def _bitmaps(self, hits_df: DataFrame) -> DataFrame:
        bitmaps_df = model.activity_bits(hits_df, _DEVICE_KEY, self.as_of)
        return model.flag_devices(model.with_browsers(bitmaps_df, self.devices))
