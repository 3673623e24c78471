"""Land the log topic in the date-partitioned store and quarantine what can't be decoded.

Each micro-batch goes to two folders: typed log rows to ``logs``, laid out
like the batch layer's own landing with a level for the batch below the month,
and all other records, raw value and reason included, to ``quarantine``. Both
writes replace just the folders of their own batch. If a run stops after the
first write, or in the middle of one, the restart replays that batch from the
same offsets and overwrites it, so no record is lost or lands twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscope.sources.partitioned import GRAINS, with_partition_columns
from threatscope.sources.schema import LOG_COLUMNS, LOG_SCHEMA
from threatscope.sources.topic import RECORD_ID, payload_fields, typed_payload_field

_ID_DDL = "topic string, partition int, offset bigint"
_LANDED_DDL = f"{_ID_DDL}, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in LOG_SCHEMA)}, year int, month int, batch_id bigint"
_QUARANTINE_DDL = f"{_ID_DDL}, value binary, status string, batch_id bigint"
_LANDED_FOLDERS = (*GRAINS["month"], "batch_id")


def _any(conditions: list[Column]) -> Column:
    return F.exists(F.array(*conditions), lambda c: c)


def record_status(value: Column, fields: Column) -> Column:
    """First failing check of a record, else ``ok``.

    ``fields`` holds the log fields as variants: an absent field is NULL, a
    JSON null is a variant of type ``VOID``.
    """

    def wrong(name: str) -> Column:
        given = F.schema_of_variant(fields[name]) != "VOID"
        return given & typed_payload_field(fields[name], name).isNull()

    texts = [c for c in LOG_COLUMNS if c not in ("timestamp", "bytes_transferred")]
    is_text = F.coalesce(F.is_valid_utf8(value.cast("string")), F.lit(False))
    return (
        F.when(~is_text | fields.isNull(), F.lit("not_object"))
        .when(_any([fields[c].isNull() for c in LOG_COLUMNS]), F.lit("missing_field"))
        .when(wrong("timestamp"), F.lit("bad_timestamp"))
        .when(wrong("bytes_transferred"), F.lit("bad_bytes"))
        .when(_any([wrong(c) for c in texts]), F.lit("bad_text"))
        .otherwise(F.lit("ok"))
    )


def checked_records(messages: DataFrame) -> DataFrame:
    """Topic records with their raw value, ``status`` and the ten typed log columns."""
    parsed = messages.select(*RECORD_ID, "value", payload_fields(F.col("value")).alias("_fields"))
    typed = [typed_payload_field(F.col("_fields")[c], c).alias(c) for c in LOG_COLUMNS]
    return parsed.select(*RECORD_ID, "value", record_status(F.col("value"), F.col("_fields")).alias("status"), *typed)


def _replace_batch(rows: DataFrame, root: str, folders: tuple[str, ...]) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*folders).parquet(root)


class TopicLanding:
    """``foreachBatch`` body writing one batch to the landing and the quarantine."""

    def __init__(self, root: str):
        self.logs = f"{root}/logs"
        self.quarantine = f"{root}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = checked_records(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            self.land(checked.where("status = 'ok'"))
            self.set_aside(checked.where("status <> 'ok'"))
        finally:
            checked.unpersist()

    def land(self, records: DataFrame) -> None:
        """Write decoded records as typed log rows by UTC year and month of their event time."""
        rows = with_partition_columns(records, "month").select(*RECORD_ID, *LOG_COLUMNS, *_LANDED_FOLDERS)
        _replace_batch(rows, self.logs, _LANDED_FOLDERS)

    def set_aside(self, records: DataFrame) -> None:
        """Write records that failed a check as they came, with the reason."""
        _replace_batch(records.select(*RECORD_ID, "value", "status", "batch_id"), self.quarantine, ("batch_id",))

    def read_logs(self, spark: SparkSession) -> DataFrame:
        """Landed rows; a filter on ``year`` and ``month`` reads those folders only."""
        return spark.read.schema(_LANDED_DDL).parquet(self.logs)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_QUARANTINE_DDL).parquet(self.quarantine)

    def read_outcome(self, spark: SparkSession) -> DataFrame:
        """Where every record went: its status, and the month it landed in."""
        landed = self.read_logs(spark).select(*RECORD_ID, F.lit("ok").alias("status"), *GRAINS["month"])
        nowhere = [F.lit(None).cast("int").alias(c) for c in GRAINS["month"]]
        return landed.unionByName(self.read_quarantine(spark).select(*RECORD_ID, "status", *nowhere))


def start_landing(messages: DataFrame, landing: TopicLanding, checkpoint: str, trigger: dict | None = None):
    """Land the topic's raw records; a restart with the same checkpoint goes on where it stopped."""
    return (
        messages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(landing)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
