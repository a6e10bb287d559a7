"""Incremental table maintenance: merges, SCD Type 2 history, partial refreshes and compaction."""

import datetime
import hashlib
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from marketlake.functions.money import total
from marketlake.operators.changes import compute_scd2_changes
from marketlake.operators.dedup import deduplicate_by_key
from marketlake.operators.incremental import filter_new_keys
from marketlake.operators.joins import join_on
from marketlake.plans import gold
from marketlake.plans.silver import CleaningRule
from marketlake.sources import filesystem
from marketlake.sources.current import MergeOnReadTable
from marketlake.sources.parquet import LandingTable, ParquetTable
from marketlake.sources.versioned import KeyedTable
from marketlake.workspace import materialize

DEFAULT_FILE_BYTES = 256 << 20


def refresh_silver(
    spark: SparkSession,
    bronze: ParquetTable,
    rule: CleaningRule,
    silver: MergeOnReadTable,
) -> None:
    """Refresh silver from the bronze rows appended since the last call, with the same result as a full rebuild.

    Deduplication keeps the greatest row per key, so new rows only need comparing with the matching silver row; other
    rows are neither shuffled nor rewritten. Falls back to a full rebuild if bronze was overwritten or another writer
    has modified silver.
    """
    bronze.recover(spark)

    def get_progress_key() -> str:
        return "-".join(
            map(str, ("cleaned", bronze.edition(spark), *silver.state(spark)))
        )

    checkpoints = (
        silver.base.notes(spark, get_progress_key()) if silver.exists(spark) else []
    )
    if not checkpoints:
        silver.replace(rule.clean(bronze.read(spark)))
    else:
        new_df = materialize(
            rule.clean(bronze.appended_since(spark, max(map(int, checkpoints)))), "new"
        )
        if not new_df.isEmpty():
            silver.upsert(
                materialize(
                    deduplicate_by_key(
                        new_df.union(silver.matching(new_df)), [rule.key]
                    ),
                    "survivors",
                )
            )
    silver.base.note(spark, get_progress_key(), str(bronze.append_count(spark)))


def record_extract(
    path: str, extract: DataFrame, key: str, as_of: datetime.date
) -> KeyedTable:
    """Apply a full extract to the SCD Type 2 history at ``path``.

    An extract older than the last one applied is skipped. An extract with the same date must be identical to it.
    """
    spark = extract.sparkSession
    history = KeyedTable(
        path,
        dict(extract.dtypes) | {"valid_from": "date", "valid_to": "date"},
        [key, "valid_from"],
    )
    days_ahead = as_of.toordinal() - history.latest_version(spark)
    changes = compute_scd2_changes(history.read(spark), extract, key, as_of)
    if days_ahead > 0:
        history.upsert(changes, version=as_of.toordinal())
    elif days_ahead == 0 and not changes.isEmpty():
        raise ValueError(
            f"The history has another extract as of {as_of}. Give this one its own, later day."
        )
    return history


def refresh_daily_sales(
    spark: SparkSession, items: MergeOnReadTable, report: ParquetTable
) -> DataFrame:
    """Incrementally refresh the daily sales report and return it with the totals from before its last change.

    Only the old and new order dates of items upserted since the last refresh are re-aggregated. Dates with no
    remaining items are removed. If the items table was rebuilt, the report is rebuilt in full.
    """
    report.recover(spark)
    base_version, upsert_count = items.state(spark)
    processed_upserts = max(map(int, report.notes(spark, base_version)), default=None)
    previous_report = ParquetTable(f"{report.path}/_earlier/totals")
    if not report.exists(spark):
        report.replace(gold.daily_sales(items.read(spark)))
    elif processed_upserts != upsert_count:
        snapshot_df = materialize(report.read(spark), "report")
        if processed_upserts is None:
            report.replace(gold.daily_sales(items.read(spark)))
        else:
            ids = materialize(items.upserted_ids(spark, processed_upserts), "ids")
            affected_items = items.matching(ids).union(
                items.matching(ids, before=processed_upserts)
            )
            affected_dates = materialize(
                affected_items.select("order_date").distinct(), "days"
            )
            unchanged_df = join_on(
                snapshot_df,
                affected_dates,
                ["order_date"],
                "left_anti",
                match_nulls=True,
            )
            report.replace(
                unchanged_df.union(gold.daily_sales(items.on_days(affected_dates)))
            )
        previous_report.replace(snapshot_df)
    record_source_version(spark, report, items)

    previous_df = (
        (previous_report if previous_report.exists(spark) else report)
        .read(spark)
        .toDF("order_date", "previous_sales")
    )
    return join_on(
        report.read(spark), previous_df, ["order_date"], "left", match_nulls=True
    )


def record_source_version(
    spark: SparkSession, report: ParquetTable, items: MergeOnReadTable
) -> None:
    """Record the items table version that a report reflects, so the next refresh can resume from it."""
    base_version, upsert_count = items.state(spark)
    report.note(spark, base_version, str(upsert_count))


def compact_landing(
    spark: SparkSession,
    landing: LandingTable,
    target: ParquetTable,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact a landing table's committed rows into files of about ``file_bytes`` and return the target's rows.

    The landing directory is not modified, so its stream can keep running. Once the target reaches ``file_bytes``,
    subsequent calls append only newly landed rows. Small files are coalesced without a shuffle; rows are
    repartitioned only when the number of output files exceeds the number of input partitions.
    """
    if target.targets() == {landing.path.rstrip("/")}:
        raise ValueError("A landing table can't be compacted into its own folder.")
    target.recover(spark)
    progress_key = (
        f"compacted-{hashlib.sha256(landing.path.encode()).hexdigest()}-{file_bytes}"
    )
    watermark = max(map(int, target.notes(spark, progress_key)), default=None)
    is_incremental = (
        watermark is not None and filesystem.size_of(spark, target.path) >= file_bytes
    )

    landed_at = col("_metadata.file_modification_time")
    df = landing.read(spark).filter(
        landed_at >= timestamp_micros(lit(watermark if is_incremental else 0))
    )
    files = df.select(
        "_metadata.file_path", "_metadata.file_size", unix_micros(landed_at).alias("at")
    ).distinct()
    input_bytes, new_watermark = files.agg(total("file_size"), F.max("at")).first()
    if is_incremental:
        df = materialize(
            filter_new_keys(df, target.read(spark), "msg_offset"), "landed"
        )

    num_files = max(1, ceil(input_bytes / file_bytes))
    num_partitions = (
        df.select(spark_partition_id()).distinct().count() if num_files > 1 else 1
    )
    output_df = (
        df.coalesce(num_files)
        if num_files <= num_partitions
        else df.repartitionByRange(num_files, "msg_offset")
    )
    (target.append if is_incremental else target.replace)(output_df)
    target.note(spark, progress_key, str(new_watermark or 0))
    return target.read(spark)
