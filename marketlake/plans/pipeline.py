"""Pipeline orchestration from sources or corrections to published reports."""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import bronze, publish, silver, upkeep
from marketlake.plans.lake import Lake
from marketlake.session import run_concurrently
from marketlake.sources.protocols import Source

STAGES = ("bronze", "silver", "gold")

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    sources: Mapping[str, Source],
    lake: Lake,
    stages: Collection[str] = STAGES,
    item_rule: str | None = None,
    also_publish_to: Sequence[publish.Destination] = (),
) -> None:
    """Run the selected stages in order. Bronze is loaded in full, or incrementally if ``item_rule`` is set.

    Each stage reads only the persisted output of the previous one, so a run can be restarted from the stage that
    failed. A failure is raised before any downstream stage starts.
    """
    if unknown := sorted(set(stages) - set(STAGES)):
        raise ValueError(f"There is no stage named {', '.join(unknown)}.")
    if item_rule and item_rule not in bronze.ITEM_RULES:
        raise ValueError(f"There is no item rule named {item_rule}.")
    destinations = [publish.to_lake(lake), *also_publish_to]
    publish.check_targets(destinations)
    tables = silver.Tables.of_lake(spark, lake)

    if "bronze" in stages:
        log.info("Loading %s into bronze", ", ".join(sources))
        if item_rule:
            bronze.incremental_load(spark, sources, lake, item_rule)
        else:
            bronze.full_load(spark, sources, lake)
    if "silver" in stages:
        log.info("Cleaning bronze into silver")
        silver.build_silver(spark, tables.raw, lake)
    if "gold" in stages:
        log.info("Publishing the reports")
        publish.publish_reports(spark, tables, destinations)
        upkeep.record_source_version(
            spark, lake.gold("daily_sales"), lake.silver("order_items")
        )


def apply_corrections(
    spark: SparkSession,
    increment: Mapping[str, DataFrame],
    lake: Lake,
    also_publish_to: Sequence[publish.Destination] = (),
) -> None:
    """Upsert cleaned rows, one per id, into each entity's silver table and republish the reports.

    Every step is idempotent, so an interrupted run can be completed by rerunning it.
    """
    run_concurrently(
        spark, lambda entity: lake.silver(entity).upsert(increment[entity]), increment
    )
    run(spark, {}, lake, ["gold"], also_publish_to=also_publish_to)
