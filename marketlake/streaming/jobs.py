"""Streaming jobs over the archived item topic in an extracts folder.

Each job processes the available messages and returns its output table. Rerunning with the same ``lake_dir``
resumes from the checkpoint and processes only new messages. If ``lake_dir`` is omitted, a new temporary lake is used.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.lake import Lake
from marketlake.plans.silver import Tables
from marketlake.sources.csv_exports import export_lines
from marketlake.sources.extracts import Extracts
from marketlake.sources.parquet import ParquetTable
from marketlake.sources.protocols import KeyedStore, Source, Topic
from marketlake.sources.topics import FolderTopic
from marketlake.streaming import landing, messages, publishing
from marketlake.streaming.consumer import Consumer, StreamingTableJob
from marketlake.streaming.streams import STREAMS, Site
from marketlake.streaming.upserts import ItemStore


def publish_item_messages(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish the order-item CSV export as JSON messages, and return their fields as read back from the topic."""
    lake = Lake.at(spark, lake_dir)
    topic = topic or FolderTopic(lake.landing("item_topic"))
    lines = export_lines(Extracts(spark, data_dir).table("csv_lines"), "order_items")
    publishing.publish_order_items(
        lines, topic, ParquetTable(lake.landing("rejected_lines"))
    )
    return messages.parse_raw_fields(topic.read(spark))


def land_item_stream(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append one decoded row per message to the landing table."""
    return run_stream_until_caught_up(spark, data_dir, lake_dir, "landing").read(spark)


def land_item_stream_by_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the stream partitioned by order date, and return a summary of each partition."""
    return landing.day_summary(
        run_stream_until_caught_up(spark, data_dir, lake_dir, "landing_by_date").read(
            spark
        )
    )


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land valid messages, and return the quarantined ones with their rejection reasons."""
    return run_stream_until_caught_up(spark, data_dir, lake_dir, "quarantine").read(
        spark
    )


def stream_to_keyed_store(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    store: KeyedStore | None = None,
) -> DataFrame:
    """Upsert the latest message per order and item into ``store``, or into a lake table by default."""
    return run_stream_until_caught_up(
        spark, data_dir, lake_dir, "item_store", store
    ).read(spark)


def stream_partitions_to_store(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the latest message per order and item by event time, regardless of partition or arrival order."""
    lake = Lake.at(spark, lake_dir)
    store = ItemStore.in_folder(lake.live("partition_store"))
    consumer = Consumer(lake.checkpoint("partition_store"))
    store.start(
        Extracts(spark, data_dir).item_partitions().stream(spark), consumer
    ).awaitTermination()
    return store.table.read(spark)


def stream_upsert_silver(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert messages into the silver order items table."""
    return run_stream_until_caught_up(spark, data_dir, lake_dir, "silver_items").read(
        spark
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages, dropping redeliveries but keeping corrections."""
    return run_stream_until_caught_up(
        spark, data_dir, lake_dir, "distinct_messages"
    ).read(spark)


def stream_refund_matches(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Match refund messages to their original sales within a two-week window."""
    return run_stream_until_caught_up(spark, data_dir, lake_dir, "refund_matches").read(
        spark
    )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update item counts and sales per order date."""
    return run_stream_until_caught_up(spark, data_dir, lake_dir, "daily_sales").read(
        spark
    )


def stream_seller_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update completed and refunded sales per seller."""
    return run_stream_until_caught_up(spark, data_dir, lake_dir, "seller_sales").read(
        spark
    )


def stream_high_return_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain a watchlist of products with more than half of their units refunded."""
    return run_stream_until_caught_up(
        spark, data_dir, lake_dir, "high_return_products"
    ).read(spark)


def stream_traffic_windows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Monitor the topic's volume and data quality in sliding one-hour windows."""
    return run_stream_until_caught_up(spark, data_dir, lake_dir, "traffic").read(spark)


def stream_final_hourly_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Finalize hourly sales after a two-hour grace period, and report late-arriving sales alongside them."""
    return _run_available_now(
        spark, data_dir, lake_dir, "hourly_sales"
    ).with_late_sales(spark)


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's messages with a 30-minute inactivity gap."""
    return run_stream_until_caught_up(spark, data_dir, lake_dir, "sessions").read(spark)


def run_stream_until_caught_up(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    stream: str,
    store: KeyedStore | None = None,
) -> Source:
    """Run one of the ``STREAMS`` until it has processed the archived topic, and return its output table."""
    return _run_available_now(spark, data_dir, lake_dir, stream, store).table


def _run_available_now(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    stream: str,
    store: KeyedStore | None = None,
) -> StreamingTableJob:
    context = Site(Lake.at(spark, lake_dir), Tables.open(spark, data_dir), store)
    job = STREAMS[stream](context)
    job.start(
        Extracts(spark, data_dir).item_stream(),
        Consumer(context.lake.checkpoint(stream)),
    ).awaitTermination()
    return job
