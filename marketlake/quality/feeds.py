"""Source feed checks for schema drift, late-arriving data and completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    dayofweek,
    explode,
    lit,
    median,
    min_by,
    posexplode,
    reverse,
    sequence,
    size,
    sqrt,
    when,
)

from marketlake.functions.dates import day_column, utc_day
from marketlake.functions.evaluation import once
from marketlake.functions.json_objects import field_types
from marketlake.operators.incremental import high_water_mark, get_existing_keys
from marketlake.operators.joins import join_on
from marketlake.operators.ranking import with_running_totals
from marketlake.schemas import ITEM_MESSAGE
from marketlake.streaming.messages import decode, is_valid_id
from marketlake.workspace import materialize

BASELINE_WEEKS_EACH_SIDE = 4
LOW_VOLUME_RATIO = 0.6
LOW_VOLUME_DEVIATIONS = 3


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the count and first/last seen times of each top-level field and JSON type in well-formed messages.

    Messages are pre-aggregated by schema (their field names and types), since a topic has few distinct schemas.
    """
    schema_counts = (
        messages.select(once(field_types(col("payload"))).alias("shape"), "msg_time")
        .groupBy("shape")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    position_from_end = array_position(
        reverse("shape.field_name"), col("field.field_name")
    )
    deduplicated_fields = schema_counts.select(
        "*", posexplode("shape").alias("position", "field")
    ).filter(col("position") == size("shape") - position_from_end)
    return (
        deduplicated_fields.groupBy("field.field_name", "field.json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*ITEM_MESSAGE))
    )


def analyze_cutoff_impact(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count source items by order date relative to the high-water mark and by whether their id is in the target.

    A date-based load can miss new items dated on or before the mark and duplicate existing ones dated on or after it.
    """
    watermark = lit(high_water_mark(target_df, "order_date")).cast("date")
    order_date = day_column(source_df, "order_date")
    timing = (
        when(order_date.isNull(), "undated")
        .when(order_date < watermark, "before_mark")
        .when(order_date == watermark, "on_mark")
        .otherwise("after_mark")
    )
    item_counts = source_df.groupBy("order_item_id", timing.alias("timing")).count()
    existing_keys = get_existing_keys(source_df, target_df, "order_item_id").withColumn(
        "known", lit(True)
    )
    return (
        join_on(item_counts, existing_keys, ["order_item_id"], "left", match_nulls=True)
        .groupBy("timing", col("known").isNotNull().alias("already_stored"))
        .agg(
            F.sum("count").alias("offered_rows"),
            F.count("order_item_id").alias("distinct_items"),
        )
        .withColumn("mark_date", watermark)
    )


def arrival_delay_distribution(messages: DataFrame) -> DataFrame:
    """Return item counts and their cumulative share by the delay in days from order date to first message.

    Use this to size the lookback window of a date-based load. Future-dated items have a negative delay.
    """
    valid_df = decode(
        messages, ("order_item_id", "order_date"), keep=("msg_offset", "msg_time")
    ).filter(is_valid_id(col("order_item_id")) & col("order_date").isNotNull())
    days_late = datediff(utc_day(col("msg_time")), "order_date")
    arrivals = valid_df.groupBy("order_item_id").agg(
        min_by(days_late, "msg_offset").alias("days_late")
    )
    histogram = materialize(
        arrivals.groupBy("days_late").agg(F.count("*").alias("items")), "lateness"
    )
    cumulative_share = col("arrived") / histogram.agg(F.sum("items")).scalar()
    cumulative_df = with_running_totals(
        histogram, ["days_late"], {"arrived": col("items")}
    )
    return cumulative_df.select(
        "days_late", "items", cumulative_share.alias("arrived_share")
    )


def find_low_volume_days(items: DataFrame) -> DataFrame:
    """Find days, including empty ones, with item counts far below the weekday baseline, suggesting a partial load.

    The baseline is the median count of the nearest non-empty occurrences of the same weekday, before and after, at
    any distance. The shortfall must also be statistically significant. The checked range runs from the first to the
    last non-empty day that has another within a week, so an outlier date does not add years of empty days.
    """
    day = col("order_date")
    count = col("item_count")
    baseline = col("usual_count")
    daily_counts = materialize(items.groupBy(day).count().dropna(), "days")
    day_offsets = daily_counts.withColumn("apart", explode(sequence(lit(1), lit(7))))
    pairs = day_offsets.select(
        day.alias("earlier"), date_add(day, "apart").alias("order_date")
    ).join(daily_counts, "order_date")
    calendar = pairs.agg(sequence(F.min("earlier"), F.max(day)).alias("days")).select(
        explode("days"), lit(True)
    )

    def collect_nearest_counts(sort_order: Column) -> Column:
        window = (
            Window.partitionBy(dayofweek(day))
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.slice(
            reverse(collect_list("count").over(window)), 1, BASELINE_WEEKS_EACH_SIDE
        )

    baseline_df = (
        calendar.toDF("order_date", "judged")
        .join(daily_counts, "order_date", "full")
        .withColumn(
            "others",
            concat(
                collect_nearest_counts(day.asc()), collect_nearest_counts(day.desc())
            ),
        )
        .filter("judged")
        .select(
            day,
            coalesce("count", lit(0)).alias("item_count"),
            explode("others").alias("other"),
        )
        .groupBy(day, count)
        .agg(median("other").alias("usual_count"))
    )
    return baseline_df.filter(
        (count < baseline * LOW_VOLUME_RATIO)
        & (count < baseline - LOW_VOLUME_DEVIATIONS * sqrt(baseline))
    )
