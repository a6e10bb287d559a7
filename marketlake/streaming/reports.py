"""Streaming reports over the item stream that count each item once, using its latest message.

A ledger stores each item's latest contribution and grouping key. An update retracts that contribution and adds the new
one, so each batch applies deltas without re-aggregating a group's history. Names and sellers are joined after
aggregation, so a product that reaches silver after its messages is still included, starting with the next batch.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.items import gross_amount, is_completed, is_refunded
from marketlake.functions.money import percent, total
from marketlake.operators.combine import align_to_schema
from marketlake.operators.dedup import deduplicate_by_key
from marketlake.operators.joins import lookup
from marketlake.plans.gold import HIGH_RETURN_PERCENT
from marketlake.plans.silver import Tables
from marketlake.schemas import Columns, to_ddl
from marketlake.sources.versioned import KeyedTable
from marketlake.streaming.consumer import Consumer
from marketlake.streaming.messages import silver_items
from marketlake.workspace import computed

MONEY_SUM_TYPE = "decimal(28,2)"


@dataclass(frozen=True)
class LiveReport(ABC):
    """Base class for a report stored in ``folder`` that sums ``measures`` by ``key`` over the current items."""

    folder: str
    _seen: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    fields: ClassVar[tuple[str, ...]]
    key: ClassVar[str]
    key_type: ClassVar[str] = "string"
    measures: ClassVar[Columns]
    columns: ClassVar[Columns]

    @abstractmethod
    def measure(self, items: DataFrame) -> DataFrame:
        """Add the key and measure columns to items containing the message ``fields``. Must not drop rows."""

    @abstractmethod
    def present(self, totals: DataFrame) -> DataFrame:
        """Build report rows from totals containing the key, ``item_count`` and the measures."""

    def looked_up(self) -> DataFrame | None:
        """Return the lookup data used by ``present``. Any change to it triggers a full refresh of the report."""
        return None

    def affected_by(self, changed_totals: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the totals needed for an incremental refresh and the keys of the report rows to replace."""
        return changed_totals, changed_totals

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(f"{self.folder}/report", self.columns, list(self.columns)[:1])

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery:
        return consumer.each_batch(silver_items(messages, self.fields), self.apply)

    def apply(self, items: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. All three table writes are idempotent, so it is safe to retry after any failure."""
        changed_totals = self._add_to_totals(
            self._enter_in_ledger(items, batch_id), batch_id
        )
        spark = items.sparkSession
        lookup_df = self.looked_up()
        fingerprint = (
            None if lookup_df is None else lookup_df.agg(bit_xor(xxhash64("*"))).first()
        )
        if fingerprint == self._seen.get("lookups"):
            totals, stale_rows = self.affected_by(changed_totals)
        else:
            totals = self._totals.read(spark)
            stale_rows = self.table.read(spark, batch_id)

        if batch_id > self.table.latest_version(spark):
            report_rows = self.present(totals.filter(col("item_count") > 0))
            self.table.upsert(
                align_to_schema(report_rows, self.columns),
                batch_id,
                replacing=stale_rows,
            )
            self._seen["lookups"] = fingerprint

    @property
    def _share(self) -> Columns:
        return {self.key: self.key_type, "item_count": "bigint", **self.measures}

    @property
    def _totals(self) -> KeyedTable:
        return KeyedTable(f"{self.folder}/totals", self._share, [self.key])

    def _enter_in_ledger(self, items: DataFrame, batch_id: int) -> DataFrame:
        """Upsert new and updated items with their current and previous contributions, and return the changes."""
        spark = items.sparkSession
        share_type = f"struct<{to_ddl(self._share)}>"
        columns = {
            "order_item_id": "bigint",
            "msg_offset": "bigint",
            "share": share_type,
            "previous_share": share_type,
        }
        ledger = KeyedTable(f"{self.folder}/ledger", columns, ["order_item_id"])

        with computed(
            deduplicate_by_key(items, ["order_item_id"], ["msg_offset"])
        ) as latest:
            incoming = (
                self.measure(latest)
                .withColumn("item_count", lit(1))
                .select(
                    "order_item_id",
                    "msg_offset",
                    struct(*self._share).cast(share_type).alias("share"),
                )
            )
            existing = ledger.read(
                spark, batch_id, matching=latest.select("order_item_id")
            ).select(
                "order_item_id",
                col("msg_offset").alias("previous_offset"),
                col("share").alias("previous_share"),
            )
            is_newer = col("previous_offset").isNull() | (
                col("msg_offset") > col("previous_offset")
            )
            ledger.upsert(
                incoming.join(existing, "order_item_id", "left").filter(is_newer),
                batch_id,
            )
        return ledger.changes(spark, batch_id)

    def _add_to_totals(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Add the current contributions, retract the previous ones, and return the updated totals."""
        spark, totals = entries.sparkSession, self._totals
        metrics = [name for name in self._share if name != self.key]
        retractions = entries.dropna(subset=["previous_share"]).select(
            "previous_share.*"
        )
        deltas = entries.select("share.*").union(
            retractions.withColumns({name: -col(name) for name in metrics})
        )

        existing = totals.read(
            spark, batch_id, matching=deltas.select(self.key).distinct()
        )
        updated = (
            deltas.unionByName(existing)
            .groupBy(self.key)
            .agg(*(total(name).alias(name) for name in metrics))
        )
        totals.upsert(
            updated.select(
                *(col(name).cast(dtype) for name, dtype in self._share.items())
            ),
            batch_id,
        )
        return totals.changes(spark, batch_id)


@dataclass(frozen=True)
class DailySales(LiveReport):
    """Item count and total sales, including shipping, per order date."""

    fields = ("order_date", "line_total", "shipping_fee_item")
    key, key_type = "order_date", "date"
    measures = {"priced_items": "bigint", "sales": MONEY_SUM_TYPE}
    columns = {"order_date": "date", "item_count": "bigint", "total_sales": "double"}

    def measure(self, items: DataFrame) -> DataFrame:
        return items.withColumns(
            {
                "priced_items": gross_amount().isNotNull().cast("int"),
                "sales": gross_amount(),
            }
        )

    def present(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "total_sales", when(col("priced_items") > 0, col("sales"))
        )


@dataclass(frozen=True)
class SellerSales(LiveReport):
    """Completed and refunded sales per seller. Each item is attributed to its product's current seller."""

    tables: Tables

    fields = ("product_id", "item_status", "line_total")
    key = "product_id"
    measures = {"completed_sales": MONEY_SUM_TYPE, "refunded_sales": MONEY_SUM_TYPE}
    columns = {
        "seller_id": "string",
        "shop_name": "string",
        "item_count": "bigint",
        "completed_sales": "double",
        "refunded_sales": "double",
    }

    def measure(self, items: DataFrame) -> DataFrame:
        return items.withColumns(
            {
                "completed_sales": when(is_completed(), col("line_total")),
                "refunded_sales": when(is_refunded(), col("line_total")),
            }
        )

    def looked_up(self) -> DataFrame:
        return self._owners().union(self._shops())

    def affected_by(self, changed_totals: DataFrame) -> tuple[DataFrame, DataFrame]:
        product_sellers = self._owners()
        sellers = (
            product_sellers.join(changed_totals, "product_id", "left_semi")
            .select("seller_id")
            .distinct()
        )
        affected_products = lookup(
            product_sellers, sellers, "seller_id", "left_semi"
        ).select("product_id")
        return (
            self._totals.read(changed_totals.sparkSession, matching=affected_products),
            sellers,
        )

    def present(self, totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("item_count", *self.measures))
        per_seller = (
            totals.join(self._owners(), "product_id").groupBy("seller_id").agg(*sums)
        )
        return per_seller.join(self._shops(), "seller_id")

    def _owners(self) -> DataFrame:
        return self.tables.cleaned("products").select("product_id", "seller_id")

    def _shops(self) -> DataFrame:
        return self.tables.cleaned("sellers").select("seller_id", "shop_name")


@dataclass(frozen=True)
class HighReturnProducts(LiveReport):
    """Products whose current return rate, measured in units, exceeds ``threshold`` percent."""

    tables: Tables
    threshold: float = HIGH_RETURN_PERCENT

    fields = ("product_id", "item_status", "quantity")
    key = "product_id"
    measures = {"units": "bigint", "refunded_units": "bigint"}
    columns = {
        "product_id": "string",
        "product_name": "string",
        "units": "bigint",
        "refunded_units": "bigint",
        "return_rate": "double",
    }

    def measure(self, items: DataFrame) -> DataFrame:
        quantity = col("quantity")
        return items.withColumns(
            {"units": quantity, "refunded_units": when(is_refunded(), quantity)}
        )

    def present(self, totals: DataFrame) -> DataFrame:
        return_rates = totals.withColumn(
            "return_rate", percent(col("refunded_units"), col("units"))
        )
        return return_rates.filter(col("return_rate") > self.threshold).join(
            self.looked_up(), "product_id"
        )

    def looked_up(self) -> DataFrame:
        return self.tables.cleaned("products").select("product_id", "product_name")
