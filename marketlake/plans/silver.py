"""Bronze-to-silver cleaning: drop rows with null ids, cast types and deduplicate by key."""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trim

from marketlake.functions.dates import day_column
from marketlake.functions.money import round_to_cents, to_money, total
from marketlake.functions.text import email_address
from marketlake.operators.combine import union_with_source
from marketlake.operators.dedup import deduplicate_by_key
from marketlake.plans.lake import Lake
from marketlake.session import run_concurrently
from marketlake.sources.extracts import Extracts


@dataclass(frozen=True)
class CleaningRule:
    """Cleaning configuration for one entity. Unlisted columns pass through unchanged."""

    key: str
    also_required: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()

    def has_ids(self) -> Column:
        return reduce(
            operator.and_,
            (col(name).isNotNull() for name in (self.key, *self.also_required)),
        )

    def typed(self, df: DataFrame) -> DataFrame:
        """Drop rows missing a required id and apply the silver schema. Also supports streaming DataFrames."""
        return self._with_money(self._comparable(df))

    def clean(self, df: DataFrame) -> DataFrame:
        """Return one typed row per id. No column indicates recency, so the greatest row is kept for determinism.

        Amounts are cast to decimal last, so a query only pays to convert the columns it uses.
        """
        return self._with_money(deduplicate_by_key(self._comparable(df), [self.key]))

    def _comparable(self, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        exprs = {name: day_column(df, name) for name in self.dates if name in dtypes}
        exprs |= {
            name: (
                round_to_cents(col(name))
                if dtypes[name] == "double"
                else to_money(col(name))
            )
            for name in self.amounts
            if name in dtypes
        }
        return df.filter(self.has_ids()).drop(*self.dropped).withColumns(exprs)

    def _with_money(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: to_money(col(name)) for name in self.amounts if name in df.columns}
        )


ORDER_ITEMS = CleaningRule(
    key="order_item_id",
    also_required=("order_id",),
    dropped=("is_campaign", "product_campaign_id"),
    dates=("estimated_delivery_start", "estimated_delivery_end", "order_date"),
    amounts=(
        "unit_price",
        "unit_price_after_discount",
        "line_total",
        "commission_amount",
        "maintenance_amount",
        "shipping_fee_item",
    ),
)
CUSTOMERS = CleaningRule(
    key="customer_id", dropped=("province",), dates=("dob", "registration_date")
)
PRODUCTS = CleaningRule(key="product_id", dropped=("created_at",))
SELLERS = CleaningRule(
    key="seller_id", dropped=("province", "fbs_standard"), dates=("join_date",)
)

RULES = {
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
}


@dataclass(frozen=True)
class Tables:
    """Lazy access to the marketplace's raw and cleaned tables by name."""

    raw: Callable[[str], DataFrame]
    cleaned: Callable[[str], DataFrame]

    @classmethod
    def of_lake(cls, spark: SparkSession, lake: Lake) -> "Tables":
        return cls(
            lambda name: lake.bronze(name).read(spark),
            lambda name: lake.silver(name).read(spark),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Tables":
        """Open the bronze and silver layers if ``path`` is a lake; otherwise open its extracts and clean on read."""
        if Lake(path).exists(spark):
            return cls.of_lake(spark, Lake(path))
        extracts = Extracts(spark, path)
        return cls(extracts.table, lambda name: RULES[name].clean(extracts.table(name)))

    @classmethod
    def stored(cls, spark: SparkSession, path: str) -> "Tables":
        """Like ``open``, but materialize cleaned extracts in a temporary lake for repeated reads."""
        tables = cls.open(spark, path)
        if Lake(path).exists(spark):
            return tables
        lake = Lake.at(spark, None)
        build_silver(spark, tables.raw, lake)
        return cls(tables.raw, cls.of_lake(spark, lake).cleaned)

    def later(self, entity: str) -> DataFrame:
        """Return the entity's later extract, cleaned with the same rule as the first."""
        return RULES[entity].clean(self.raw(f"{entity}_later"))

    @cached_property
    def items(self) -> DataFrame:
        return self.cleaned("order_items")

    @cached_property
    def customers(self) -> DataFrame:
        return self.cleaned("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.cleaned("products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.cleaned("sellers")


def build_silver(
    spark: SparkSession, read_raw: Callable[[str], DataFrame], lake: Lake
) -> None:
    """Overwrite the lake's four silver tables with the cleaned bronze tables."""
    run_concurrently(
        spark,
        lambda entity: lake.silver(entity).replace(
            RULES[entity].clean(read_raw(entity))
        ),
        RULES,
    )


def reconcile_row_counts(
    spark: SparkSession, read_raw: Callable[[str], DataFrame], lake: Lake
) -> DataFrame:
    """Count each entity's bronze, missing-id, duplicate and silver rows, plus the null dates in silver."""

    def count_rows(entity: str) -> DataFrame:
        rule = RULES[entity]
        bronze_counts = read_raw(entity).agg(
            count("*").alias("bronze_rows"),
            count_if(~rule.has_ids()).alias("missing_id_rows"),
        )
        null_dates = sum(
            (col(name).isNull().cast("int") for name in rule.dates), lit(0)
        )
        silver_df = lake.silver(entity).read(spark)
        silver_counts = silver_df.agg(
            count("*").alias("silver_rows"), total(null_dates).alias("null_dates")
        )
        return bronze_counts.unionByName(silver_counts, allowMissingColumns=True)

    layer_counts = union_with_source(
        dict(zip(RULES, run_concurrently(spark, count_rows, RULES))), "entity"
    )
    return layer_counts.groupBy("entity").agg(
        F.sum("bronze_rows").alias("bronze_rows"),
        F.sum("missing_id_rows").alias("missing_id_rows"),
        (F.sum("bronze_rows") - F.sum("missing_id_rows") - F.sum("silver_rows")).alias(
            "duplicate_rows"
        ),
        F.sum("silver_rows").alias("silver_rows"),
        F.sum("null_dates").alias("null_dates"),
    )


def run_sql(spark: SparkSession, tables: Tables, statement: str) -> DataFrame:
    """Run SQL over the views silver_order_items, silver_customers, silver_products and silver_sellers."""
    for entity in RULES:
        tables.cleaned(entity).createOrReplaceTempView(f"silver_{entity}")
    return spark.sql(statement)


def clean_users(users: DataFrame) -> DataFrame:
    """Return one row per user whose email contains an @, with names and emails trimmed and emails lowercased."""
    normalized_df = users.withColumns(
        {"name": trim("name"), "email": email_address(col("email"))}
    )
    return deduplicate_by_key(
        normalized_df.dropna(subset=["user_id", "email"]), ["user_id"]
    )
