"""Registry of the streaming jobs that can run against a lake, with their output locations."""

from collections.abc import Callable
from dataclasses import dataclass

from marketlake.plans.lake import Lake
from marketlake.plans.silver import Tables
from marketlake.sources.protocols import KeyedStore
from marketlake.streaming.consumer import StreamingTableJob
from marketlake.streaming.landing import DistinctMessages, LandingJob, QuarantineJob
from marketlake.streaming.refunds import RefundMatches
from marketlake.streaming.reports import DailySales, HighReturnProducts, SellerSales
from marketlake.streaming.sessions import CustomerSessions
from marketlake.streaming.upserts import ItemStore, LiveSilverItems
from marketlake.streaming.windows import FinalHourlySales, TrafficWindows


@dataclass(frozen=True)
class Site:
    """Dependencies of a streaming job: the target lake, the lookup tables and an optional external store."""

    lake: Lake
    tables: Tables
    store: KeyedStore | None = None


def _item_store(site: Site) -> ItemStore:
    return (
        ItemStore(site.store)
        if site.store
        else ItemStore.in_folder(site.lake.live("item_store"))
    )


def _silver_items(site: Site) -> LiveSilverItems:
    table = site.lake.silver("order_items")
    initial_items = site.tables.items
    if not table.exists(initial_items.sparkSession):
        table.replace(initial_items)
    return LiveSilverItems(table, site.lake.live("item_offsets"))


STREAMS: dict[str, Callable[[Site], StreamingTableJob]] = {
    "landing": lambda site: LandingJob(site.lake.landing("order_items")),
    "landing_by_date": lambda site: LandingJob(
        site.lake.landing("order_items_by_date"), by_date=True
    ),
    "quarantine": lambda site: QuarantineJob(
        site.lake.landing("usable_items"), site.lake.landing("quarantine")
    ),
    "distinct_messages": lambda site: DistinctMessages(
        site.lake.landing("distinct_messages")
    ),
    "item_store": _item_store,
    "silver_items": _silver_items,
    "daily_sales": lambda site: DailySales(site.lake.live("daily_sales")),
    "seller_sales": lambda site: SellerSales(
        site.lake.live("seller_sales"), site.tables
    ),
    "high_return_products": lambda site: HighReturnProducts(
        site.lake.live("high_return_products"), site.tables
    ),
    "traffic": lambda site: TrafficWindows(site.lake.live("traffic")),
    "hourly_sales": lambda site: FinalHourlySales(site.lake.live("hourly_sales")),
    "refund_matches": lambda site: RefundMatches(site.lake.live("refund_matches")),
    "sessions": lambda site: CustomerSessions(site.lake.live("sessions")),
}
