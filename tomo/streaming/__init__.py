"""Structured Streaming versions of the store's write jobs."""

from tomo.streaming.live import current_sales, current_users, open_live_store, settle, start_live_store
from tomo.streaming.sink import BatchSink
from tomo.streaming.streams import (
    start_basket_stream,
    start_campaign_stream,
    start_feed_stream,
    start_rating_stream,
)

__all__ = [
    "BatchSink",
    "current_sales",
    "current_users",
    "open_live_store",
    "settle",
    "start_basket_stream",
    "start_campaign_stream",
    "start_feed_stream",
    "start_live_store",
    "start_rating_stream",
]
