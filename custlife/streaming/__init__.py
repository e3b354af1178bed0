"""Incremental ingestion of the landing feed with Structured Streaming."""

from custlife.streaming.feed_stream import FeedTables, feed_stream_reader, run_feed_stream

__all__ = ["FeedTables", "feed_stream_reader", "run_feed_stream"]
