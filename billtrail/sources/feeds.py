"""RSS feeds of upcoming committee meetings.

A landed feed is a row ``(url, content, fetched_at, feed)`` where ``feed``
labels it (``meetings_house``, ``meetings_senate`` …).  Items are parsed with
Spark's ``from_xml`` against a declared schema, in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtrail.functions.dates import observation_minute

S = T.StringType()
ITEM_FIELDS = ["title", "link", "description", "pubDate", "guid", "category"]
RSS_SCHEMA = T.StructType([T.StructField("channel", T.StructType([
    T.StructField("title", S),
    T.StructField("item", T.ArrayType(T.StructType([T.StructField(f, S) for f in ITEM_FIELDS])))]))])


def read_feed_items(feeds: DataFrame) -> DataFrame:
    """One row per RSS item: ``(feed, seen_at, title, link, description, pub_date, guid, category)``.

    ``seen_at`` is the fetch time truncated to the minute, so every item of
    one poll shares it.  A feed that does not parse gives no items.
    """
    parsed = feeds.select("feed", observation_minute("fetched_at").alias("seen_at"),
                          F.from_xml("content", RSS_SCHEMA, {"mode": "PERMISSIVE"}).alias("rss"))
    items = parsed.select("feed", "seen_at", F.inline_outer("rss.channel.item")).where(F.col("title").isNotNull())
    return items.select("feed", "seen_at", *[F.col(f).alias("pub_date" if f == "pubDate" else f) for f in ITEM_FIELDS])
