"""Advocacy organisations' bill tags as rows the tag sheet can take in.

An organisation's tracker publishes bills as ``{data: [{state, legtype,
bill_number, tags: {<group>: [{tag}], …}}]}`` and a tag dimension as
``{data: [{name, label, group, group_label}]}``.  Landed documents are rows
with a ``content`` text column; both are parsed with ``from_json`` in the
JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BILLS_SCHEMA = ("struct<data:array<struct<state:string,legtype:string,bill_number:string,"
                "tags:map<string,string>>>>")
TAG_DIM_SCHEMA = "struct<data:array<struct<name:string,label:string,group:string,group_label:string>>>"
TAG_LIST_SCHEMA = "array<struct<tag:string>>"

IMPACT_GROUP = "-Impact"
# Impact tags and the stance each one sets; any other first impact tag is kept as it is.
IMPACT_STANCES = [("Anti-voter", "Against"), ("Pro-voter", "For"), ("Mixed_Unclear", "On")]
# Tags that are headings rather than topics.
DROPPED_TAGS = ["", "Bill Impact", "Stage"]


def read_tag_dimension(docs: DataFrame) -> DataFrame:
    """The tag dimension as ``(name, label, group, group_label)`` rows."""
    return docs.select(F.inline(F.from_json("content", TAG_DIM_SCHEMA)["data"]))


def relabel_tags(tags: DataFrame, tag_dim: DataFrame) -> DataFrame:
    """Replace each ``tag`` of group ``group`` by its group's label where the dimension names it.

    Tags the dimension does not know stay as they are.  The dimension is
    reduced to one label per ``(group, name)`` first, so it never
    multiplies rows.
    """
    labels = (tag_dim.groupBy(F.col("group").alias("_group"), F.col("name").alias("_name"))
              .agg(F.min("group_label").alias("_label")))
    joined = tags.join(labels, (tags["group"] == labels["_group"]) & (tags["tag"] == labels["_name"]), "left")
    return joined.withColumn("tag", F.coalesce("_label", "tag")).drop("_group", "_name", "_label")


def advocacy_tags(docs: DataFrame, tag_dim: DataFrame | None = None, state: str = "TX",
                  organization: str = "Voting Rights Lab") -> DataFrame:
    """One state's bills with their topic tags: ``(bill_id, for_against_on, Organization, tag)``.

    Bill ids join type and number, with ``B`` added for ``H`` and ``S``
    (``H`` 12 gives ``HB12``).  The first impact tag sets the stance
    (Anti-voter Against, Pro-voter For, Mixed_Unclear On, any other kept).
    Every list-valued tag group gives one row per tag, relabelled by the
    dimension; headings (``''``, ``Bill Impact``, ``Stage``) and tags
    without a space are dropped, and repeated rows removed.
    """
    bills = docs.select(F.inline(F.from_json("content", BILLS_SCHEMA)["data"])).where(F.col("state") == state)
    typed = F.when(F.col("legtype").isin("H", "S"), F.concat("legtype", F.lit("B"))).otherwise(F.col("legtype"))
    first_impact = F.get(F.from_json(F.col("tags")[IMPACT_GROUP], TAG_LIST_SCHEMA), 0)["tag"]
    stance = first_impact
    for tag, label in reversed(IMPACT_STANCES):
        stance = F.when(first_impact == tag, F.lit(label)).otherwise(stance)
    keyed = bills.select(F.concat(typed, "bill_number").alias("bill_id"), stance.alias("for_against_on"),
                         F.explode("tags").alias("group", "value"))
    listed = (keyed.where(F.ltrim("value").startswith("["))
              .select("bill_id", "for_against_on", "group",
                      F.explode(F.from_json("value", TAG_LIST_SCHEMA)).alias("t"))
              .select("bill_id", "for_against_on", "group", F.col("t.tag").alias("tag")))
    if tag_dim is not None:
        listed = relabel_tags(listed, tag_dim)
    return (listed.where(~F.coalesce(F.col("tag"), F.lit("")).isin(*DROPPED_TAGS) & F.col("tag").contains(" "))
            .select("bill_id", "for_against_on", F.lit(organization).alias("Organization"), "tag")
            .distinct())


def labelled_union(lists: Mapping[str, DataFrame], label_column: str = "stance") -> DataFrame:
    """Stack lists by column name, each with its label; repeated rows removed.

    A row on two lists keeps one row per list, since their labels differ.
    """
    if not lists:
        raise ValueError("labelled_union needs at least one list")
    frames = [df.withColumn(label_column, F.lit(label)) for label, df in lists.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out.distinct()
