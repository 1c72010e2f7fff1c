"""Ship ids that one hull appears to have used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.movements import plain_identity
from tidewatch.sources.tables import stored

IMO_NUMBERS = (1_000_000, 9_999_999)


def connected(links: DataFrame) -> DataFrame:
    """``node, group``: the smallest node that each node of ``links`` (``a``, ``b``) reaches.

    Each round a node takes the smallest group around it, and then the group of that
    group, so long chains shorten by half.  Rounds are stored and end when
    no group changes.
    """
    around = stored(links.union(links.select("b", "a")).distinct(), "links")
    groups = around.select(F.col("a").alias("node"), F.col("a").alias("group")).distinct()
    changed = True
    while changed:
        near = (around.join(groups, around["b"] == groups["node"]).groupBy("a").agg(F.min("group").alias("near")))
        taken = groups.join(near, groups["node"] == near["a"]).select(
            "node", F.col("group").alias("before"), F.least("group", "near").alias("group"))
        above = taken.select(F.col("node").alias("group"), F.col("group").alias("above"))
        rounds = stored(taken.join(above, "group").select("node", "before", F.least("group", "above").alias("group")), "links")
        changed = not rounds.where("group != before").isEmpty()
        groups = rounds.select("node", "group")
    return groups


def linked_ship_ids(reports: DataFrame) -> DataFrame:
    """Ids that share a seven-digit IMO number, or a name and call sign sent together, directly or through others.

    ``reports`` has time, ship_id, imo_number, name and callsign.  Ids with the same
    key are linked to the smallest of them, not to each other, so a key that many
    share adds one link for each.
    """
    name, callsign = plain_identity("name"), plain_identity("callsign")
    keys = F.array(F.when(F.col("imo_number").between(*IMO_NUMBERS), F.struct(F.col("imo_number").alias("imo"),
                                                                             F.lit("").alias("name"), F.lit("").alias("sign"))),
                   F.when((name != "") & (callsign != ""), F.struct(F.lit(0).cast("long").alias("imo"), name.alias("name"),
                                                                    callsign.alias("sign"))))
    sent = reports.select("ship_id", F.explode(keys).alias("key")).where("key IS NOT NULL").distinct()
    first = sent.groupBy("key").agg(F.min("ship_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = sent.join(first, "key").where("ship_id != first").select(F.col("ship_id").alias("a"), F.col("first").alias("b"))
    groups = connected(links)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("ids"))
    order = F.struct(F.col("time"), name.alias("name"))
    latest = F.max(F.when(name != "", F.col("time")))
    seen = reports.groupBy("ship_id").agg(F.min("time").alias("first_seen"), F.max("time").alias("last_seen"), latest.alias("named"))
    names = (reports.select("ship_id", order.alias("o")).where("o.name != ''").join(seen.select("ship_id", "named"), "ship_id")
             .where("o.time = named").groupBy("ship_id").agg(F.min("o.name").alias("latest_name")))
    return (groups.join(sizes, "group").withColumnRenamed("node", "ship_id").join(seen, "ship_id").join(names, "ship_id", "left")
            .select(F.col("group").alias("group_id"), "ship_id", "ids", "first_seen", "last_seen", "latest_name"))
