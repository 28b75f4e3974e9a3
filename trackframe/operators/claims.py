"""Long chains of claims on unique values, settled group by group.

Claims can only affect each other through an owner or a value that they share.
Groups that share neither are independent, and within one group the claims are
decided one after another.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_labels(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``label``.

    ``links`` has ``a`` and ``b``. A pass takes the smallest label among a node's
    neighbours and then that label's own, so a chain of n links takes about log n passes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("label").alias("next"))
        moved = lower.join(jump, "low").select("node", F.least("low", "next").alias("label"), "old").checkpoint()
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels


def settle_in_turn(claims: pd.DataFrame, holders: pd.DataFrame) -> pd.DataFrame:
    """Decide the claims of one group in order. The columns ``o0``, ``o1``... give the order.

    A request's claims succeed together, if no other owner holds any of their values at that moment.
    """
    value_of = {(h.owner, h.kind): h.value for h in holders.itertuples() if h.value is not None}
    held = defaultdict(set)
    for (owner, kind), value in value_of.items():
        held[kind, value].add(owner)
    order = sorted(c for c in claims.columns if c[0] == "o" and c[1:].isdigit())
    rids, oks = [], []
    for rid, asked in claims.sort_values(order).groupby("rid", sort=False):
        wanted = list(zip(asked.owner, asked.kind, asked.value, strict=True))
        ok = all(value is None or held[kind, value] <= {owner} for owner, kind, value in wanted)
        for owner, kind, value in wanted if ok else ():
            held[kind, value_of.get((owner, kind))].discard(owner)
            value_of[owner, kind] = value
            if value is not None:
                held[kind, value].add(owner)
        rids.append(rid)
        oks.append(ok)
    return pd.DataFrame({"rid": rids, "ok": oks})


def settle_groups(claims: DataFrame, holders: DataFrame) -> DataFrame:
    """``rid`` and ``ok`` of every claim (rid, o, owner, kind, value), each group of related claims in one task.

    Holders that no claim touches are left out. A group is as large as the chain
    of owners and values that its claims link.
    """
    owner, value = F.concat(F.lit("o"), F.col("owner").cast("string")), F.concat(F.lit("v"), F.col("kind"), F.lit("="), F.col("value"))
    touched = holders.where(F.col("value").isNotNull()).join(claims.select("owner").distinct(), "owner", "left_semi").unionByName(
        holders.join(claims.select("kind", "value").distinct(), ["kind", "value"], "left_semi").select(holders.columns)).distinct()
    links = claims.select(owner.alias("a"), F.coalesce(value, owner).alias("b")).union(touched.select(owner, value))
    labels = group_labels(links)
    parts = [F.col(f"o.{f}").alias(f"o{i}") for i, f in enumerate(claims.schema["o"].dataType.names)]

    def grouped(df: DataFrame, *columns) -> DataFrame:
        return df.withColumn("node", owner).join(labels, "node").select(F.col("label").alias("group"), "owner", "kind", "value", *columns).groupBy("group")

    kind = claims.schema["rid"].dataType.simpleString()
    return grouped(claims, "rid", *parts).cogroup(grouped(touched)).applyInPandas(settle_in_turn, f"rid {kind}, ok boolean")
