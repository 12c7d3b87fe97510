"""Shop hierarchy and customer-group jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.functions.money import report_money
from revledger.operators.graph import ancestor_pairs, connected_components, materialize, resolve_chains
from revledger.plans.sale import line_net
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import Warehouse


def _shop_nodes(wh: Warehouse, load: str) -> DataFrame:
    return wh.load("shop", load).select(F.col("shop_id").alias("id"), F.col("parent_shop_id").alias("parent"))


def shop_ancestry(wh: Warehouse, load: str) -> DataFrame:
    """Each shop's root, depth, or a broken flag for dangling or looping chains."""
    chains = resolve_chains(_shop_nodes(wh, load))
    return chains.select(
        F.col("id").alias("shop_id"), F.col("root").alias("root_shop_id"), "depth", "broken"
    )


def shop_tree_sale_revenue(wh: Warehouse, load: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed sale net amounts per shop and per shop subtree of one load."""
    nodes = _shop_nodes(wh, load)
    own = (
        wh.load("rp_daily_revenue", load)
        .where(F.col("sale_trans_status") == rules.completed_sale_status)
        .groupBy(F.col("shop_id").alias("id"))
        .agg(F.sum(line_net(rules)).alias("own"))
    )
    shops = nodes.select("id").distinct().join(own, "id", "left").select(
        "id", F.coalesce("own", F.lit(0)).alias("own")
    )
    below = (
        ancestor_pairs(nodes)
        .join(shops, "id")
        .groupBy(F.col("ancestor").alias("id"))
        .agg(F.sum("own").alias("below"))
    )
    return shops.join(below, "id", "left").select(
        F.col("id").alias("shop_id"),
        report_money(F.col("own")).alias("own_revenue"),
        report_money(F.col("own") + F.coalesce(F.col("below"), F.lit(0))).alias("subtree_revenue"),
    )


LINK_TABLES = ("sub_usage_charge", "sub_usage_charge_freeze", "sub_promotion_detail", "adjustment_detail")


def contract_subscriber_groups(wh: Warehouse, tables: tuple[str, ...] = LINK_TABLES) -> DataFrame:
    """Contracts connected through shared subscribers, with component sizes."""
    links = reduce(
        DataFrame.unionByName,
        [
            wh.table(t)
            .where(F.col("contract_id").isNotNull() & F.col("sub_id").isNotNull())
            .select(F.col("contract_id").alias("left"), F.col("sub_id").alias("right"))
            .distinct()
            for t in tables
        ],
    )
    links = materialize(links.distinct())
    comp = connected_components(links)
    sizes_c = comp.groupBy("component").agg(F.count(F.lit(1)).alias("contracts"))
    sizes_s = (
        links.join(comp, "left")
        .groupBy("component")
        .agg(F.countDistinct("right").alias("subscribers"))
    )
    return comp.join(sizes_c, "component").join(sizes_s, "component").select(
        F.col("left").alias("contract_id"), F.col("component").alias("group_id"), "contracts", "subscribers"
    )
