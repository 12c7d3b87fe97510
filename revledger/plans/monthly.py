"""Monthly close of service revenue.

For run date ``as_of`` the close covers the previous month ``p`` (its first
day names both the monthly loads and the billing cycle):

* usage ``money_arise``: closed charges of cycle ``p``, ``1.1 * (dom + ser)``,
  rounded per group;
* promotion ``money_promotion``: ``1.1 * amount`` of cycle ``p``, not rounded;
* adjustment ``money_adjustment``: ``amount`` of cycle ``p``, rounded per group;
* allocation ``money_allocate``: prepaid value recognised plus reserve used,
  by the rows' own province, rounded per group;

and ``revenue = money_arise - money_promotion + money_adjustment +
money_allocate`` per (date, province_code, product_code).

The three fact components share their attribution: every fact row is copied
once per active contract row of cycle ``p`` (once when there is none); a
leased-line row takes the province of the subscriber's latest infrastructure
record of the month-end load, a channel row the pay area of its contract copy,
any other row no province. Instead of three joins per dimension, the facts are
stacked and attributed together:

* leased-line rows are reduced per (contract, subscriber), joined to the
  latest infrastructure by subscriber, reduced per (contract, province) and
  only then multiplied by the contract's number of active rows;
* other rows are reduced per (contract, product) and joined to the contract
  rows reduced per (contract, province), whose row count multiplies them.

Both paths collapse a contract that owns a large share of the charges before
it reaches a join keyed on it. Decimal sums make every reduction exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.money import charge_total, gross_up, money, money_or_zero, report_money
from revledger.functions.periods import Periods
from revledger.operators.allocation import allocation_groups
from revledger.operators.attribution import active_contracts, classify_product, contract_copies
from revledger.operators.latest import latest_per_key
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import Warehouse

FACT_PARTS = ("usage", "promotion", "adjustment")
CYCLE_FACTS = ("sub_usage_charge_freeze", "sub_promotion_detail", "adjustment_detail")
KEYS = ("province_code", "product_code")
CLOSE_MEASURES = ("money_arise", "money_promotion", "money_adjustment", "money_allocate")


def _fact(df: DataFrame, part: str, amount: Column, cycle: str, rules: Rules) -> DataFrame:
    cols = {p: F.lit(None).cast("decimal(25,7)") for p in FACT_PARTS}
    counts = {f"{p}_rows": F.lit(0) for p in FACT_PARTS}
    cols[part] = amount.cast("decimal(25,7)")
    counts[f"{part}_rows"] = F.lit(1)
    return df.where(F.col("bill_cycle") == cycle).select(
        "contract_id",
        "sub_id",
        classify_product("telecom_service_id", rules).alias("product_code"),
        *[c.alias(n) for n, c in cols.items()],
        *[c.alias(n) for n, c in counts.items()],
    )


def fact_rows(
    cycle: str,
    usage: DataFrame | None = None,
    promotion: DataFrame | None = None,
    adjustment: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stack the fact rows of one cycle with one measure column per part.

    usage: ``1.1 * (dom + ser)``, missing values as 0; promotion: ``1.1 *
    amount``; adjustment: ``amount``; promotion and adjustment are NULL when
    the amount is not a numeral.
    """
    frames = []
    if usage is not None:
        amt = gross_up(charge_total("dom_charge", "ser_charge"), rules.gross_up)
        frames.append(_fact(usage, "usage", amt, cycle, rules))
    if promotion is not None:
        frames.append(_fact(promotion, "promotion", gross_up(money("amount"), rules.gross_up), cycle, rules))
    if adjustment is not None:
        frames.append(_fact(adjustment, "adjustment", money("amount"), cycle, rules))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _sums(prefix: str = "") -> list[Column]:
    return [F.sum(f"{prefix}{p}").alias(p) for p in FACT_PARTS] + [
        F.sum(f"{prefix}{p}_rows").alias(f"{p}_rows") for p in FACT_PARTS
    ]


def attribute_facts(
    facts: DataFrame,
    contracts: DataFrame,
    infra: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fact sums per (province_code, product_code), contract copies included.

    ``contracts`` are the active contract rows of the cycle, ``infra`` the
    month-end infrastructure load. The facts are reduced once per (contract,
    subscriber for leased-line rows, product); both attribution paths read
    that one aggregate, and the contract rows are reduced once per (contract,
    province) with their count, which multiplies the exact sums instead of
    copying rows.
    """
    leased_product = F.col("product_code") == rules.leased_line_product
    keyed = facts.groupBy(
        "contract_id",
        F.when(leased_product, F.col("sub_id")).alias("sub_id"),
        "product_code",
    ).agg(
        *_sums(),
        # The path flag is an aggregate output, not a grouping column, so the
        # filters below stay above the aggregate and both paths share one scan
        # of each fact table and one exchange.
        F.max(F.coalesce(leased_product, F.lit(False))).alias("_leased"),
    )
    latest = latest_per_key(infra, ["sub_id"], "sub_infrastructure_id", ["province"])
    rows = contract_copies(contracts, rules)
    per_contract = rows.groupBy("contract_id").agg(F.sum("copies").alias("copies"))

    def times(df: DataFrame, province: Column, product: Column) -> DataFrame:
        # decimal(27,7) x decimal(10,0) keeps all seven places of the sums.
        k = F.coalesce(F.col("copies"), F.lit(1))
        return df.select(
            province.alias("province_code"),
            product.alias("product_code"),
            *[(F.col(p).cast("decimal(27,7)") * k.cast("decimal(10,0)")).alias(p) for p in FACT_PARTS],
            *[(F.col(f"{p}_rows") * k).alias(f"{p}_rows") for p in FACT_PARTS],
        )

    leased = (
        keyed.where(F.col("_leased"))
        .join(latest.select("sub_id", "province"), "sub_id", "left")
        .groupBy("contract_id", "province")
        .agg(*_sums())
        .join(per_contract, "contract_id", "left")
    )
    leased = times(leased, F.col("province"), F.lit(rules.leased_line_product))

    others = keyed.where(~F.col("_leased")).join(rows, "contract_id", "left")
    others = times(
        others,
        F.when(F.col("product_code") == rules.channel_product, F.col("contract_province")),
        F.col("product_code"),
    )
    return leased.unionByName(others).groupBy(*KEYS).agg(*_sums())


def allocation_component(prepaid: DataFrame, reserve: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``money_allocate`` per (province_code, product_code), rounded per group."""
    return (
        allocation_groups(prepaid, reserve)
        .groupBy(
            F.col("province").alias("province_code"),
            classify_product("telecom_service_id", rules).alias("product_code"),
        )
        .agg(F.round(F.sum("money_allocate"), 0).alias("money_allocate"))
    )


def component_values(grouped: DataFrame) -> DataFrame:
    """Component measures of attributed fact sums, with their rounding.

    A component value is NULL for a group the component has no row in, so
    the component's own rows are those where its ``*_rows`` count is positive.
    """
    return grouped.select(
        *KEYS,
        F.when(F.col("usage_rows") > 0, F.round("usage", 0)).alias("money_arise"),
        F.when(F.col("promotion_rows") > 0, F.col("promotion")).alias("money_promotion"),
        F.when(F.col("adjustment_rows") > 0, F.round("adjustment", 0)).alias("money_adjustment"),
        "usage_rows",
        "promotion_rows",
        "adjustment_rows",
    )


class MonthlyInputs:
    """The loads a close reads: five fact loads, contracts and month-end infrastructure.

    With ``any_load``, charges, promotions and adjustments of the cycle count
    whichever load they came in.
    """

    def __init__(self, wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES, any_load: bool = False):
        self.any_load = any_load
        self.periods = Periods.of(as_of)
        self.rules = rules
        self.wh = wh
        p = self.periods.prev_month_start
        self.cycle = p
        self.date = self.periods.prev_month_start_date
        self.contracts = active_contracts(wh.load("collection_management", p), rules, cycle=p)
        self.infra = wh.load("sub_infrastructure", self.periods.prev_month_end)

    def fact(self, name: str) -> DataFrame:
        return self.wh.table(name) if self.any_load and name in CYCLE_FACTS else self.wh.load(name, self.cycle)

    def attributed(self, parts: Iterable[str] = FACT_PARTS) -> DataFrame:
        parts = set(parts)
        facts = fact_rows(
            self.cycle,
            usage=self.fact("sub_usage_charge_freeze") if "usage" in parts else None,
            promotion=self.fact("sub_promotion_detail") if "promotion" in parts else None,
            adjustment=self.fact("adjustment_detail") if "adjustment" in parts else None,
            rules=self.rules,
        )
        return component_values(attribute_facts(facts, self.contracts, self.infra, self.rules))

    def allocation(self) -> DataFrame:
        return allocation_component(
            self.fact("rp_allocate_prepaid"), self.fact("rp_allocate_reserve"), self.rules
        )


def _dated(df: DataFrame, date: dt.date, measures: Iterable[str]) -> DataFrame:
    return df.select(
        F.lit(date).alias("date"), *KEYS, *[report_money(F.col(m)).alias(m) for m in measures]
    )


def _component(inputs: MonthlyInputs, part: str, measure: str) -> DataFrame:
    rows = inputs.attributed([part]).where(F.col(f"{part}_rows") > 0)
    return _dated(rows, inputs.date, [measure])


def monthly_usage(wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _component(MonthlyInputs(wh, as_of, rules), "usage", "money_arise")


def monthly_promotion(wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _component(MonthlyInputs(wh, as_of, rules), "promotion", "money_promotion")


def monthly_adjustment(wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _component(MonthlyInputs(wh, as_of, rules), "adjustment", "money_adjustment")


def monthly_allocation(wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    inputs = MonthlyInputs(wh, as_of, rules)
    return _dated(inputs.allocation(), inputs.date, ["money_allocate"])


def close_components(facts: DataFrame, allocation: DataFrame) -> DataFrame:
    """Align the four components by key; a missing or NULL value counts 0.

    Each component already has one row per key, so stacking them and summing
    per key equals the chain of full outer joins on the keys, NULL keys
    included (which an equality join would leave on separate rows).
    """
    stacked = facts.select(*KEYS, "money_arise", "money_promotion", "money_adjustment").unionByName(
        allocation.select(*KEYS, "money_allocate"), allowMissingColumns=True
    )
    summed = stacked.groupBy(*KEYS).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in CLOSE_MEASURES]
    )
    return summed.withColumn(
        "revenue",
        F.col("money_arise") - F.col("money_promotion") + F.col("money_adjustment") + F.col("money_allocate"),
    )


def monthly_close(
    wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES, any_load: bool = False
) -> DataFrame:
    """The monthly close report for the month before ``as_of``."""
    inputs = MonthlyInputs(wh, as_of, rules, any_load)
    closed = close_components(inputs.attributed(), inputs.allocation())
    return _dated(closed, inputs.date, (*CLOSE_MEASURES, "revenue"))


def monthly_close_restated(
    wh: Warehouse, published: DataFrame, runs: Iterable[dt.date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Closes with the rows of their cycle that came in another month's load, beside the published revenue.

    ``published`` holds the closes of ``runs`` as they were reported. A key that
    only one of them has counts as 0 in the other.
    """
    measures = (*CLOSE_MEASURES, "revenue")
    nothing = F.lit(0).cast("decimal(31,7)")
    restated = reduce(DataFrame.unionByName, [monthly_close(wh, run, rules, any_load=True) for run in runs])
    both = restated.withColumn("published_revenue", nothing).unionByName(
        published.select("date", *KEYS, F.col("revenue").alias("published_revenue")).withColumns({m: nothing for m in measures})
    )
    summed = both.groupBy("date", *KEYS).agg(*(report_money(F.sum(m)).alias(m) for m in (*measures, "published_revenue")))
    return summed.withColumn("difference", report_money(F.col("revenue") - F.col("published_revenue")))


def _bill_facts(wh: Warehouse, cycle: str, rules: Rules) -> DataFrame:
    """Usage, promotion and adjustment rows of a cycle, each with one measure.

    Unlike the close, a statement counts non-numeral amounts as 0 and applies
    no contract copies.
    """
    parts = {
        "usage": (
            "sub_usage_charge_freeze",
            gross_up(charge_total("dom_charge", "ser_charge"), rules.gross_up),
        ),
        "promotion": ("sub_promotion_detail", gross_up(money_or_zero("amount"), rules.gross_up)),
        "adjustment": ("adjustment_detail", money_or_zero("amount")),
    }
    frames = []
    for part, (table, amount) in parts.items():
        values = {p: (amount if p == part else F.lit(0)).cast("decimal(25,7)") for p in FACT_PARTS}
        frames.append(
            wh.load(table, cycle)
            .where(F.col("bill_cycle") == cycle)
            .select("contract_id", "sub_id", *[c.alias(n) for n, c in values.items()])
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def _bill() -> list[Column]:
    return [
        report_money(F.sum("usage")).alias("usage"),
        report_money(F.sum("promotion")).alias("promotion"),
        report_money(F.sum("adjustment")).alias("adjustment"),
        report_money(F.sum("usage") - F.sum("promotion") + F.sum("adjustment")).alias("bill"),
    ]


def subscriber_monthly_bill(wh: Warehouse, cycle: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per-subscriber statement of a closed cycle, nothing rounded."""
    facts = _bill_facts(wh, cycle, rules)
    return facts.groupBy("sub_id").agg(*_bill())


def contract_monthly_bill(wh: Warehouse, cycle: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per-contract statement of a closed cycle with its distinct subscribers."""
    facts = _bill_facts(wh, cycle, rules)
    return facts.groupBy("contract_id").agg(
        F.countDistinct("sub_id").alias("subscribers"), *_bill()
    )


def allocation_merge_summary(wh: Warehouse, load: str) -> DataFrame:
    """Merged prepaid and reserve allocation per subscriber, province and service.

    ``pairs`` counts the (prepaid, reserve) pairs and lone rows behind each
    row and ``money_allocate`` their unrounded amount, with the close's
    merging rules (prepaid values win, reserve values fill NULLs). Computed
    without emitting the pairs.
    """
    groups = allocation_groups(wh.load("rp_allocate_prepaid", load), wh.load("rp_allocate_reserve", load))
    return groups.groupBy("sub_id", "province", "telecom_service_id").agg(
        F.sum("pairs").alias("pairs"), report_money(F.sum("money_allocate")).alias("money_allocate")
    )
