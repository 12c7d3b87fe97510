"""Product and province attribution of charges.

A charge's product follows its service: leased line or private channel, else
none. Its province comes from the subscriber's latest infrastructure record
(leased line) or from the paying contract's area code (private channel).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.codes import area_prefix
from revledger.rules import DEFAULT_RULES, Rules

CONTRACT_COLUMNS = ("contract_id", "pay_area_code", "applied_cycle", "status", "input_time")


def active_contracts(
    contracts: DataFrame, rules: Rules = DEFAULT_RULES, cycle: str | None = None
) -> DataFrame:
    """Contract rows with status exactly active, optionally of one cycle.

    Duplicates are kept on purpose: every active row of a contract copies the
    charges joined to it.
    """
    cond = F.col("status") == rules.active_status
    if cycle is not None:
        cond = cond & (F.col("applied_cycle") == cycle)
    return contracts.select(*CONTRACT_COLUMNS).where(cond)


def classify_product(service: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Product code of a service id; NULL for services outside the reports."""
    service = F.col(service) if isinstance(service, str) else service
    return F.when(service.isin(*rules.leased_line_services), rules.leased_line_product).when(
        service.isin(*rules.channel_services), rules.channel_product
    )


def contract_copies(active: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``(contract_id, contract_province, copies)`` from active contract rows.

    ``copies`` counts the active rows of a contract that share a province.
    Joining a contract's charges to this and multiplying by ``copies`` equals
    joining them to every active row, without copying charge rows.
    """
    return active.groupBy(
        "contract_id",
        area_prefix("pay_area_code", rules.area_prefix_len).alias("contract_province"),
    ).agg(F.count(F.lit(1)).alias("copies"))
