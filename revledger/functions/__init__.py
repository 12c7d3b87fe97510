"""Column expressions used by the reports. All are native Spark expressions."""

from revledger.functions.codes import area_prefix, code_list, has_prefix
from revledger.functions.money import (
    MONEY,
    REPORT_MONEY,
    charge_total,
    effective_discount,
    gross_up,
    is_numeral,
    money,
    money_or_zero,
    net_sale_amount,
    report_money,
    round_to_step,
)
from revledger.functions.periods import (
    Periods,
    date_from_key,
    is_date_key,
    key_of,
    with_periods,
)

__all__ = [
    "MONEY",
    "REPORT_MONEY",
    "Periods",
    "area_prefix",
    "charge_total",
    "code_list",
    "date_from_key",
    "effective_discount",
    "gross_up",
    "has_prefix",
    "is_date_key",
    "is_numeral",
    "key_of",
    "money",
    "money_or_zero",
    "net_sale_amount",
    "report_money",
    "round_to_step",
    "with_periods",
]
