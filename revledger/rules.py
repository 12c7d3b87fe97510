"""Business rules shared by the reports, kept in one frozen value."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Service families, statuses and arithmetic constants of the reports.

    leased_line_services / channel_services: ``telecom_service_id`` values of
    the two reported service products; every other service is unreported.
    sale_code_prefixes: accounting-code prefixes of the sale allow-list.
    gross_up: factor applied to closed usage and promotions (VAT included).
    discount_step: a computed sale discount is rounded to a multiple of it.
    area_prefix_len: a contract's province is this many leading characters of
    its pay area code.
    """

    leased_line_services: tuple[str, ...] = ("5",)
    channel_services: tuple[str, ...] = ("11", "12", "29")
    leased_line_product: str = "01"
    channel_product: str = "02"
    active_status: str = "1"
    completed_sale_status: str = "3"
    sale_code_prefixes: tuple[str, ...] = ("41.", "43.", "47.", "52.", "58.")
    gross_up: Decimal = Decimal("1.1")
    discount_step: int = 2
    area_prefix_len: int = 4
    code_separator: str = ";"

    @property
    def reported_services(self) -> tuple[str, ...]:
        return self.leased_line_services + self.channel_services


DEFAULT_RULES = Rules()
