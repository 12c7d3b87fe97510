"""Reusable DataFrame operators the reports are composed of."""

from revledger.operators.attribution import (
    active_contracts,
    classify_product,
    contract_copies,
)
from revledger.operators.catalog import code_map, code_conflicts
from revledger.operators.latest import latest_per_key
from revledger.operators.allocation import allocation_groups

__all__ = [
    "active_contracts",
    "allocation_groups",
    "classify_product",
    "code_conflicts",
    "code_map",
    "contract_copies",
    "latest_per_key",
]
