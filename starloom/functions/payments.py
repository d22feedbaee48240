"""Payment types and installments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, greatest, lit, try_element_at

from starloom.functions.text import label

NOT_DEFINED = "not_defined"

# Canonical warehouse payment types and their aliases in the source data.
PAYMENT_TYPES = ("credit_card", "debit_card", "voucher", "ticket", NOT_DEFINED)
PAYMENT_SYNONYMS = {"boleto": "ticket"}


def payment_type(raw: Column) -> Column:
    """Map a raw value to one of ``PAYMENT_TYPES``, defaulting to ``not_defined``."""
    canonical_types = {name: name for name in PAYMENT_TYPES} | PAYMENT_SYNONYMS
    type_map = create_map(
        *[lit(text) for pair in canonical_types.items() for text in pair]
    )
    return coalesce(try_element_at(type_map, label(raw)), lit(NOT_DEFINED))


def installment_count(installments: Column | str) -> Column:
    """Return the number of installments, replacing null and negative values with 0."""
    return greatest(installments, lit(0))
