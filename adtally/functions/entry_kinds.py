"""Entry kinds, read from the free-text description of a journal entry.

The ledger stores an entry's meaning only in its description, and the kinds
overlap, so each is an independent boolean column.  The tests compare the
description exactly as stored: case and blanks matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (flag, match mode, patterns).  Modes: prefix, equals, suffix, contains, regex.
# These description texts are the ledger's own vocabulary of entry kinds.
ENTRY_KIND_RULES: list[tuple[str, str, tuple[str, ...]]] = [
    ("is_settlement", "prefix", ("advertising.revenue_settlement",)),
    ("is_cap_credit", "equals", ("advertising.lifetime_cap_adjustment.credit_exclusion",)),
    ("is_cap_debit", "equals", ("advertising.lifetime_cap_adjustment.debit_exclusion",)),
    ("is_writeoff", "suffix", ("nightly.cash_overage", "monthly_promo_overage", "whole_dollar_correction")),
    ("is_transfer_in", "contains", ("Transferred from Organization",)),
    ("is_transfer_out", "contains", ("Transferred from Advertising::Flight",)),
    ("is_pretransfer_overage", "contains", ("pretransfer.cash_overage",)),
    ("is_pretransfer_spend", "regex", ("pretransfer.cash_spent",)),
    ("is_rounding", "contains", ("whole_dollar_correction",)),
]

FLAGS = [r[0] for r in ENTRY_KIND_RULES]

# Descriptions written by the correction jobs.
CAP_CREDIT_TEXT = "advertising.lifetime_cap_adjustment.credit_exclusion"
CAP_DEBIT_TEXT = "advertising.lifetime_cap_adjustment.debit_exclusion"
ROUNDING_TEXT = "advertising.whole_dollar_correction"


def _match(desc: Column, mode: str, pattern: str) -> Column:
    if mode == "prefix":
        return desc.startswith(pattern)
    if mode == "equals":
        return desc == pattern
    if mode == "suffix":
        return desc.endswith(pattern)
    if mode == "contains":
        return desc.contains(pattern)
    if mode == "regex":
        return desc.rlike(pattern)
    raise ValueError(f"unknown match mode {mode}")


def kind_flags(desc: Column, rules=ENTRY_KIND_RULES) -> list[Column]:
    """One boolean column per rule, FALSE for a NULL description."""
    out = []
    for flag, mode, patterns in rules:
        test = None
        for p in patterns:
            t = _match(desc, mode, p)
            test = t if test is None else (test | t)
        out.append(F.coalesce(test, F.lit(False)).alias(flag))
    return out
