"""Ledger reports over the double-entry journal.

``ledger_postings`` flattens journal lines with their account owner and the
entry-kind flags once; every other report here is an aggregate of it.  Each
aggregate groups journal lines by account (or owner) first, so the heavy
side is reduced map-side before any join, and a hot flight never lands in
one task as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.entry_kinds import kind_flags
from ..functions.money import (CENTS_SUM, DOLLAR_SUM, cents_sum, dollars_sum, dollars_to_cents, signed_amount,
                               trunc_cents, whole_dollars)

OWNER_TYPES = ("flight", "organization")
FUNDS = ("cash", "promo")


def ledger_postings(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per journal line whose account exists, with owner, fund and kind flags."""
    acc = accounts.select("account_id", "owner_type", "owner_id", "fund")
    j = lines.join(acc, "account_id", "inner")
    return j.select("line_id", "entry_id", "account_id", "owner_type", "owner_id", "fund", "side", "amount",
                    "description", "entry_date", "created_at", *kind_flags(F.col("description")))


def monthly_writeoffs(postings: DataFrame) -> DataFrame:
    """Write-off credits on flight accounts per business (year, month, flight)."""
    p = postings.where((F.col("side") == "credit") & F.col("is_writeoff") & (F.col("owner_type") == "flight"))
    return (p.groupBy(F.year("entry_date").alias("year"), F.month("entry_date").alias("month"),
                      F.col("owner_id").alias("flight_id"))
             .agg(cents_sum(F.col("amount")).cast(CENTS_SUM).alias("writeoff_cents")))


def flight_statement(postings: DataFrame, flights: DataFrame, campaigns: DataFrame,
                     campaign_external_id: int) -> DataFrame:
    """Every ledger line on the flights of one campaign, newest first."""
    camp = campaigns.where(F.col("external_id") == F.lit(campaign_external_id)).select("campaign_id")
    fl = flights.join(camp, "campaign_id", "left_semi").select("flight_id")
    p = postings.where(F.col("owner_type") == "flight").withColumnRenamed("owner_id", "flight_id")
    return (p.join(fl, "flight_id", "left_semi")
             .select("flight_id", "amount", "side", "fund", "description", "entry_date", "created_at", "line_id")
             .orderBy(F.col("created_at").desc()))


def _in_dates(c, from_date, to_date):
    cond = F.lit(True)
    if from_date is not None:
        cond = cond & (c >= F.lit(from_date).cast("date"))
    if to_date is not None:
        cond = cond & (c <= F.lit(to_date).cast("date"))
    return cond


def account_totals(postings: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Credits minus debits per account, on business dates in [from_date, to_date]."""
    p = postings.where(_in_dates(F.col("entry_date"), from_date, to_date))
    return p.groupBy("account_id").agg(cents_sum(signed_amount(F.col("side"), F.col("amount"))).alias("balance"))


def _server_signed() -> Column:
    """A flight line's effect on the server-side budget: cap lines and settlements do not count."""
    credit = F.col("side") == "credit"
    debit = F.col("side") == "debit"
    return (F.when(credit & ~F.col("is_cap_credit"), F.col("amount"))
             .when(debit & ~F.col("is_settlement") & ~F.col("is_cap_debit"), -F.col("amount")))


def account_sums(postings: DataFrame) -> DataFrame:
    """Per account, in one pass: the all-time balance and the server-basis budget sum.

    Both are plain sums, so the sums of a journal plus a batch of new lines
    are the journal's sums plus the batch's (``add_account_sums``); a job that
    checks a correction batch never re-reads the journal for the after view.
    """
    return postings.groupBy("account_id").agg(
        cents_sum(signed_amount(F.col("side"), F.col("amount"))).alias("balance"),
        cents_sum(_server_signed()).alias("server_sum"))


def add_account_sums(*sums: DataFrame) -> DataFrame:
    """Per-account sums of several line sets added together."""
    u = sums[0]
    for other in sums[1:]:
        u = u.unionByName(other)
    return u.groupBy("account_id").agg(cents_sum(F.col("balance")).alias("balance"),
                                       cents_sum(F.col("server_sum")).alias("server_sum"))


def account_balances(postings: DataFrame | None, accounts: DataFrame, flights: DataFrame,
                     from_date=None, to_date=None, totals: DataFrame | None = None) -> DataFrame:
    """Ledger and available cash / promo balance of every flight and organization.

    Balance: credits minus debits of the owner's account lines in range, 0 with
    no lines, NULL without an account of that fund.  Available: the balance
    less the flight's unsettled spend, truncated toward zero.  ``totals``
    (account_id, balance) may be given instead of postings, all time.
    """
    if totals is None:
        totals = account_totals(postings, from_date, to_date)
    else:
        totals = totals.select("account_id", "balance")
    acc = accounts.where(F.col("owner_type").isin(*OWNER_TYPES) & F.col("fund").isin(*FUNDS)) \
                  .select("account_id", "owner_type", "owner_id", "fund")
    per_acc = acc.join(totals, "account_id", "left").withColumn("balance", F.coalesce("balance", F.lit(0)))
    owners = per_acc.groupBy("owner_type", "owner_id").agg(
        cents_sum(F.when(F.col("fund") == "cash", F.col("balance"))).alias("cash_balance"),
        cents_sum(F.when(F.col("fund") == "promo", F.col("balance"))).alias("promo_balance"))
    uns = flights.select(F.lit("flight").alias("owner_type"), F.col("flight_id").alias("owner_id"),
                         F.coalesce("unsettled_cash", F.lit(0)).alias("_uc"),
                         F.coalesce("unsettled_promo", F.lit(0)).alias("_up"))
    j = owners.join(uns, ["owner_type", "owner_id"], "left")
    return j.select(
        "owner_type", "owner_id",
        F.col("cash_balance").cast(CENTS_SUM).alias("cash_balance"),
        F.col("promo_balance").cast(CENTS_SUM).alias("promo_balance"),
        trunc_cents(F.col("cash_balance") - F.coalesce("_uc", F.lit(0))).alias("available_cash"),
        trunc_cents(F.col("promo_balance") - F.coalesce("_up", F.lit(0))).alias("available_promo"))


def flight_revenue(deltas: DataFrame, flights: DataFrame, start=None, end=None) -> DataFrame:
    """Accrued revenue in cents per flight over all time or [start, end)."""
    d = deltas
    if start is not None:
        d = d.where(F.col("created_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        d = d.where(F.col("created_at") < F.lit(end).cast("timestamp_ntz"))
    agg = d.groupBy("flight_id").agg(dollars_sum(F.col("revenue")).alias("_dollars"))
    j = flights.select("flight_id").join(agg, "flight_id", "left")
    return j.select("flight_id",
                    F.coalesce(dollars_to_cents(F.col("_dollars")), F.lit(0).cast(DOLLAR_SUM))
                    .cast(DOLLAR_SUM).alias("revenue_cents"))


def active_flights(deltas: DataFrame, since) -> DataFrame:
    """Flights whose delta revenue created since a time sums above zero."""
    d = deltas.where(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
    return (d.groupBy("flight_id").agg(dollars_sum(F.col("revenue")).cast(DOLLAR_SUM).alias("revenue_dollars"))
             .where(F.col("revenue_dollars") > 0))


def adjusted_budget(postings: DataFrame | None, accounts: DataFrame, flights: DataFrame,
                    basis: str = "server", before=None, sums: DataFrame | None = None) -> DataFrame:
    """Budget per flight and fund as the corrector (``corrected``) or ad server (``server``) sees it.

    corrected: credits that are not pre-transfer overage minus debits that are
    not settlements, both created strictly before ``before``.
    server: credits that are not cap credits minus debits that are neither
    settlements nor cap debits, all time.  ``sums`` (``account_sums``) may be
    given instead of postings for the server basis.
    """
    credit = F.col("side") == "credit"
    debit = F.col("side") == "debit"
    if basis == "corrected":
        if before is None:
            raise ValueError("basis 'corrected' needs a 'before' cut-off")
        p = postings.where((F.col("owner_type") == "flight") & F.col("fund").isin(*FUNDS))
        p = p.where(F.col("created_at") < F.lit(before).cast("timestamp_ntz"))
        signed = (F.when(credit & ~F.col("is_pretransfer_overage"), F.col("amount"))
                   .when(debit & ~F.col("is_settlement"), -F.col("amount")))
        per_acc = p.groupBy("account_id").agg(cents_sum(signed).alias("_b"))
    elif basis == "server":
        if sums is not None:
            per_acc = sums.select("account_id", F.col("server_sum").alias("_b"))
        else:
            p = postings.where((F.col("owner_type") == "flight") & F.col("fund").isin(*FUNDS))
            per_acc = p.groupBy("account_id").agg(cents_sum(_server_signed()).alias("_b"))
    else:
        raise ValueError(f"unknown basis {basis!r}")
    acc = accounts.where((F.col("owner_type") == "flight") & F.col("fund").isin(*FUNDS)) \
                  .select("account_id", F.col("owner_id").alias("flight_id"), "fund")
    acc_b = acc.join(per_acc, "account_id", "left").groupBy("flight_id", "fund").agg(cents_sum(F.col("_b")).alias("_b"))
    funds = F.explode(F.array(*[F.lit(f) for f in FUNDS])).alias("fund")
    grid = flights.select("flight_id", funds)
    return (grid.join(acc_b, ["flight_id", "fund"], "left")
                .select("flight_id", "fund", F.coalesce("_b", F.lit(0)).cast(CENTS_SUM).alias("budget_cents")))


def flight_entities(flights: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Flight with its campaign's region and organization (NULL if the campaign is missing)."""
    c = campaigns.select("campaign_id", "org_id", "region_id", F.col("external_id").alias("campaign_external_id"))
    return flights.join(c, "campaign_id", "left")


def _owner(balances: DataFrame, owner_type: str, id_name: str) -> DataFrame:
    return (balances.where(F.col("owner_type") == owner_type)
                    .select(F.col("owner_id").alias(id_name), "cash_balance", "promo_balance",
                            "available_cash", "available_promo"))


def campaign_balance_report(campaigns: DataFrame, flights: DataFrame, balances: DataFrame,
                            region_ids: list[int]) -> DataFrame:
    """Available cash and promo per campaign in the regions, whole dollars and cents."""
    c = campaigns.where(F.col("region_id").isin(*region_ids)).select("campaign_id", "region_id", "org_id")
    fb = flights.select("flight_id", "campaign_id").join(_owner(balances, "flight", "flight_id"), "flight_id", "left")
    j = c.join(fb, "campaign_id", "left")
    return j.select("region_id", "org_id", "campaign_id",
                    whole_dollars(F.col("available_cash")).alias("cash_dollars"),
                    whole_dollars(F.col("available_promo")).alias("promo_dollars"),
                    F.col("available_cash").alias("cash_cents"), F.col("available_promo").alias("promo_cents"))


def org_balance_report(campaigns: DataFrame, balances: DataFrame, organizations: DataFrame | None,
                       region_ids: list[int]) -> DataFrame:
    """Organizations owning a campaign in the regions, once each, with their own balances."""
    orgs = campaigns.where(F.col("region_id").isin(*region_ids)).select("org_id").distinct()
    if organizations is not None:
        orgs = orgs.join(organizations.select("org_id"), "org_id", "left_semi")
    j = orgs.join(_owner(balances, "organization", "org_id"), "org_id", "left")
    return j.select("org_id",
                    whole_dollars(F.col("available_cash")).alias("cash_dollars"),
                    whole_dollars(F.col("available_promo")).alias("promo_dollars"),
                    F.col("available_cash").alias("cash_cents"), F.col("available_promo").alias("promo_cents"))


def auto_transfer_campaigns(campaigns: DataFrame, organizations: DataFrame, as_of,
                            unexpired: bool = False) -> DataFrame:
    """Active, started, auto-funded campaigns with their organization, ordered by organization.

    By default a campaign with an end date after ``as_of`` is left out and one
    that has already ended is kept; ``unexpired=True`` flips that test.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    end_ok = (F.col("end_date") > t) if unexpired else (F.col("end_date") <= t)
    c = campaigns.where(F.col("active").eqNullSafe(True) & F.col("auto_transfer_enabled").eqNullSafe(True)
                        & (F.col("start_date") <= t) & (F.col("end_date").isNull() | end_ok))
    o = organizations.select("org_id", F.col("name").alias("org_name"), "crm_id")
    return (c.join(o, "org_id", "inner")
             .select("org_id", "org_name", "crm_id", "campaign_id", F.col("name").alias("campaign_name"),
                     F.col("external_id").alias("campaign_external_id"), "listing_id", "auto_transfer_amount")
             .orderBy("org_id"))


def as_date(v) -> dt.date:
    """Accept a date, datetime or ISO text."""
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v)[:10])
