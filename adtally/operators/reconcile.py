"""Reconciliation of the ledger against the ad server's view of each flight.

The as-of reports (running drift, settled against accrued) put ledger lines
and revenue deltas on one timeline per flight and take cumulative totals with
RANGE semantics (``functions.cumulative``), instead of one correlated lookup
per row.  Point-in-time reports join per-flight aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cumulative import running_totals
from ..functions.money import (CENTS_ACC, CENTS_SUM, DOLLAR_SUM, cents_sum, dollars_sum,
                               dollars_to_cents, trunc_cents)
from .ledger import account_balances, adjusted_budget, flight_entities

def _null_cents():
    return F.lit(None).cast("decimal(20,10)")


def _null_dollars():
    return F.lit(None).cast("decimal(18,6)")


def _flight_lines(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("owner_type") == "flight").withColumnRenamed("owner_id", "flight_id")


def _drift_timeline(postings: DataFrame, deltas: DataFrame, bucket: str) -> DataFrame:
    """Every positive delta of flights with cap lines, with the ledger totals created at or before it.

    Ledger and server differ by cap lines only, so no other flight can drift.
    C, T, N, X, Y: credits, debits, debits that are no settlements, cap credits
    and cap debits; R: revenue in cents; cap_lines counts the cap lines.
    """
    credit = F.col("side") == "credit"
    debit = F.col("side") == "debit"
    amt = F.col("amount")
    cap_line = (credit & F.col("is_cap_credit")) | (debit & F.col("is_cap_debit"))
    capped = _flight_lines(postings).where(cap_line).select("flight_id").distinct()
    lines = _flight_lines(postings).join(capped, "flight_id", "left_semi").select(
        "flight_id", "created_at", F.lit(False).alias("_is_delta"), _null_dollars().alias("revenue"),
        F.when(credit, amt).alias("c"), F.when(debit, amt).alias("t"),
        F.when(debit & ~F.col("is_settlement"), amt).alias("n"),
        F.when(credit & F.col("is_cap_credit"), amt).alias("x"),
        F.when(debit & F.col("is_cap_debit"), amt).alias("y"),
        _null_dollars().alias("r"), F.when(cap_line, F.lit(1).cast("long")).alias("k"))
    pos = deltas.where(F.col("revenue") > 0).join(capped, "flight_id", "left_semi").select(
        "flight_id", "created_at", F.lit(True).alias("_is_delta"), "revenue",
        *[_null_cents().alias(k) for k in ("c", "t", "n", "x", "y")], F.col("revenue").alias("r"),
        F.lit(None).cast("long").alias("k"))
    tl = running_totals(lines.unionByName(pos), ["flight_id"], "created_at",
                        ["c", "t", "n", "x", "y", "r", "k"], inclusive=True, bucket=bucket)
    z = F.lit(0).cast(CENTS_ACC)
    return tl.where("_is_delta").select(
        "flight_id", "created_at", "revenue",
        F.col("c_le").alias("C"), F.coalesce("t_le", z).alias("T"), F.coalesce("n_le", z).alias("N"),
        F.coalesce("x_le", z).alias("X"), F.coalesce("y_le", z).alias("Y"),
        dollars_to_cents(F.col("r_le")).alias("R"), F.coalesce("k_le", F.lit(0)).alias("cap_lines"))


def running_balance_drift(postings: DataFrame, deltas: DataFrame, bucket: str = "hour") -> DataFrame:
    """At each positive delta, running ledger and server balances of its flight, where they differ.

    Totals cover the flight's ledger lines and positive deltas created at or
    before the delta (ties included).  ledger = C - N - R; budget =
    (C - X) - (N - Y); server = budget - R; diff = ledger - server.
    """
    d = _drift_timeline(postings, deltas, bucket)
    d = d.where(F.col("C").isNotNull() & (F.col("X") != F.col("Y")))
    ledger = F.col("C") - F.col("N") - F.col("R")
    budget = (F.col("C") - F.col("X")) - (F.col("N") - F.col("Y"))
    server = budget - F.col("R")
    return d.select(
        "flight_id", "created_at", "revenue",
        F.col("C").cast(CENTS_SUM).alias("credits"), F.col("T").cast(CENTS_SUM).alias("debits"),
        F.col("N").cast(CENTS_SUM).alias("non_settlement_debits"),
        F.col("X").cast(CENTS_SUM).alias("cap_credits"), F.col("Y").cast(CENTS_SUM).alias("cap_debits"),
        F.col("R").cast(DOLLAR_SUM).alias("revenue_cents"),
        ledger.cast(CENTS_SUM).alias("ledger_balance"), budget.cast(CENTS_SUM).alias("budget"),
        server.cast(CENTS_SUM).alias("server_balance"), (ledger - server).cast(CENTS_SUM).alias("diff"))


def balance_drift_episodes(postings: DataFrame, deltas: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each spell in which ledger and server disagree on a flight in one direction: start, end and peak.

    A spell covers consecutive moments at which the flight earned revenue.
    Between two cap lines the difference stays the same, so moments are first
    summed up per cap line; only these few rows are put in order per flight,
    never a busy flight's moments.  ``ended_at`` is the first moment after the
    spell, NULL while the disagreement lasts.
    """
    d = _drift_timeline(postings, deltas, bucket).where(F.col("C").isNotNull())
    steady = (d.select("flight_id", "cap_lines", "created_at", (F.col("X") - F.col("Y")).alias("diff")).distinct()
              .groupBy("flight_id", "cap_lines").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"),
                                                     F.count(F.lit(1)).alias("moments"), F.first("diff").alias("diff")))
    in_order = Window.partitionBy("flight_id").orderBy("cap_lines")
    sign = F.signum("diff")
    s = steady.select("*", sign.alias("sign"), F.lead("first").over(in_order).alias("next"),
                      (~sign.eqNullSafe(F.lag(sign).over(in_order))).cast("int").alias("_turn"))
    s = s.withColumn("spell", F.sum("_turn").over(in_order)).where(F.col("sign") != 0)
    return s.groupBy("flight_id", "spell").agg(
        F.min("first").alias("started_at"), F.max("last").alias("last_seen_at"), F.max_by("next", "cap_lines").alias("ended_at"),
        F.sum("moments").alias("moments"), F.max_by("diff", F.abs("diff")).cast(CENTS_SUM).alias("peak_diff"),
        F.max_by("diff", "cap_lines").cast(CENTS_SUM).alias("last_diff")).drop("spell")


def settled_vs_accrued(postings: DataFrame, deltas: DataFrame, bucket: str = "hour") -> DataFrame:
    """At each settlement debit: settled so far (<= t) against positive revenue accrued strictly before t."""
    settle = _flight_lines(postings).where((F.col("side") == "debit") & F.col("is_settlement")).select(
        "flight_id", "created_at", "line_id", F.col("amount").alias("s"), _null_dollars().alias("r"))
    pos = deltas.where(F.col("revenue") > 0).select(
        "flight_id", "created_at", F.lit(None).cast("long").alias("line_id"), _null_cents().alias("s"),
        F.col("revenue").alias("r"))
    tl = running_totals(settle.unionByName(pos), ["flight_id"], "created_at", ["s"], inclusive=True,
                        strict_values=["r"], bucket=bucket)
    out = tl.where(F.col("line_id").isNotNull())
    accrued = dollars_to_cents(F.col("r_lt"))
    return out.select(
        "flight_id", "line_id", "created_at",
        F.col("s_le").cast(CENTS_SUM).alias("settled_cents"),
        accrued.cast(DOLLAR_SUM).alias("accrued_cents"),
        (F.col("s_le") - accrued).cast(CENTS_SUM).alias("difference"))


def balance_snapshot(flights: DataFrame, campaigns: DataFrame, balances: DataFrame,
                     revenue: DataFrame) -> DataFrame:
    """Per flight: owners, accrued revenue, ledger flight balance and server balance under the cap."""
    fb = balances.where(F.col("owner_type") == "flight").select(
        F.col("owner_id").alias("flight_id"),
        (F.coalesce("available_cash", F.lit(0)) + F.coalesce("available_promo", F.lit(0))).alias("flight_balance"))
    e = flight_entities(flights, campaigns).select("flight_id", "campaign_id", "org_id", "external_id",
                                                   "lifetime_cap")
    j = e.join(revenue, "flight_id", "left").join(fb, "flight_id", "left")
    rev = F.coalesce(F.col("revenue_cents").cast("decimal(32,6)"), F.lit(0))
    return j.select("flight_id", "campaign_id", "org_id", "external_id", "lifetime_cap",
                    rev.cast(DOLLAR_SUM).alias("revenue_cents"),
                    F.coalesce("flight_balance", F.lit(0)).cast("long").alias("flight_balance"),
                    (F.col("lifetime_cap").cast("decimal(20,0)") - rev).cast(DOLLAR_SUM).alias("server_balance"))


def balance_discrepancy(flights: DataFrame, postings: DataFrame, balances: DataFrame, revenue: DataFrame,
                        incident_date) -> DataFrame:
    """Remaining server budget against available cash plus one day's pre-transfer spend."""
    day = F.lit(incident_date).cast("date")
    add = (_flight_lines(postings)
           .where((F.col("fund") == "cash") & (F.col("side") == "debit") & F.col("is_pretransfer_spend")
                  & (F.col("entry_date") == day))
           .groupBy("flight_id").agg(cents_sum(F.col("amount")).alias("_add")))
    cash = balances.where(F.col("owner_type") == "flight").select(F.col("owner_id").alias("flight_id"),
                                                                  "available_cash")
    j = (flights.select("flight_id", "lifetime_cap").join(revenue, "flight_id", "left")
         .join(add, "flight_id", "left").join(cash, "flight_id", "left"))
    rev = trunc_cents(F.coalesce("revenue_cents", F.lit(0)))
    add_back = F.coalesce(trunc_cents(F.col("_add")), F.lit(0).cast("long"))
    avail = F.coalesce("available_cash", F.lit(0).cast("long"))
    remaining = F.col("lifetime_cap") - rev
    return j.select("flight_id", "lifetime_cap", rev.alias("revenue_cents"), remaining.alias("remaining"),
                    avail.alias("available_cash"), add_back.alias("add_back"),
                    (remaining - (avail + add_back)).alias("discrepancy"))


def expected_vs_actual_cap(flights: DataFrame, postings: DataFrame) -> DataFrame:
    """Lifetime cap implied by the cash account's transfers, beside the stored cap and revenue."""
    p = _flight_lines(postings).where(F.col("fund") == "cash")
    credit_in = (F.col("side") == "credit") & (F.col("is_transfer_in") | F.col("is_pretransfer_overage")
                                                | F.col("is_rounding"))
    debit_out = (F.col("side") == "debit") & F.col("is_transfer_out")
    agg = p.groupBy("flight_id").agg(cents_sum(F.when(credit_in, F.col("amount"))).alias("_in"),
                                     cents_sum(F.when(debit_out, F.col("amount"))).alias("_out"))
    j = flights.select("flight_id", "lifetime_cap", "stored_revenue").join(agg, "flight_id", "left")
    zero = F.lit(0).cast("long")
    expected = F.coalesce(trunc_cents(F.col("_in")), zero) - F.coalesce(trunc_cents(F.col("_out")), zero)
    return j.select("flight_id", expected.alias("expected_cap"), "lifetime_cap", "stored_revenue")


def report_cutoff(as_of) -> dt.datetime:
    """Start of the day before a report's date."""
    return dt.datetime.combine(dt.date.fromisoformat(str(as_of)[:10]) - dt.timedelta(days=1), dt.time())


def corrected_campaign_balance(flights: DataFrame, campaigns: DataFrame, postings: DataFrame,
                               accounts: DataFrame, balances: DataFrame, reported: DataFrame,
                               as_of) -> DataFrame:
    """Corrected budget minus the ad server's reported revenue per campaign, beside ledger balances.

    The corrected budget (``adjusted_budget`` on the ``corrected`` basis) counts
    lines created before the cut-off, the start of the day before ``as_of``; the
    cut-off balances include that day's business date.  ``reported`` holds
    (campaign_external_id, reported_cents) up to the cut-off.  corrected = max(0, budget -
    reported), NULL when the campaign is not in the report.  The ledger total
    adds the cut-off cash balance to the current promo balance.
    """
    cutoff = report_cutoff(as_of)
    budget = adjusted_budget(postings, accounts, flights, "corrected", cutoff) \
        .groupBy("flight_id").pivot("fund", ["cash", "promo"]).agg(F.first("budget_cents"))
    cut_bal = account_balances(postings, accounts, flights, to_date=cutoff.date()) \
        .where(F.col("owner_type") == "flight") \
        .select(F.col("owner_id").alias("flight_id"), F.col("available_cash").alias("cutoff_cash"),
                F.col("available_promo").alias("cutoff_promo"))
    now_bal = balances.where(F.col("owner_type") == "flight").select(
        F.col("owner_id").alias("flight_id"), F.col("available_promo").alias("current_promo"))
    e = flight_entities(flights, campaigns).select("campaign_id", "campaign_external_id", "flight_id")
    j = (e.join(budget, "flight_id", "left").join(reported, "campaign_external_id", "left")
          .join(cut_bal, "flight_id", "left").join(now_bal, "flight_id", "left"))
    total_budget = (F.coalesce("cash", F.lit(0)) + F.coalesce("promo", F.lit(0))).cast(CENTS_ACC)
    corrected = F.when(F.col("reported_cents").isNotNull(),
                       F.greatest(total_budget - F.col("reported_cents"), F.lit(0).cast(CENTS_ACC)))
    return j.select(
        "campaign_id", "campaign_external_id", "flight_id",
        total_budget.cast(CENTS_SUM).alias("corrected_budget"), F.col("reported_cents"),
        corrected.cast(CENTS_SUM).alias("corrected_balance"),
        "cutoff_cash", "cutoff_promo", "current_promo",
        (F.col("cutoff_cash") + F.col("current_promo")).alias("ledger_total"))


def month_starts(months: list) -> list[dt.date]:
    """Normalise a list of month starts (dates, datetimes or ISO text), sorted."""
    out = sorted({dt.date.fromisoformat(str(m)[:10]) for m in months})
    for m in out:
        if m.day != 1:
            raise ValueError(f"{m} is not a month start")
    return out


def _months_array(months: list[dt.date]):
    return F.array(*[F.lit(m) for m in months])


def overage_core(flights: DataFrame, postings: DataFrame, deltas: DataFrame, months: list,
                 exact_spend: bool = False, opening_exclusive: bool = False) -> DataFrame:
    """Opening balance, budget, spend and overage per (flight, month start), with the budget's parts.

    Months are half-open.  Ledger terms use business date, spend creation time.
    opening = trunc(cash) + trunc(promo) over lines up to the month start
    (inclusive unless ``opening_exclusive``); budget = opening + trunc(cash
    transfers in) - trunc(cash transfers out) within the month; spend =
    trunc(delta dollars in the month) * 100 (``exact_spend`` keeps the cents);
    overage = max(0, spend - budget).  Months are a short parameter list, so
    each daily total is exploded into the months it counts for: no join
    against the month list is needed.
    """
    ms = month_starts(months)
    arr = _months_array(ms)
    fl = _flight_lines(postings).where(F.col("fund").isin("cash", "promo"))
    signed = F.when(F.col("side") == "credit", F.col("amount")).otherwise(-F.col("amount"))
    daily = fl.groupBy("flight_id", "fund", "entry_date").agg(cents_sum(signed).alias("_b"))
    if opening_exclusive:
        later = F.filter(arr, lambda m: m > F.col("entry_date"))
    else:
        later = F.filter(arr, lambda m: m >= F.col("entry_date"))
    opening_parts = (daily.select("flight_id", "fund", "_b", F.explode(later).alias("month"))
                     .groupBy("flight_id", "month")
                     .agg(cents_sum(F.when(F.col("fund") == "cash", F.col("_b"))).alias("_oc"),
                          cents_sum(F.when(F.col("fund") == "promo", F.col("_b"))).alias("_op")))
    tin = (F.col("side") == "credit") & F.col("is_transfer_in") & (F.col("fund") == "cash")
    tout = (F.col("side") == "debit") & F.col("is_transfer_out") & (F.col("fund") == "cash")
    tmonth = F.trunc("entry_date", "month")
    transfers = (fl.where((tin | tout) & tmonth.isin(*ms))
                 .groupBy("flight_id", tmonth.alias("month"))
                 .agg(cents_sum(F.when(tin, F.col("amount"))).alias("_tin"),
                      cents_sum(F.when(tout, F.col("amount"))).alias("_tout")))
    smonth = F.trunc(F.to_date("created_at"), "month")
    # The plain range reaches the scan; the list of months then drops what lies between them.
    start, end = F.lit(min(ms)), F.add_months(F.lit(max(ms)), 1)
    within = (F.col("created_at") >= start.cast("timestamp_ntz")) & (F.col("created_at") < end.cast("timestamp_ntz"))
    spend = (deltas.where(within & smonth.isin(*ms)).groupBy("flight_id", smonth.alias("month"))
             .agg(dollars_sum(F.col("revenue")).alias("_sp")))
    grid = flights.select("flight_id", F.explode(arr).alias("month"))
    j = (grid.join(opening_parts, ["flight_id", "month"], "left")
             .join(transfers, ["flight_id", "month"], "left")
             .join(spend, ["flight_id", "month"], "left"))
    zero = F.lit(0).cast("long")
    cash, promo, added, removed = (F.coalesce(trunc_cents(F.col(c)), zero) for c in ("_oc", "_op", "_tin", "_tout"))
    opening = cash + promo
    budget = opening + added - removed
    if exact_spend:
        sp = F.coalesce(trunc_cents(dollars_to_cents(F.col("_sp"))), zero)
    else:
        sp = F.coalesce(trunc_cents(F.col("_sp")), zero) * 100
    return j.select("flight_id", "month", opening.alias("opening"), budget.alias("budget"), sp.alias("spend"),
                    F.greatest(sp - budget, zero).alias("overage"), cash.alias("cash_opening"),
                    promo.alias("promo_opening"), added.alias("added"), removed.alias("removed"))


def monthly_overage(organizations: DataFrame, campaigns: DataFrame, flights: DataFrame, postings: DataFrame,
                    deltas: DataFrame, months: list, region_ids: list[int], exact_spend: bool = False,
                    opening_exclusive: bool = False) -> DataFrame:
    """Spend above budget per flight and month for organizations in any target region, zeros included."""
    target = F.array(*[F.lit(int(r)) for r in region_ids]).cast("array<int>")
    orgs = (organizations.where(F.arrays_overlap(F.col("region_ids"), target))
            .select("org_id", F.array_sort(F.col("region_ids")).alias("regions")))
    fl = flight_entities(flights, campaigns).join(orgs, "org_id", "inner").select("flight_id", "org_id", "regions")
    core = overage_core(fl.select("flight_id"), postings, deltas, months, exact_spend, opening_exclusive)
    return (core.join(fl, "flight_id", "inner")
                .select("org_id", "regions", "flight_id", "month", "opening", "budget", "spend", "overage"))


def overage_vs_reported(flights: DataFrame, postings: DataFrame, deltas: DataFrame, reported: DataFrame,
                        month) -> DataFrame:
    """One month's overage components for every flight beside the spend the ad server reported.

    ``reported`` holds (external_id, reported_spend) in cents; a flight
    missing from it reported 0.
    """
    core = overage_core(flights.select("flight_id"), postings, deltas, [month])
    f = flights.select("flight_id", "external_id")
    j = core.join(f, "flight_id", "inner").join(reported, "external_id", "left")
    rep = F.coalesce(F.col("reported_spend"), F.lit(0).cast("long"))
    return j.select("flight_id", "external_id", "month", "opening", "budget", "spend", "overage",
                    rep.alias("reported_spend"), (F.col("spend") - rep).alias("spend_difference"))


def reported_campaign_revenue(revenue_daily: DataFrame, before) -> DataFrame:
    """Revenue of the days before a date that the ad server reports per campaign, in whole cents (truncated)."""
    return (revenue_daily.where(F.col("date_key") < str(before)[:10]).groupBy(F.col("campaign_id").try_cast("long").alias("campaign_external_id"))
                         .agg(F.sum(F.col("revenue").cast("decimal(30,12)")).alias("_d"))
                         .where(F.col("campaign_external_id").isNotNull())
                         .select("campaign_external_id",
                                 (F.col("_d") * 100).cast("long").cast("decimal(38,10)").alias("reported_cents")))


def reported_flight_spend(revenue_daily: DataFrame, month) -> DataFrame:
    """Spend the ad server reports per flight for one month, in whole cents, keyed by external id."""
    m = dt.date.fromisoformat(str(month)[:10])
    r = revenue_daily.where(F.trunc(F.to_date("date_key"), "month") == F.lit(m))
    return (r.groupBy(F.col("flight_id").try_cast("long").alias("external_id"))
             .agg(F.sum(F.col("revenue").cast("decimal(30,12)")).alias("_d"))
             .where(F.col("external_id").isNotNull())
             .select("external_id", (F.col("_d") * 100).cast("long").alias("reported_spend")))


def overage_report(flights: DataFrame, campaigns: DataFrame, postings: DataFrame, deltas: DataFrame,
                   reported: DataFrame, months: list) -> DataFrame:
    """Monthly overage of every flight with all its parts, beside the spend that stored reports state.

    ``reported`` (``server_documents.reported_revenue``) counts for a month if
    its period is exactly that month; a campaign that no such report names
    reported 0.
    """
    owners = flight_entities(flights, campaigns).select("flight_id", "org_id", "campaign_external_id")
    of_month = reported.where(F.col("end_date") == F.add_months("start_date", 1)).select(
        "campaign_external_id", F.col("start_date").alias("month"), "reported_cents")
    j = (overage_core(flights.select("flight_id"), postings, deltas, months).join(owners, "flight_id")
         .join(of_month, ["campaign_external_id", "month"], "left"))
    return j.select("flight_id", "month", "org_id", "cash_opening", "promo_opening", "added", "removed", "budget",
                    "spend", "overage", F.coalesce("reported_cents", F.lit(0).cast("long")).alias("reported"))


def corrected_balance(flights: DataFrame, campaigns: DataFrame, postings: DataFrame, accounts: DataFrame,
                      reported: DataFrame, end_date) -> DataFrame:
    """Balance of every flight from its corrected budget and the revenue reported up to a date.

    Only report periods that end on or before ``end_date`` count, each with the
    latest report that names the campaign; the balance is NULL if none does.
    Beside it stand the balances the ledger shows: available cash and promo up
    to the date, and that cash plus the promo of all dates.
    """
    end = dt.date.fromisoformat(str(end_date)[:10])
    until = (reported.where(F.col("end_date") <= F.lit(end)).groupBy("campaign_external_id")
             .agg(F.sum("reported_cents").alias("reported_cents")))
    budget = (adjusted_budget(postings, accounts, flights, "corrected", dt.datetime.combine(end, dt.time()))
              .groupBy("flight_id").agg(cents_sum(F.col("budget_cents")).alias("_budget")))
    of_flight = lambda balances, *names: balances.where(F.col("owner_type") == "flight").select(
        F.col("owner_id").alias("flight_id"), *[F.col(a).alias(b) for a, b in names])
    zero = F.lit(0).cast("long")
    j = (flight_entities(flights, campaigns).select("flight_id", "org_id", "campaign_external_id")
         .join(until, "campaign_external_id", "left").join(budget, "flight_id", "left")
         .join(of_flight(account_balances(postings, accounts, flights, to_date=end), ("available_cash", "_cash"),
                         ("available_promo", "_promo")), "flight_id", "left")
         .join(of_flight(account_balances(postings, accounts, flights), ("available_promo", "_all_promo")), "flight_id", "left"))
    left = F.col("_budget") - F.col("reported_cents")
    cash = F.coalesce("_cash", zero)
    return j.select(
        "flight_id", "org_id", "reported_cents",
        F.when(F.col("reported_cents").isNotNull(), F.greatest(left, F.lit(0))).cast(CENTS_SUM).alias("corrected_balance"),
        (cash + F.coalesce("_all_promo", zero)).alias("ledger_balance"),
        cash.alias("available_cash"), F.coalesce("_promo", zero).alias("available_promo"))
