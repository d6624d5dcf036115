"""Ledger and reconciliation reports over a folder of marketplace tables.

Each function takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, reads the tables it needs with declared schemas, and returns the
report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aging
from ..operators import ledger as L
from ..operators import reconcile as R
from ..session import work_dir
from ..sources.sinks import write_csv_report
from ..sources.tables import Tables

# Default report parameters.  Region lists are ordered: the first listed
# region of an organization labels it in the defunding report.
DEFAULT_REGION_IDS = tuple(range(60, 0, -1))
DEFAULT_MONTHS = ("2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01")
DEFAULT_SINCE = dt.datetime(2024, 3, 1)
DEFAULT_AS_OF = dt.datetime(2024, 3, 1)
DEFAULT_INCIDENT_DATE = dt.date(2024, 2, 1)


def postings(t: Tables) -> DataFrame:
    return L.ledger_postings(t.journal_lines, t.ledger_accounts)


def balances(t: Tables, from_date=None, to_date=None) -> DataFrame:
    return L.account_balances(postings(t), t.ledger_accounts, t.flights, from_date, to_date)


def first_campaign_external_id(t: Tables) -> int:
    """Default campaign for a statement: the smallest external id."""
    return t.campaigns.agg(F.min("external_id")).first()[0]


def ledger_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return postings(Tables(spark, tables_dir))


def monthly_writeoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.monthly_writeoffs(postings(Tables(spark, tables_dir)))


def flight_statement(spark: SparkSession, tables_dir: str, campaign_external_id: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    if campaign_external_id is None:
        campaign_external_id = first_campaign_external_id(t)
    return L.flight_statement(postings(t), t.flights, t.campaigns, campaign_external_id)


def account_balances(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    return balances(Tables(spark, tables_dir), from_date, to_date)


def flight_revenue(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.flight_revenue(t.revenue_deltas, t.flights, start, end)


def active_flights(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return L.active_flights(Tables(spark, tables_dir).revenue_deltas, since)


def adjusted_budget(spark: SparkSession, tables_dir: str, basis: str = "server", before=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.adjusted_budget(postings(t), t.ledger_accounts, t.flights, basis, before)


def campaign_balance_report(spark: SparkSession, tables_dir: str,
                            region_ids=DEFAULT_REGION_IDS) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.campaign_balance_report(t.campaigns, t.flights, balances(t), list(region_ids))


def org_balance_report(spark: SparkSession, tables_dir: str, region_ids=DEFAULT_REGION_IDS) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.org_balance_report(t.campaigns, balances(t), None, list(region_ids))


def auto_transfer_campaigns(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                            unexpired: bool = False) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.auto_transfer_campaigns(t.campaigns, t.organizations, as_of, unexpired)


def running_balance_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.running_balance_drift(postings(t), t.revenue_deltas)


def balance_drift_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.balance_drift_episodes(postings(t), t.revenue_deltas)


def settled_vs_accrued(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.settled_vs_accrued(postings(t), t.revenue_deltas)


def snapshot(t: Tables) -> DataFrame:
    return R.balance_snapshot(t.flights, t.campaigns, balances(t), L.flight_revenue(t.revenue_deltas, t.flights))


def balance_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot(Tables(spark, tables_dir))


def balance_discrepancy(spark: SparkSession, tables_dir: str, incident_date=DEFAULT_INCIDENT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.balance_discrepancy(t.flights, postings(t), balances(t),
                                 L.flight_revenue(t.revenue_deltas, t.flights), incident_date)


def expected_vs_actual_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.expected_vs_actual_cap(t.flights, postings(t))


def monthly_overage(spark: SparkSession, tables_dir: str, months=DEFAULT_MONTHS,
                    region_ids=DEFAULT_REGION_IDS, exact_spend: bool = False,
                    opening_exclusive: bool = False) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.monthly_overage(t.organizations, t.campaigns, t.flights, postings(t), t.revenue_deltas,
                             list(months), list(region_ids), exact_spend, opening_exclusive)


DEFAULT_REPORT_AS_OF = dt.datetime(2024, 4, 30)
DEFAULT_REPORT_MONTH = "2024-02-01"


def _server_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    from . import click_reports
    return click_reports.revenue_daily(spark, tables_dir)


def corrected_campaign_balance(spark: SparkSession, tables_dir: str, as_of=DEFAULT_REPORT_AS_OF) -> DataFrame:
    """Corrected budget less the revenue the ad server reports per campaign, beside ledger balances."""
    t = Tables(spark, tables_dir)
    p = postings(t)
    reported = R.reported_campaign_revenue(_server_revenue_daily(spark, tables_dir), R.report_cutoff(as_of))
    return R.corrected_campaign_balance(t.flights, t.campaigns, p, t.ledger_accounts,
                                        L.account_balances(p, t.ledger_accounts, t.flights), reported, as_of)


def overage_vs_reported(spark: SparkSession, tables_dir: str, month=DEFAULT_REPORT_MONTH) -> DataFrame:
    """One month's overage components for every flight beside the spend the ad server reports."""
    t = Tables(spark, tables_dir)
    reported = R.reported_flight_spend(_server_revenue_daily(spark, tables_dir), month)
    return R.overage_vs_reported(t.flights, postings(t), t.revenue_deltas, reported, month)


def funds_aging_run(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """What is left of each credit, oldest used first; the money left per owner, fund and month is written as a report.

    The report goes to ``report_path``, by default a new folder under the session's shared checkpoint folder.
    """
    rows = aging.funds_aging(postings(Tables(spark, tables_dir))).checkpoint(eager=True)
    write_csv_report(aging.unspent_by_month(rows), report_path or work_dir(spark, "funds-aging"), sep="|")
    return rows
