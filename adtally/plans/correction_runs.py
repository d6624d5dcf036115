"""Correction jobs: plan, dry-run, post and audit journal entry batches.

A journal store (``journal_store``) holds the entries posted by these jobs,
keyed by entry; every job reads the base journal plus that store, so a
second run sees its own earlier postings and plans nothing for flights it
already corrected.  Without ``dry_run=False`` nothing is written.

When a job posts, it first keeps what it decided beside the journal store, under
its batch id.  A rerun of that batch, finished or stopped at any point, reads the
same decisions back, posts the entries that are missing and writes the same
reports and caps.  A new batch needs a new id.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import corrections as E
from ..operators import ledger as L
from ..operators import reconcile as R
from ..session import ensure_checkpoint_dir
from ..sources.sinks import path_exists, write_csv_report, written_report
from ..sources.tables import SCHEMAS, Tables
from .ledger_reports import DEFAULT_REGION_IDS

STORE_SCHEMA = ("entry_key string, account_id bigint, side string, amount decimal(20,10), description string, "
                "created_at timestamp_ntz, batch_id string")


class Ledger:
    """The base journal plus the store of posted correction entries."""

    def __init__(self, spark: SparkSession, tables_dir: str, journal_store: str | None = None, posted_at=None):
        self.t = Tables(spark, tables_dir)
        self.spark = spark
        self.store = journal_store
        self.posted_at = posted_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)

    def posted(self) -> DataFrame:
        if self.store and path_exists(self.spark, self.store):
            return self.spark.read.schema(STORE_SCHEMA).parquet(self.store)
        return self.spark.createDataFrame([], STORE_SCHEMA)

    def lines(self) -> DataFrame:
        p = self.posted().select(F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("bigint").alias("entry_id"),
                                 "account_id", "side", "amount", "description",
                                 F.to_date("created_at").alias("entry_date"), "created_at")
        return self.t.journal_lines.unionByName(p)

    def postings(self, extra_lines: DataFrame | None = None) -> DataFrame:
        lines = self.lines() if extra_lines is None else self.lines().unionByName(extra_lines)
        return L.ledger_postings(lines, self.t.ledger_accounts)

    def sums(self, extra_lines: DataFrame | None = None) -> DataFrame:
        """Per-account balance and server-budget sums; new lines are summed alone and added."""
        base = L.account_sums(self.postings())
        if extra_lines is None:
            return base
        return L.add_account_sums(base, L.account_sums(L.ledger_postings(extra_lines, self.t.ledger_accounts)))

    def balances(self, sums: DataFrame) -> DataFrame:
        return L.account_balances(None, self.t.ledger_accounts, self.t.flights, totals=sums)

    def snapshot(self, sums: DataFrame) -> DataFrame:
        return R.balance_snapshot(self.t.flights, self.t.campaigns, self.balances(sums),
                                  L.flight_revenue(self.t.revenue_deltas, self.t.flights))

    def server_budget(self, sums: DataFrame) -> DataFrame:
        return L.adjusted_budget(None, self.t.ledger_accounts, self.t.flights, "server", sums=sums)

    def append(self, keyed: DataFrame, batch_id: str) -> None:
        """Append a keyed batch once: unbalanced entries and keys already in the store are skipped."""
        if not self.store:
            raise ValueError("posting needs a journal_store path")
        posted = self.posted().select(*E.JOURNAL_STORE_COLUMNS)
        no_base = self.spark.createDataFrame([], SCHEMAS["journal_lines"])
        result = E.post_entries(no_base, posted, keyed)
        new = result.where("new_line").select(*E.JOURNAL_STORE_COLUMNS,
                                              F.lit(self.posted_at).cast("timestamp_ntz").alias("created_at"),
                                              F.lit(batch_id).alias("batch_id"))
        ensure_checkpoint_dir(self.spark)
        # An entry's lines share a file, so a stop never publishes half an entry.
        new = new.repartition("entry_key").checkpoint(eager=True)
        new.write.mode("append").partitionBy("batch_id").parquet(self.store)


def _checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


class Batch:
    """What a posting job decided, kept under its batch id next to the journal store."""

    def __init__(self, lg: Ledger, batch_id: str | None, job: str):
        if not lg.store:
            raise ValueError("posting needs a journal_store path")
        if not batch_id:
            raise ValueError("posting needs a batch_id; a new batch needs a new one")
        self.lg, self.batch_id = lg, batch_id
        self.folder = os.path.join(lg.store.rstrip("/") + "-batches", quote(batch_id, safe=""), job)

    def keep(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table stored under this name; made and stored by the first run that finishes it."""
        path = os.path.join(self.folder, name)
        if not path_exists(self.lg.spark, os.path.join(path, "_SUCCESS")):
            make().write.mode("overwrite").parquet(path)
        return self.lg.spark.read.parquet(path)

    def post(self, lines: DataFrame, key_cols: list[str]) -> None:
        """Post the balanced entries once; the others are reported in the batch's ``rejected`` table."""
        keyed = E.entry_keys(lines, self.batch_id, key_cols)
        self.keep("rejected", lambda: E.unbalanced_entries(keyed))
        self.lg.append(keyed, self.batch_id)


# --- shortfall grants -------------------------------------------------------

def _grants(lg: Ledger) -> DataFrame:
    return E.shortfall_grants(lg.snapshot(lg.sums()))


def shortfall_grants(spark: SparkSession, tables_dir: str, journal_store: str | None = None) -> DataFrame:
    return _grants(Ledger(spark, tables_dir, journal_store))


def shortfall_grant_entries(spark: SparkSession, tables_dir: str, journal_store: str | None = None) -> DataFrame:
    lg = Ledger(spark, tables_dir, journal_store)
    return E.shortfall_grant_entries(_grants(lg), lg.t.ledger_accounts)


def shortfall_grant_run(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
                        dry_run: bool = True, journal_store: str | None = None,
                        report_path: str | None = None) -> DataFrame:
    """Grant every flight its shortfall through its organization and post the lines once per batch."""
    lg = Ledger(spark, tables_dir, journal_store)
    if dry_run:
        return E.shortfall_grant_entries(_grants(lg), lg.t.ledger_accounts)
    batch = Batch(lg, batch_id, "shortfall-grant")
    grants = batch.keep("grants", lambda: _grants(lg))
    entries = batch.keep("entries", lambda: E.shortfall_grant_entries(grants, lg.t.ledger_accounts))
    if report_path:
        write_csv_report(grants.join(entries.where(F.col("step") == 1).select("flight_id").distinct(),
                                     "flight_id", "left_semi"), report_path, sep="|")
    good = entries.where(F.col("error").isNull()).withColumn("description", F.lit(E.GRANT_TEXT))
    batch.post(good, ["flight_id", "step"])
    return entries


def grant_report(spark: SparkSession, tables_dir: str, journal_store: str | None = None, report_path: str | None = None) -> DataFrame:
    """The full report on shortfall grants, also written as pipe-separated text."""
    lg = Ledger(spark, tables_dir, journal_store)
    snapshot = lg.snapshot(lg.sums())
    grants = E.shortfall_grants(snapshot)
    entries = E.shortfall_grant_entries(grants, lg.t.ledger_accounts)
    rows = E.grant_report(grants, entries, snapshot, lg.t.flights, lg.t.campaigns, lg.t.organizations)
    return written_report(rows, report_path, "grant-report")


# --- lifetime cap corrections ------------------------------------------------

def _plan(lg: Ledger, excluded) -> DataFrame:
    s = lg.sums()
    return E.cap_correction_plan(lg.snapshot(s), lg.server_budget(s), excluded)


def cap_correction_plan(spark: SparkSession, tables_dir: str, excluded=(), journal_store: str | None = None):
    return _plan(Ledger(spark, tables_dir, journal_store), excluded)


def cap_correction_entries(spark: SparkSession, tables_dir: str, excluded=(), journal_store: str | None = None):
    lg = Ledger(spark, tables_dir, journal_store)
    return E.cap_correction_entries(_plan(lg, excluded), lg.t.ledger_accounts)


def _audit(lg: Ledger, plan: DataFrame, entries: DataFrame) -> DataFrame:
    after = lg.sums(E.as_journal_lines(entries.drop("flight_id", "step"), lg.posted_at))
    return E.cap_correction_audit(plan, lg.snapshot(after), lg.server_budget(after))


def cap_correction_audit(spark: SparkSession, tables_dir: str, excluded=(), journal_store: str | None = None,
                         posted_at=None) -> DataFrame:
    lg = Ledger(spark, tables_dir, journal_store, posted_at)
    plan = _plan(lg, excluded)
    return _audit(lg, plan, E.cap_correction_entries(plan, lg.t.ledger_accounts))


def post_entries(spark: SparkSession, tables_dir: str, batch_id: str | None = None, dry_run: bool = True,
                 excluded=(), journal_store: str | None = None) -> DataFrame:
    """The journal with the cap-correction batch added (as a dry run unless told otherwise)."""
    lg = Ledger(spark, tables_dir, journal_store)
    key_cols = ["flight_id", "step"]
    posted = lg.posted().select(*E.JOURNAL_STORE_COLUMNS)
    if dry_run:
        entries = E.cap_correction_entries(_plan(lg, excluded), lg.t.ledger_accounts)
        return E.post_entries(lg.t.journal_lines, posted, E.entry_keys(entries, batch_id or "cap-correction", key_cols))
    batch = Batch(lg, batch_id, "cap-correction")
    _, entries = _cap_batch(batch, excluded)
    result = _checkpoint(spark, E.post_entries(lg.t.journal_lines, posted, E.entry_keys(entries, batch_id, key_cols)))
    batch.post(entries, key_cols)
    return result


def _cap_batch(batch: Batch, excluded) -> tuple[DataFrame, DataFrame]:
    """Plan and entries of a cap correction batch, as its first run decided them."""
    plan = batch.keep("plan", lambda: _plan(batch.lg, excluded))
    return plan, batch.keep("entries", lambda: E.cap_correction_entries(plan, batch.lg.t.ledger_accounts))


def cap_correction_failures(plan: DataFrame, accounts: DataFrame) -> DataFrame:
    """Planned flights that cannot be corrected: no cash account, or no house correction account."""
    fc = E.owner_accounts(accounts, "flight", "cash", "flight_id", "_fc")
    house = E.house_account(accounts, "correction").select(F.count(F.lit(1))).scalar()
    j = plan.join(fc, "flight_id", "left")
    reason = (F.when(house == 0, F.lit("house correction account missing"))
               .when(F.col("_fc").isNull(), F.lit("flight has no cash account")))
    return j.select("flight_id", "external_id", reason.alias("error")).where(F.col("error").isNotNull())


def cap_correction_run(spark: SparkSession, tables_dir: str, excluded=(), batch_id: str | None = None,
                       dry_run: bool = True, journal_store: str | None = None, caps_path: str | None = None,
                       failures_path: str | None = None, posted_at=None) -> DataFrame:
    """Plan, post and audit lifetime-cap corrections for all flights, and publish the new caps.

    The caps go to ``caps_path``, or to the ``caps`` table in the batch's folder beside the journal store.
    Flights that cannot be corrected are listed in the folder's ``failures`` table, and in ``failures_path`` if given.
    """
    lg = Ledger(spark, tables_dir, journal_store, posted_at)
    if dry_run:
        plan = _plan(lg, excluded)
        return _audit(lg, plan, E.cap_correction_entries(plan, lg.t.ledger_accounts))
    batch = Batch(lg, batch_id, "cap-correction")
    plan, entries = _cap_batch(batch, excluded)
    audit = batch.keep("audit", lambda: _audit(lg, plan, entries))
    failures = batch.keep("failures", lambda: cap_correction_failures(plan, lg.t.ledger_accounts))
    if failures_path:
        failures.write.mode("overwrite").parquet(failures_path)
    batch.post(entries, ["flight_id", "step"])
    fixed = plan.join(entries.select("flight_id").distinct(), "flight_id", "left_semi")
    (fixed.select("external_id", "new_cap_cents")
          .write.mode("overwrite").parquet(caps_path or os.path.join(batch.folder, "caps")))
    return audit


# --- defunding -----------------------------------------------------------------

def _totals(lg: Ledger) -> DataFrame:
    return L.account_totals(lg.postings())


def defund_campaigns(spark: SparkSession, tables_dir: str, region_ids=DEFAULT_REGION_IDS,
                     journal_store: str | None = None) -> DataFrame:
    lg = Ledger(spark, tables_dir, journal_store)
    return E.defund_campaigns(lg.t.campaigns, lg.t.flights, lg.t.ledger_accounts, _totals(lg), list(region_ids))


def defund_organizations(spark: SparkSession, tables_dir: str, region_ids=DEFAULT_REGION_IDS,
                         journal_store: str | None = None) -> DataFrame:
    lg = Ledger(spark, tables_dir, journal_store)
    return E.defund_organizations(lg.t.campaigns, lg.t.ledger_accounts, _totals(lg), list(region_ids))


DEFUND_COLUMNS = ["owner_type", "owner_id", "region_id", "fund", "balance", "debit_account", "credit_account",
                  "amount", "error"]


def defund_run(spark: SparkSession, tables_dir: str, region_ids=DEFAULT_REGION_IDS, batch_id: str | None = None,
               dry_run: bool = True, journal_store: str | None = None, report_path: str | None = None) -> DataFrame:
    """Return campaign and organization funds in the regions to the house, and post the entries once."""
    lg = Ledger(spark, tables_dir, journal_store)
    totals = _totals(lg)
    camp = E.defund_campaigns(lg.t.campaigns, lg.t.flights, lg.t.ledger_accounts, totals, list(region_ids))
    orgs = E.defund_organizations(lg.t.campaigns, lg.t.ledger_accounts, totals, list(region_ids))
    rows = (camp.select(F.lit("campaign").alias("owner_type"), F.col("campaign_id").alias("owner_id"),
                        *DEFUND_COLUMNS[2:])
                .unionByName(orgs.select(F.lit("organization").alias("owner_type"), F.col("org_id").alias("owner_id"),
                                         *DEFUND_COLUMNS[2:])))
    if dry_run:
        return rows
    batch, planned = Batch(lg, batch_id, "defund"), rows
    rows = batch.keep("rows", lambda: planned)
    if report_path:
        write_csv_report(rows, report_path, header=True)
    lines = E.defund_lines(rows, ["owner_type", "owner_id"])
    batch.post(lines, ["owner_type", "owner_id", "fund"])
    return rows
