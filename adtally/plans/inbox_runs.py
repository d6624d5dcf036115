"""Jobs that post what the ledger inbox holds: fund requests and finished entries.

Both are dry runs unless told otherwise.  A posting run keeps its decisions
under its batch id beside the journal store, as all correction runs do, so a
rerun of the batch decides the same and posts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import corrections as E
from ..operators import inbox as I
from ..sources.tables import Tables
from .correction_runs import Batch, Ledger


def adjustment_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced journal lines for the stored adjustment requests; those that can't be met have none."""
    t = Tables(spark, tables_dir)
    requests = t.ledger_inbox.where(F.col("kind") == I.ADJUSTMENT).select("request_id", "org_id", "fund", "amount", "description")
    return E.adjustment_entries(requests, t.ledger_accounts)


def fund_request_run(spark: SparkSession, tables_dir: str, batch_id: str | None = None, dry_run: bool = True,
                     journal_store: str | None = None) -> DataFrame:
    """Decide all stored adjustment and sweep requests, and post one entry for each accepted one.

    Rejected requests also go to the ``refused`` table in the batch's folder.
    """
    lg = Ledger(spark, tables_dir, journal_store)

    def decide() -> DataFrame:
        return I.decide_requests(lg.t.ledger_inbox, lg.t.ledger_accounts, lg.t.flights, lg.balances(lg.sums()))
    if dry_run:
        return decide()
    batch = Batch(lg, batch_id, "fund-requests")
    decided = batch.keep("decided", decide)
    batch.keep("refused", lambda: decided.where(F.col("reason").isNotNull()))
    lines = batch.keep("lines", lambda: I.request_lines(decided, lg.t.ledger_inbox))
    batch.post(lines.withColumn("source", F.lit("request")), ["source", "request_id"])
    return decided


def entry_import_run(spark: SparkSession, tables_dir: str, batch_id: str | None = None, dry_run: bool = True,
                     journal_store: str | None = None) -> DataFrame:
    """Check the finished entries handed in, and post the lines of the valid ones.

    The lines of the others go to the ``quarantine`` table in the batch's folder, with their entry's errors.
    """
    lg = Ledger(spark, tables_dir, journal_store)
    if dry_run:
        return I.check_entries(lg.t.ledger_inbox, lg.t.ledger_accounts)
    batch = Batch(lg, batch_id, "entry-import")
    # One copy of the lines for the verdicts, the journal and the quarantine, however the inbox changes meanwhile.
    inbox = batch.keep("inbox", lambda: lg.t.ledger_inbox.where(F.col("kind") == I.LINE_KIND))
    checked = batch.keep("checked", lambda: I.check_entries(inbox, lg.t.ledger_accounts))
    lines = inbox.join(checked.select("entry_key", "errors"), "entry_key")
    batch.keep("quarantine", lambda: lines.where(F.size("errors") > 0))
    valid = lines.where(F.size("errors") == 0).select("account_id", "side", "amount", "description",
                                                      F.lit("entry").alias("source"), F.col("entry_key").alias("handed_in"))
    batch.post(valid, ["source", "handed_in"])
    return checked
