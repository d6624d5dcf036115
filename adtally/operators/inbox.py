"""Requests and finished entries that staff and scripts hand in for the ledger.

Every row or entry is judged against the whole inbox in one pass, and comes out
either with the accounts to post to or with what is wrong with it.  Nothing is
written here; ``plans.inbox_runs`` posts what was accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import CENTS_SUM
from .corrections import HOUSE

LINE_KIND, ADJUSTMENT, SWEEP = "line", "adjustment", "sweep"
# Why a request is turned down; the first that applies is reported.
UNKNOWN_KIND, MISSING_ACCOUNT, REPEATED_SOURCE, CHAINED_SWEEP, BAD_AMOUNT = (
    "unknown_kind", "missing_account", "repeated_source", "chained_sweep", "bad_amount")


def _account(accounts: DataFrame, owner_type: str, id_name: str, fund_name: str, name: str) -> DataFrame:
    """Account of each owner and fund; the smallest id if an owner has two of a fund."""
    return (accounts.where((F.col("owner_type") == owner_type) & F.col("owner_id").isNotNull())
            .groupBy(F.col("owner_id").alias(id_name), F.col("fund").alias(fund_name)).agg(F.min("account_id").alias(name)))


def decide_requests(inbox: DataFrame, accounts: DataFrame, flights: DataFrame, balances: DataFrame) -> DataFrame:
    """The accounts and amount of each adjustment and sweep, or the reason why it is rejected.

    An adjustment moves its amount from the house to the organization in one
    fund; a negative promo amount moves back.  A sweep moves all available cash
    of an organization, or of a campaign's flight, to another organization.  A
    source named by two sweeps rejects both.  A target that is itself swept
    rejects the sweep to it, as its balance would depend on the order.
    ``balances`` (``account_balances``) tells the cash that can be swept.
    """
    r = inbox.where(~F.col("kind").eqNullSafe(LINE_KIND)).select(
        "request_id", "kind", "source_org_id", "source_campaign_id", "org_id", "amount",
        F.when(F.col("kind") == SWEEP, F.lit("cash")).otherwise(F.col("fund")).alias("fund"))
    sweep, adjust = F.col("kind") == SWEEP, F.col("kind") == ADJUSTMENT
    house = accounts.where(F.col("owner_type") == HOUSE).groupBy("fund").agg(F.min("account_id").alias("_house"))
    cash = lambda owner_type, id_name, name: _account(accounts, owner_type, id_name, "_fund", name).where("_fund = 'cash'").drop("_fund")
    available = lambda owner_type, id_name, name: balances.where(F.col("owner_type") == owner_type).select(
        F.col("owner_id").alias(id_name), F.col("available_cash").alias(name))
    campaign_cash = (flights.groupBy(F.col("campaign_id").alias("source_campaign_id")).agg(F.min("flight_id").alias("_flight"))
                     .join(cash("flight", "_flight", "_campaign_account"), "_flight")
                     .join(available("flight", "_flight", "_campaign_cash"), "_flight", "left").drop("_flight"))
    r = (r.join(house, "fund", "left").join(_account(accounts, "organization", "org_id", "fund", "_target"), ["org_id", "fund"], "left")
          .join(cash("organization", "source_org_id", "_org_account"), "source_org_id", "left")
          .join(available("organization", "source_org_id", "_org_cash"), "source_org_id", "left")
          .join(campaign_cash, "source_campaign_id", "left"))
    from_org = F.col("_org_account").isNotNull()
    r = r.select("request_id", "kind", "fund", "amount", "_target", "_house",
                 F.when(sweep, F.coalesce("_org_account", "_campaign_account")).alias("_source"),
                 F.when(from_org, F.col("_org_cash")).otherwise(F.col("_campaign_cash")).alias("_cash"))
    sources = r.where(F.col("_source").isNotNull()).groupBy("_source").agg(F.count(F.lit(1)).alias("_sweeps"))
    r = (r.join(sources, "_source", "left")
          .join(sources.select(F.col("_source").alias("_target"), F.lit(True).alias("_swept")), "_target", "left"))
    amount = F.when(sweep, F.col("_cash").cast(CENTS_SUM)).otherwise(F.col("amount").cast(CENTS_SUM))
    back = adjust & (F.col("fund") == "promo") & (amount < 0)
    giver = F.when(sweep, F.col("_source")).when(back, F.col("_target")).otherwise(F.col("_house"))
    taker = F.when(back, F.col("_house")).otherwise(F.col("_target"))
    reason = (F.when(~F.coalesce(sweep | adjust, F.lit(False)), UNKNOWN_KIND)
               .when(giver.isNull() | taker.isNull(), MISSING_ACCOUNT)
               .when(sweep & (F.col("_sweeps") > 1), REPEATED_SOURCE)
               .when(sweep & F.col("_swept"), CHAINED_SWEEP)
               .when(amount.isNull() | (amount == 0) | ((amount < 0) & ~back), BAD_AMOUNT))
    r = r.select("request_id", giver.alias("_from"), taker.alias("_to"), F.abs(amount).alias("_amount"), reason.alias("reason"))
    accepted = F.col("reason").isNull()
    return r.select("request_id", F.when(accepted, F.col("_from")).alias("debit_account"),
                    F.when(accepted, F.col("_to")).alias("credit_account"),
                    F.when(accepted, F.col("_amount")).cast(CENTS_SUM).alias("amount"), "reason")


def request_lines(decided: DataFrame, inbox: DataFrame) -> DataFrame:
    """Two balanced journal lines for each accepted request, with the request's own description."""
    text = inbox.where(~F.col("kind").eqNullSafe(LINE_KIND)).select(
        "request_id", F.coalesce("description", F.concat(F.lit("ledger request "), F.col("request_id"))).alias("description"))
    line = lambda account, side: F.struct(F.col(account).alias("account_id"), F.lit(side).alias("side"), "amount", "description")
    return (decided.where(F.col("reason").isNull()).join(text, "request_id")
            .select("request_id", F.inline(F.array(line("debit_account", "debit"), line("credit_account", "credit")))))


def check_entries(inbox: DataFrame, accounts: DataFrame) -> DataFrame:
    """Line count, totals and all errors of each finished entry; a valid one has an empty list of errors."""
    known = accounts.select("account_id", F.lit(True).alias("_known")).distinct()
    lines = inbox.where(F.col("kind") == LINE_KIND).join(known, "account_id", "left")
    total = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("amount"))), F.lit(0)).cast(CENTS_SUM)
    found = lines.groupBy("entry_key").agg(
        F.count(F.lit(1)).alias("lines"), total("debit").alias("debits"), total("credit").alias("credits"),
        F.max(~F.coalesce(F.col("amount") > 0, F.lit(False))).alias("_amount"),
        F.max(~F.coalesce(F.col("side").isin("debit", "credit"), F.lit(False))).alias("_side"),
        F.max(F.col("_known").isNull()).alias("_account"))

    def error(applies: Column, name: str) -> Column:
        return F.when(applies, F.lit(name))
    errors = F.array_compact(F.array(error(F.col("_amount"), BAD_AMOUNT), error(F.col("_side"), "bad_side"),
                                     error(F.col("debits") != F.col("credits"), "unbalanced"),
                                     error(F.col("_account"), "unknown_account")))
    return found.select("entry_key", "lines", "debits", "credits", errors.alias("errors"))
