"""Correction batches: the journal entries that repair balances or return funds.

Every operator here computes a whole batch as a table of journal lines from
one snapshot of the ledger; nothing is written.  That table is the dry run.
``post_entries`` appends a batch to a journal store, keyed so that posting
the same batch again adds nothing.  "X -> Y" below means debit X, credit Y.

Lines are produced per request or flight with ``inline`` over a small array
of line structs, so no step needs a join with itself or a driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.entry_kinds import CAP_CREDIT_TEXT, CAP_DEBIT_TEXT, ROUNDING_TEXT
from ..functions.money import CENTS_SUM, round_up_to, trunc_cents

HOUSE = "house"
# Descriptions of the offsetting half of a cap correction and of grants and
# returns.  None of them matches an entry-kind rule.
CAP_OFFSET_TEXT = "advertising.lifetime_cap_adjustment.offset"
GRANT_TEXT = "advertising.shortfall_grant"
DEFUND_TEXT = "advertising.defund"
SWEEP_TEXT = "advertising.balance_sweep"

LINE = "struct<step:int, account_id:bigint, side:string, amount:decimal(38,10), description:string>"


def house_account(accounts: DataFrame, fund: str) -> DataFrame:
    """The house account of one fund, as a one-row table."""
    return accounts.where((F.col("owner_type") == HOUSE) & (F.col("fund") == fund)).select("account_id")


def owner_accounts(accounts: DataFrame, owner_type: str, fund: str, id_name: str, acc_name: str) -> DataFrame:
    return (accounts.where((F.col("owner_type") == owner_type) & (F.col("fund") == fund))
                    .groupBy(F.col("owner_id").alias(id_name)).agg(F.min("account_id").alias(acc_name)))


def _house_ids(accounts: DataFrame) -> DataFrame:
    """One row with the house cash, promo and correction account ids (NULL when missing)."""
    h = accounts.where(F.col("owner_type") == HOUSE)
    return h.agg(*[F.min(F.when(F.col("fund") == f, F.col("account_id"))).alias(f"house_{f}")
                   for f in ("cash", "promo", "correction")])


def _with_house(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach the house account ids as scalar columns (a one-row lookup, not a join)."""
    h = _house_ids(accounts)
    return df.select("*", *[h.select(F.col(f"house_{f}")).scalar().alias(f"house_{f}")
                            for f in ("cash", "promo", "correction")])


def _line(step, account: Column, side: str, amount: Column, description: Column) -> Column:
    return F.struct(F.lit(step).cast("int").alias("step"), account.cast("bigint").alias("account_id"),
                    F.lit(side).alias("side"), amount.cast("decimal(38,10)").alias("amount"),
                    description.alias("description"))


def adjustment_entries(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balanced lines for requests (request_id, org_id, fund, amount, description).

    A positive amount moves house -> organization in that fund; a negative
    promo amount moves organization -> house for its absolute value.  A zero
    amount, a negative cash amount or a missing account rejects the request.
    """
    r = _with_house(requests, accounts)
    cash = owner_accounts(accounts, "organization", "cash", "org_id", "_oc")
    promo = owner_accounts(accounts, "organization", "promo", "org_id", "_op")
    r = r.join(cash, "org_id", "left").join(promo, "org_id", "left")
    org_acc = F.when(F.col("fund") == "cash", F.col("_oc")).when(F.col("fund") == "promo", F.col("_op"))
    house_acc = F.when(F.col("fund") == "cash", F.col("house_cash")).when(F.col("fund") == "promo",
                                                                           F.col("house_promo"))
    amt = F.col("amount")
    ok = (amt != 0) & ~((F.col("fund") == "cash") & (amt < 0)) & org_acc.isNotNull() & house_acc.isNotNull()
    add = amt > 0
    debit_acc = F.when(add, house_acc).otherwise(org_acc)
    credit_acc = F.when(add, org_acc).otherwise(house_acc)
    lines = F.array(_line(1, debit_acc, "debit", F.abs(amt), F.col("description")),
                    _line(1, credit_acc, "credit", F.abs(amt), F.col("description")))
    out = r.where(ok).select("request_id", F.inline(lines))
    return out.select("request_id", "account_id", "side", F.col("amount").cast("decimal(20,10)").alias("amount"),
                      "description")


def sweep_transfers(requests: DataFrame, balances: DataFrame, accounts: DataFrame, flights: DataFrame) -> DataFrame:
    """Move all available cash of organizations or campaign flights to target organizations.

    requests: (request_id, source_type organization|campaign, source_id,
    target_org_id).  Rejected without lines: amount <= 0, a missing account,
    or a source named by two requests.  If any target is also a source, the
    whole batch is rejected.
    """
    org_cash = owner_accounts(accounts, "organization", "cash", "_oid", "_oacc")
    fl_cash = owner_accounts(accounts, "flight", "cash", "_fid", "_facc")
    avail_org = balances.where(F.col("owner_type") == "organization").select(
        F.col("owner_id").alias("_oid"), F.col("available_cash").alias("_oavail"))
    avail_fl = balances.where(F.col("owner_type") == "flight").select(
        F.col("owner_id").alias("_fid"), F.col("available_cash").alias("_favail"))
    camp_flight = flights.select(F.col("campaign_id").alias("_cid"), F.col("flight_id").alias("_fid"))
    r = requests
    is_org = F.col("source_type") == "organization"
    is_camp = F.col("source_type") == "campaign"
    r = (r.join(camp_flight, is_camp & (F.col("source_id") == F.col("_cid")), "left")
          .join(fl_cash, "_fid", "left").join(avail_fl, "_fid", "left")
          .join(org_cash, is_org & (F.col("source_id") == F.col("_oid")), "left")
          .join(avail_org, "_oid", "left"))
    target = org_cash.select(F.col("_oid").alias("target_org_id"), F.col("_oacc").alias("_tacc"))
    r = r.join(target, "target_org_id", "left")
    src_acc = F.when(is_org, F.col("_oacc")).when(is_camp, F.col("_facc"))
    amount = F.when(is_org, F.col("_oavail")).when(is_camp, F.col("_favail"))
    dup = requests.groupBy("source_type", "source_id").agg(F.count(F.lit(1)).alias("_n"))
    r = r.join(dup, ["source_type", "source_id"], "left")
    sources = requests.where(F.col("source_type") == "organization").select(F.col("source_id").alias("_s"))
    conflicts = requests.join(sources, requests.target_org_id == sources._s, "left_semi")
    n_conflicts = conflicts.select(F.count(F.lit(1))).scalar()
    ok = (amount > 0) & src_acc.isNotNull() & F.col("_tacc").isNotNull() & (F.col("_n") == 1) & (n_conflicts == 0)
    lines = F.array(_line(1, src_acc, "debit", amount, F.lit(SWEEP_TEXT)),
                    _line(1, F.col("_tacc"), "credit", amount, F.lit(SWEEP_TEXT)))
    out = r.where(ok).select("request_id", F.inline(lines))
    return out.select("request_id", "account_id", "side", F.col("amount").cast("decimal(20,10)").alias("amount"))


def shortfall_grants(snapshot: DataFrame) -> DataFrame:
    """Flights with a cap whose server balance exceeds the flight balance, and the grant that closes it."""
    s = snapshot.where((F.col("lifetime_cap") != 0) & (F.col("server_balance") > F.col("flight_balance")))
    return s.select("flight_id", "org_id", "lifetime_cap", "server_balance", "flight_balance",
                    (F.col("server_balance") - F.col("flight_balance")).cast("decimal(38,6)").alias("grant_cents"))


def shortfall_grant_entries(grants: DataFrame, accounts: DataFrame) -> DataFrame:
    """Two entries per grant: house correction -> organization cash for the exact grant, then
    organization cash -> flight cash for its floor (omitted when 0).  A flight missing its
    organization or an account gets one error row (step 0) and no lines."""
    g = _with_house(grants, accounts)
    g = (g.join(owner_accounts(accounts, "organization", "cash", "org_id", "_oc"), "org_id", "left")
          .join(owner_accounts(accounts, "flight", "cash", "flight_id", "_fc"), "flight_id", "left"))
    error = (F.when(F.col("org_id").isNull(), F.lit("flight has no organization"))
              .when(F.col("_oc").isNull(), F.lit("organization has no cash account"))
              .when(F.col("_fc").isNull(), F.lit("flight has no cash account"))
              .when(F.col("house_correction").isNull(), F.lit("house correction account missing")))
    g = g.withColumn("_error", error)
    whole = F.floor(F.col("grant_cents")).cast("decimal(38,0)")
    step2 = F.filter(F.array(_line(2, F.col("_oc"), "debit", whole, F.lit(GRANT_TEXT)),
                             _line(2, F.col("_fc"), "credit", whole, F.lit(GRANT_TEXT))),
                     lambda x: x.amount != 0)
    lines = F.concat(F.array(_line(1, F.col("house_correction"), "debit", F.col("grant_cents"), F.lit(GRANT_TEXT)),
                             _line(1, F.col("_oc"), "credit", F.col("grant_cents"), F.lit(GRANT_TEXT))), step2)
    good = g.where(F.col("_error").isNull()).select("flight_id", F.inline(lines)) \
            .select("flight_id", "step", "account_id", "side", "amount", F.lit(None).cast("string").alias("error"))
    bad = g.where(F.col("_error").isNotNull()).select(
        "flight_id", F.lit(0).alias("step"), F.lit(None).cast("bigint").alias("account_id"),
        F.lit(None).cast("string").alias("side"), F.lit(None).cast("decimal(38,10)").alias("amount"),
        F.col("_error").alias("error"))
    return good.unionByName(bad)


def grant_report(grants: DataFrame, entries: DataFrame, snapshot: DataFrame, flights: DataFrame, campaigns: DataFrame,
                 organizations: DataFrame) -> DataFrame:
    """Each granted flight with its owners, budgets and balances, and its journal entries and their outcome in words.

    ``entries`` are the grants' ``shortfall_grant_entries``, at most four lines a flight.
    """
    amount = lambda c: F.regexp_replace(c.cast("string"), r"\.?0+\z", "")
    line = F.concat(F.lit("entry "), "step", F.lit(": "), "side", F.lit(" account "), "account_id", F.lit(" "), amount(F.col("amount")))
    told = entries.groupBy("flight_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("error").isNull(), line))), "; ").alias("entries"),
        F.max("error").alias("_error"), F.max("step").alias("_step"))
    notes = (F.when(F.col("_error").isNotNull(), F.concat(F.lit("no transfer: "), F.col("_error")))
              .when(F.col("_step") == 2, F.lit("house to organization succeeds; organization to flight succeeds"))
              .otherwise(F.lit("house to organization succeeds; less than a cent is left to pass on to the flight")))
    owned = flights.select("flight_id", F.col("campaign_id").alias("_campaign"), F.col("external_id").alias("server_flight_id"), "remaining_budget")
    of_campaign = campaigns.select(F.col("campaign_id").alias("_campaign"), F.col("external_id").alias("server_campaign_id"), "listing_id")
    j = (grants.join(snapshot.select("flight_id", "campaign_id", "revenue_cents"), "flight_id").join(owned, "flight_id")
         .join(of_campaign, "_campaign", "left").join(organizations.select("org_id", "crm_id"), "org_id", "left")
         .join(told, "flight_id", "left"))
    return j.select("flight_id", "campaign_id", "server_campaign_id", "server_flight_id", F.col("grant_cents").alias("credit"),
                    "listing_id", "org_id", "crm_id", "remaining_budget", F.col("flight_balance").alias("ledger_balance"),
                    "lifetime_cap", "revenue_cents", "server_balance", F.coalesce("entries", F.lit("")).alias("entries"), notes.alias("notes"))


def cap_correction_plan(snapshot: DataFrame, server_budget: DataFrame, excluded=()) -> DataFrame:
    """Direction, amount and new whole-dollar cap for each flight whose server budget is wrong.

    accurate = trunc(revenue) + flight balance; current = trunc(server-basis
    budget, cash + promo).  Equal flights and excluded external ids give no row.
    """
    b = server_budget.groupBy("flight_id").agg(F.sum("budget_cents").alias("_b"))
    s = snapshot
    if excluded:
        s = s.where(~F.col("external_id").isin(*[int(x) for x in excluded]))
    j = s.join(b, "flight_id", "left")
    current = trunc_cents(F.coalesce(F.col("_b"), F.lit(0)))
    accurate = trunc_cents(F.col("revenue_cents")) + F.col("flight_balance")
    j = j.select("flight_id", "external_id", current.alias("current_cents"), accurate.alias("accurate_cents"))
    j = j.where(F.col("current_cents") != F.col("accurate_cents"))
    new_cap = round_up_to(F.col("accurate_cents"), 100)
    return j.select("flight_id", "external_id",
                    F.when(F.col("current_cents") > F.col("accurate_cents"), F.lit("decrease"))
                     .otherwise(F.lit("increase")).alias("direction"),
                    "current_cents", "accurate_cents",
                    F.abs(F.col("current_cents") - F.col("accurate_cents")).alias("amount_cents"),
                    new_cap.alias("new_cap_cents"), (new_cap - F.col("accurate_cents")).alias("rounding_cents"))


def cap_correction_entries(plan: DataFrame, accounts: DataFrame) -> DataFrame:
    """Offsetting entry pairs between the house correction account C and the flight's cash account F.

    Step 1: C -> F, step 2: F -> C, both for the amount.  A decrease flags the
    credit of step 1 as a cap credit; an increase flags the debit of step 2 as
    a cap debit, so the server budget moves by the amount and the balance does
    not.  Step 3, when rounding > 0: C -> F for the rounding, as a rounding
    credit.  Flights without a cash account get no lines.
    """
    p = _with_house(plan, accounts).join(owner_accounts(accounts, "flight", "cash", "flight_id", "_fc"),
                                         "flight_id", "inner")
    p = p.where(F.col("house_correction").isNotNull())
    dec = F.col("direction") == "decrease"
    d1 = F.when(dec, F.lit(CAP_CREDIT_TEXT)).otherwise(F.lit(CAP_OFFSET_TEXT))
    d2 = F.when(dec, F.lit(CAP_OFFSET_TEXT)).otherwise(F.lit(CAP_DEBIT_TEXT))
    amt = F.col("amount_cents")
    rnd = F.col("rounding_cents")
    C, Fa = F.col("house_correction"), F.col("_fc")
    lines = F.filter(F.array(
        _line(1, C, "debit", amt, d1), _line(1, Fa, "credit", amt, d1),
        _line(2, Fa, "debit", amt, d2), _line(2, C, "credit", amt, d2),
        _line(3, C, "debit", rnd, F.lit(ROUNDING_TEXT)), _line(3, Fa, "credit", rnd, F.lit(ROUNDING_TEXT))),
        lambda x: (x.step < 3) | (x.amount > 0))
    out = p.select("flight_id", F.inline(lines))
    return out.select("flight_id", "step", "account_id", "side",
                      F.col("amount").cast("decimal(20,10)").alias("amount"), "description")


def as_journal_lines(lines: DataFrame, posted_at) -> DataFrame:
    """New batch lines in the journal's shape, created at ``posted_at`` (after all others)."""
    ts = F.lit(posted_at).cast("timestamp_ntz")
    return lines.select(F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("bigint").alias("entry_id"),
                        "account_id", "side", F.col("amount").cast("decimal(20,10)").alias("amount"),
                        "description", F.to_date(ts).alias("entry_date"), ts.alias("created_at"))


def cap_correction_audit(plan: DataFrame, final_snapshot: DataFrame, final_budget: DataFrame) -> DataFrame:
    """Each plan row with balance, budget and server balance recomputed after its lines are applied."""
    b = final_budget.groupBy("flight_id").agg(trunc_cents(F.sum("budget_cents")).alias("final_budget"))
    s = final_snapshot.select("flight_id", F.col("flight_balance").alias("final_balance"),
                              trunc_cents(F.col("revenue_cents")).alias("_rev"))
    j = plan.join(s, "flight_id", "left").join(b, "flight_id", "left")
    return j.select(*plan.columns, "final_balance", "final_budget",
                    (F.col("final_budget") - F.col("_rev")).alias("final_server_balance"))


def _defund_core(rows: DataFrame, accounts: DataFrame, totals: DataFrame, owner_type: str, id_col: str) -> DataFrame:
    """Per (owner, fund): ledger balance; a positive one is returned to the house account of the fund."""
    funds = F.explode(F.array(F.lit("cash"), F.lit("promo"))).alias("fund")
    r = _with_house(rows.select("*", funds), accounts)
    acc = (accounts.where(F.col("owner_type") == owner_type).groupBy(F.col("owner_id").alias(id_col), "fund")
                   .agg(F.min("account_id").alias("_acc")))
    r = r.join(acc, [id_col, "fund"], "left").join(totals.withColumnRenamed("account_id", "_acc"), "_acc", "left")
    bal = F.when(F.col("_acc").isNotNull(), F.coalesce(F.col("balance"), F.lit(0)))
    house = F.when(F.col("fund") == "cash", F.col("house_cash")).otherwise(F.col("house_promo"))
    pos = bal > 0
    return r.select("*", bal.cast(CENTS_SUM).alias("_bal"),
                    F.when(pos, F.col("_acc")).alias("debit_account"),
                    F.when(pos, house).alias("credit_account"),
                    F.when(pos, bal).cast(CENTS_SUM).alias("amount_"))


def defund_campaigns(campaigns: DataFrame, flights: DataFrame, accounts: DataFrame, totals: DataFrame,
                     region_ids) -> DataFrame:
    """Per campaign in the regions and fund: positive ledger balance of its flight's account -> house."""
    c = campaigns.where(F.col("region_id").isin(*region_ids)).select("campaign_id", "region_id")
    fl = flights.groupBy("campaign_id").agg(F.min("flight_id").alias("flight_id"))
    c = c.join(fl, "campaign_id", "left")
    r = _defund_core(c, accounts, totals, "flight", "flight_id")
    error = (F.when(F.col("flight_id").isNull(), F.lit("campaign has no flight"))
              .when(F.col("_acc").isNull(), F.concat(F.lit("flight has no "), F.col("fund"), F.lit(" account"))))
    return r.select("campaign_id", "flight_id", "region_id", "fund", F.col("_bal").alias("balance"),
                    "debit_account", "credit_account", F.col("amount_").alias("amount"), error.alias("error"))


def defund_organizations(campaigns: DataFrame, accounts: DataFrame, totals: DataFrame, region_ids) -> DataFrame:
    """Per organization owning a campaign in the ordered region list, and fund, drained once.

    The organization is labelled with the first list entry among its
    campaigns' regions.
    """
    order = F.array(*[F.lit(int(r)) for r in region_ids])
    c = campaigns.where(F.col("region_id").isin(*region_ids))
    orgs = (c.groupBy("org_id").agg(F.min(F.struct(F.array_position(order, F.col("region_id")).alias("p"),
                                                   F.col("region_id").alias("r"))).alias("_first"))
             .select("org_id", F.col("_first.r").alias("region_id")))
    r = _defund_core(orgs, accounts, totals, "organization", "org_id")
    error = F.when(F.col("_acc").isNull(), F.concat(F.lit("organization has no "), F.col("fund"), F.lit(" account")))
    return r.select("org_id", "region_id", "fund", F.col("_bal").alias("balance"), "debit_account",
                    "credit_account", F.col("amount_").alias("amount"), error.alias("error"))


def defund_lines(report: DataFrame, key_cols: list[str]) -> DataFrame:
    """Journal lines for the rows of a defunding report that have an amount."""
    r = report.where(F.col("amount").isNotNull())
    lines = F.array(_line(1, F.col("debit_account"), "debit", F.col("amount"), F.lit(DEFUND_TEXT)),
                    _line(1, F.col("credit_account"), "credit", F.col("amount"), F.lit(DEFUND_TEXT)))
    return r.select(*key_cols, "fund", F.inline(lines))


def entry_keys(lines: DataFrame, batch_id: str, key_cols: list[str]) -> DataFrame:
    """Give each line its entry key: batch id and the columns that identify the entry."""
    parts = [F.lit(batch_id)] + [F.col(c).cast("string") for c in key_cols]
    return lines.withColumn("entry_key", F.concat_ws(":", *parts))


def unbalanced_entries(keyed: DataFrame) -> DataFrame:
    """Entries whose debits and credits differ, with both totals."""
    return (keyed.groupBy("entry_key")
                 .agg(F.sum(F.when(F.col("side") == "debit", F.col("amount"))).alias("debits"),
                      F.sum(F.when(F.col("side") == "credit", F.col("amount"))).alias("credits"))
                 .where(~F.col("debits").eqNullSafe(F.col("credits"))))


JOURNAL_STORE_COLUMNS = ["entry_key", "account_id", "side", "amount", "description"]


def post_entries(journal: DataFrame, posted: DataFrame, keyed: DataFrame) -> DataFrame:
    """The journal with the batch's new entries added.

    ``journal`` is the base journal, ``posted`` the store of entries posted
    earlier (entry_key, account_id, side, amount, description).  New entries
    must balance and must not already be in the store.  new_line marks the
    rows added by this batch.
    """
    bad = unbalanced_entries(keyed).select("entry_key")
    done = posted.select("entry_key").distinct()
    new = (keyed.join(bad, "entry_key", "left_anti").join(done, "entry_key", "left_anti")
                .select("entry_key", "account_id", "side", F.col("amount").cast("decimal(20,10)").alias("amount"),
                        "description", F.lit(True).alias("new_line")))
    base = journal.select(F.concat(F.lit("entry:"), F.col("entry_id").cast("string")).alias("entry_key"),
                          "account_id", "side", "amount", "description", F.lit(False).alias("new_line"))
    old = posted.select(*JOURNAL_STORE_COLUMNS, F.lit(False).alias("new_line"))
    return base.unionByName(old).unionByName(new)
