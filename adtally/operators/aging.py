"""How old unspent money is: an account's debits use up its credits, oldest first.

On a line of money, the n-th credit of an account ends where all credits up to it
sum to, and the n-th debit likewise.  A credit is used up by the first debit that
ends at or after its own end.  A busy account has too many lines for one task, so
each side is cut into hours of the clock, and the two sides meet in cells of one
credit hour and one debit hour.  Whole accounts are only ever sorted by hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import CENTS_ACC, CENTS_SUM, cents_sum
from ..session import ensure_checkpoint_dir
from .ledger import OWNER_TYPES

# Stands for the hour after an account's last one.
NO_HOUR = 2**31 - 1


def _first_reached(rows: DataFrame, marks: DataFrame, keys: list[str]) -> DataFrame:
    """Add the least ``mark`` among those of the same keys whose ``at`` is at least the row's, NULL if none is."""
    reached = Window.partitionBy(*keys).orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = rows.withColumn("_asks", F.lit(True)).unionByName(marks.select(*keys, "at", "mark"), allowMissingColumns=True)
    return both.withColumn("mark", F.min("mark").over(reached)).where("_asks").drop("_asks")


def _hour_ends(lines: DataFrame) -> DataFrame:
    """Where each hour of an account's side starts and ends on its line of money."""
    through = Window.partitionBy("account_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = lines.groupBy("account_id", "hour").agg(cents_sum(F.col("amount")).alias("_total"))
    hours = hours.withColumn("at", F.sum("_total").over(through).cast(CENTS_ACC))
    return hours.select("account_id", "hour", "at", (F.col("at") - F.col("_total")).cast(CENTS_ACC).alias("start"))


def _placed(lines: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``at``, the sum of the account's lines of this side up to and including each line."""
    inside = (Window.partitionBy("account_id", "hour").orderBy("created_at", "line_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (lines.withColumn("_in", F.sum("amount").over(inside).cast(CENTS_ACC)).join(ends.drop("at"), ["account_id", "hour"])
            .withColumn("at", (F.col("start") + F.col("_in")).cast(CENTS_ACC)).drop("start", "_in"))


def _met_hour(lines: DataFrame, ends: DataFrame, other_ends: DataFrame) -> DataFrame:
    """Add as ``met`` the hour in which the other side's sum first reaches that of each line.

    Within an hour, that is one of the other side's hours that end in it, or the first that ends later.
    """
    account = ["account_id"]
    as_marks = lambda hours: hours.select("account_id", "at", F.col("hour").alias("mark"))
    within = _first_reached(other_ends.select("account_id", "at", F.col("hour").alias("met")), as_marks(ends), account)
    later = _first_reached(ends.select("account_id", "hour", "at"), as_marks(other_ends), account)
    marks = within.where("mark IS NOT NULL").select("account_id", F.col("mark").alias("hour"), "at", F.col("met").alias("mark"))
    marks = marks.unionByName(later.where("mark IS NOT NULL"))
    return (_first_reached(lines, marks, ["account_id", "hour"])
            .withColumn("met", F.coalesce("mark", F.lit(NO_HOUR))).drop("mark"))


def funds_aging(postings: DataFrame) -> DataFrame:
    """What spending has left of each credit to a flight or organization, and since when nothing is left.

    Debits of all time count, also those before the credit.  Lines of another
    side, or with an amount that isn't above 0, count nowhere.
    """
    hour = F.unix_date(F.to_date("created_at")) * 24 + F.hour("created_at")
    lines = postings.where(F.col("owner_type").isin(*OWNER_TYPES) & (F.col("amount") > 0)).withColumn("hour", hour)
    credits = lines.where(F.col("side") == "credit").select("line_id", "account_id", "owner_type", "owner_id", "fund", "created_at", "amount", "hour")
    debits = lines.where(F.col("side") == "debit").select("line_id", "account_id", "created_at", "amount", "hour")
    # Kept, as each is read several times and derives from the whole journal.
    ensure_checkpoint_dir(postings.sparkSession)
    credit_ends, debit_ends = _hour_ends(credits).checkpoint(), _hour_ends(debits).checkpoint()

    spent = debit_ends.groupBy("account_id").agg(F.max("at").alias("spent"))
    placed = _placed(credits, credit_ends.join(spent, "account_id", "left"))
    cell = ["account_id", "credit_hour", "debit_hour"]
    credits = (_met_hour(placed, credit_ends, debit_ends)
               .withColumnsRenamed({"hour": "credit_hour", "met": "debit_hour"}).checkpoint())
    debits = (_met_hour(_placed(debits, debit_ends), debit_ends, credit_ends)
              .withColumnsRenamed({"hour": "debit_hour", "met": "credit_hour"}).withColumnRenamed("created_at", "mark").checkpoint())

    # A credit is used up by a debit of its cell, or else by the first debit of the same hour in a later cell.
    first = debits.groupBy(*cell).agg(F.min("mark").alias("mark")).withColumn("at", F.col("credit_hour"))
    ends = credits.groupBy(*cell).agg(F.max("at").alias("end")).withColumn("at", F.col("credit_hour") + 1)
    later = _first_reached(ends, first, ["account_id", "debit_hour"])
    marks = debits.select(*cell, "at", "mark").unionByName(later.select(*cell, F.col("end").alias("at"), "mark"))
    aged = _first_reached(credits, marks, cell)

    zero = F.lit(0).cast(CENTS_ACC)
    left_for_it = (F.coalesce("spent", zero) - F.col("at") + F.col("amount")).cast(CENTS_ACC)
    aged = aged.withColumn("used", F.least(F.col("amount").cast(CENTS_ACC), F.greatest(zero, left_for_it)))
    remaining = (F.col("amount") - F.col("used")).cast(CENTS_SUM)
    return aged.select("line_id", "owner_type", "owner_id", "fund", "created_at", "amount", F.col("used").cast(CENTS_SUM).alias("used"),
                       remaining.alias("remaining"), F.when(remaining == 0, F.greatest("created_at", "mark")).alias("used_up_at"))


def unspent_by_month(aged: DataFrame) -> DataFrame:
    """Money left per owner, fund and month in which it was credited."""
    return (aged.where(F.col("remaining") > 0)
            .groupBy("owner_type", "owner_id", "fund", F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(cents_sum(F.col("remaining")).alias("remaining")))
