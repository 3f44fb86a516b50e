"""How loans end: default and prepayment as competing outcomes, and the histories before a default."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions import periods as pr
from loanrisk.functions import status as st
from loanrisk.operators.history import PERIOD, STATUS, loan_months
from loanrisk.schema import KEY

PREPAID_CODE = "01"
# Share of the defaulted loans that a delinquency path needs to be reported.
PATH_SUPPORT = 0.01


def _flagged_months(performance: DataFrame) -> DataFrame:
    """One row per loan and readable month, with its default flag."""
    months = loan_months(performance.where(pr.is_period(PERIOD)), [STATUS, "zero_balance_code"])
    return months.withColumns(
        {"month": pr.month_number(PERIOD), "flag": st.default_flag(STATUS, "zero_balance_code") == 1}
    )


def outcome_times(performance: DataFrame) -> DataFrame:
    """Per loan the months from its first report to its outcome: columns key, t, outcome.

    ``outcome`` is 'default' or 'prepaid', whichever comes first. A loan without either has
    none, and its time ends with its last report.
    """
    outcome = F.when(F.col("flag"), "default").when(F.col("zero_balance_code") == PREPAID_CODE, "prepaid")
    months = _flagged_months(performance).select(KEY, "month", outcome.alias("outcome"))
    loans = months.groupBy(KEY).agg(
        F.min("month").alias("start"),
        F.max("month").alias("last"),
        F.min(F.when(F.col("outcome").isNotNull(), F.struct("month", "outcome"))).alias("end"),
    )
    return loans.select(KEY, (F.coalesce("end.month", "last") - F.col("start")).alias("t"), "end.outcome")


def cumulative_incidence(times: DataFrame) -> DataFrame:
    """Aalen-Johansen shares of loans defaulted, prepaid and still open, by months since first report.

    A loan that prepays can no longer default, so it counts as an outcome of its own and not
    as a loan lost from view. The three shares of a month sum to 1.
    """
    count = lambda outcome: F.count_if(F.col("outcome") == outcome)
    ended = times.groupBy("t").agg(
        F.count("*").alias("ended"), count("default").alias("defaults"), count("prepaid").alias("prepayments")
    )
    # One row per month of the observed span: few rows, however many loans there are.
    grid = ended.agg(F.max("t").alias("last")).where("last IS NOT NULL")
    grid = grid.select(F.explode(F.sequence(F.lit(0), "last")).alias("t")).join(ended, "t", "left").fillna(0)
    by_time = Window.orderBy("t")
    risk = grid.withColumn("at_risk", F.sum("ended").over(Window.orderBy(F.desc("t"))))
    stay = 1 - (F.col("defaults") + F.col("prepayments")) / F.col("at_risk")
    shares = risk.withColumn("open_share", F.product(stay).over(by_time))
    shares = shares.withColumn("before", F.coalesce(F.lag("open_share").over(by_time), F.lit(1.0)))
    incidence = lambda n: F.sum(F.col("before") * F.col(n) / F.col("at_risk")).over(by_time)
    return shares.select(
        F.col("t").cast("int"),
        "at_risk",
        "defaults",
        "prepayments",
        "open_share",
        incidence("defaults").alias("default_incidence"),
        incidence("prepayments").alias("prepay_incidence"),
    )


def delinquency_histories(performance: DataFrame) -> DataFrame:
    """How many loans share each delinquency history: columns states, defaulted, loans.

    ``states`` holds a loan's buckets in order of the months, up to its first default month,
    with equal neighbours merged. Most loans share a few histories, so what follows works on
    far fewer rows than there are loans.
    """
    state = F.when(F.col("flag"), "default").otherwise(st.delinquency_bucket(STATUS))
    months = _flagged_months(performance).select(KEY, "month", state.alias("state"))
    in_order = Window.partitionBy(KEY).orderBy("month")
    changes = months.withColumn("previous", F.lag("state").over(in_order)).where("previous IS NULL OR state <> previous")
    loans = changes.groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct("month", "state"))).alias("changes"),
        F.min(F.when(F.col("state") == "default", F.col("month"))).alias("default_month"),
    )
    before = F.filter("changes", lambda x: F.col("default_month").isNull() | (x["month"] < F.col("default_month")))
    histories = loans.select(before["state"].alias("states"), F.col("default_month").isNotNull().alias("defaulted"))
    return histories.groupBy("states", "defaulted").agg(F.count("*").alias("loans"))


def delinquency_paths(histories: DataFrame, support: float = PATH_SUPPORT) -> DataFrame:
    """The runs of states that come right before at least ``support`` of all defaults.

    Returns path, defaulted_loans (loans whose history ends in the path and then defaults),
    passing_loans (loans whose history holds the path anywhere) and default_share, their ratio.
    """
    n = F.size("states")
    upto = lambda last: F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    path = lambda start, length: F.array_join(F.slice("states", start, length), ">")

    defaulted = histories.where("defaulted")
    total = defaulted.agg(F.sum("loans").alias("total"))
    endings = defaulted.select("loans", F.explode(F.transform(upto(n), lambda i: path(i, n - i + 1))).alias("path"))
    endings = endings.groupBy("path").agg(F.sum("loans").alias("defaulted_loans"))
    # Each default supports one path per length, so at most (longest history / support) paths remain.
    frequent = endings.crossJoin(total).where(F.col("defaulted_loans") >= support * F.col("total")).drop("total")
    longest = frequent.agg(F.max(F.size(F.split("path", ">"))).alias("longest"))

    runs = F.transform(upto(n), lambda i: F.transform(upto(F.least("longest", n - i + 1)), lambda k: path(i, k)))
    held = histories.crossJoin(longest).where("longest IS NOT NULL")
    held = held.select("loans", F.explode(F.array_distinct(F.flatten(runs))).alias("path"))
    passing = held.join(F.broadcast(frequent), "path").groupBy("path", "defaulted_loans").agg(F.sum("loans").alias("passing_loans"))
    return passing.withColumn("default_share", F.col("defaulted_loans") / F.col("passing_loans"))
