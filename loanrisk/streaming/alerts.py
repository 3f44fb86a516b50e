"""Alerts from the monthly stream: first defaults, and open loans that stop reporting.

The query keeps a few values per loan in its checkpoint. A loan's silence is noticed by a
timer, so it needs no further row of that loan: the rows of all loans move the clock on.
Loans are dealt into groups, each with one state and one timer, and a group's loans are
worked on together: a call for every single loan would take far longer than its few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions import periods as pr
from loanrisk.functions import status as st
from loanrisk.operators.history import STATUS
from loanrisk.schema import KEY

SILENT_DAYS = 90
SILENCE = SILENT_DAYS * pr.MICROS_PER_DAY
ALERTS = f"{KEY} string, alert string, alert_at timestamp"
LOAN_GROUPS = 2048
# Per loan the micros of its last row, whether it is closed or defaulted, and whether its silence since then is reported.
GROUP_STATE = f"{KEY} array<string>, last array<long>, closed array<boolean>, defaulted array<boolean>, reported array<boolean>"


def _deliveries(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """One row per loan and time of delivery, in this order; rows without a key are left out."""
    by = [KEY, "micros"]
    merged = lambda rows: rows.groupby(by, as_index=False)[["closed", "defaulted"]].any()
    return merged(pd.concat([merged(chunk) for chunk in chunks]))


def _news(loans: pd.DataFrame, rows: pd.DataFrame) -> tuple[pd.DataFrame, list[pd.DataFrame]]:
    """The new state of the loans in ``rows``, and their alerts. ``loans`` is the state before."""
    before = rows[[KEY]].merge(loans, "left", KEY)
    flags = {c: before[c].eq(True).to_numpy() for c in ("closed", "defaulted", "reported")}
    last = before["last"].fillna(-1).to_numpy(np.int64)
    rows = rows.assign(last=last, later=rows["micros"].to_numpy() > last)

    first = rows[rows["defaulted"] & ~flags["defaulted"]].drop_duplicates(KEY)
    alerts = [pd.DataFrame({KEY: first[KEY], "alert": "default", "at": first["micros"]})]

    closing = rows["micros"].where(rows["closed"]).groupby(rows[KEY]).transform("min").fillna(np.inf)
    open_until = np.where(flags["closed"], -np.inf, closing)
    # Rows are in order, so the row before a later one is the loan's last row so far, or that of its state.
    previous = np.maximum(rows.groupby(KEY)["micros"].shift(fill_value=-1).to_numpy(), last)
    silent = rows["later"] & (previous >= 0) & (rows["micros"] - previous > SILENCE) & (previous < open_until)
    silent &= ~(flags["reported"] & (previous == last))
    alerts.append(pd.DataFrame({KEY: rows[KEY][silent], "alert": "silent", "at": previous[silent] + SILENCE}))

    rows["last"] = np.maximum(rows["micros"], last)
    rows["closed"] |= flags["closed"]
    rows["defaulted"] |= flags["defaulted"]
    rows["reported"] = flags["reported"] & ~rows["later"]
    how = {"last": "max", "closed": "any", "defaulted": "any", "reported": "all"}
    return rows.groupby(KEY, as_index=False).agg(how), alerts


def _watch(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Alerts of a group of loans for its new rows, and for the loans whose time is up."""
    names = [KEY, "last", "closed", "defaulted", "reported"]
    loans = pd.DataFrame(dict(zip(names, state.get if state.exists else [[]] * len(names))))
    loans = loans.astype({KEY: object, "last": np.int64, "closed": bool, "defaulted": bool, "reported": bool})
    news, alerts = loans[:0], []
    rows = loans[:0] if state.hasTimedOut else _deliveries(chunks)
    if len(rows):
        news, alerts = _news(loans, rows)
        loans = loans[~loans[KEY].isin(news[KEY])]

    now = state.getCurrentWatermarkMs()
    up = ~loans["closed"] & ~loans["reported"] & ((loans["last"] + SILENCE) // 1000 < now)
    alerts.append(pd.DataFrame({KEY: loans[KEY][up], "alert": "silent", "at": loans["last"][up] + SILENCE}))
    loans = pd.concat([loans.assign(reported=loans["reported"] | up), news])
    state.update(tuple(loans[name].tolist() for name in names))
    waiting = loans["last"][~loans["closed"] & ~loans["reported"]]
    if len(waiting):
        state.setTimeoutTimestamp(max(int(waiting.min() + SILENCE) // 1000, now + 1))
    alerts = pd.concat(alerts)
    if len(alerts):
        yield pd.DataFrame({KEY: alerts[KEY], "alert": alerts["alert"], "alert_at": pd.to_datetime(alerts["at"].astype(np.int64), unit="us")})


def default_alerts(stream: DataFrame) -> DataFrame:
    """Alerts for a stream of monthly rows in order of delivery: columns key, alert, alert_at.

    'default' comes once per loan, at the delivery of its first default month. 'silent' comes
    when more than 90 days pass without any row of a loan that has no zero-balance code yet,
    dated 90 days after its last row. Rows may come up to a day out of order between batches.
    Rows without a key only move the clock on.
    """
    # The clock runs a day ahead and waits for a day, so it stands at the latest delivery.
    rows = stream.select(
        F.pmod(F.xxhash64(KEY), F.lit(LOAN_GROUPS)).alias("loans"),
        KEY,
        F.unix_micros("delivered_at").alias("micros"),
        (st.default_flag(STATUS, "zero_balance_code") == 1).alias("defaulted"),
        F.col("zero_balance_code").isNotNull().alias("closed"),
        (F.col("delivered_at") + F.expr("INTERVAL 1 DAY")).alias("clock"),
    ).withWatermark("clock", "1 day")
    return rows.groupBy("loans").applyInPandasWithState(_watch, ALERTS, GROUP_STATE, "append", "EventTimeTimeout")
