"""The nine ad-funnel measures of one log row.

Request measures look at ``requestmode`` and ``processnode``; impressions and
clicks at ``requestmode`` and ``iseffective``; the auction measures at the
billing flags.  A row is *billable* when ``iseffective = 1 AND isbilling = 1``
and *won* when it is billable, ``isbid <> 1`` and ``iswin = 1``.  Bid and win
are exclusive branches, so ``wins / bids`` is not a win rate: a row with
``isbid = 1`` and ``iswin = 1`` counts as a bid only, and a won row with
``adorderid = 0`` adds money but no win.  ``processnode`` values other than
1, 2 and 3 count as no request.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = [
    "raw_requests",
    "valid_requests",
    "ad_requests",
    "impressions",
    "clicks",
    "bids",
    "wins",
    "win_spend",
    "ad_payment",
]
COUNT_MEASURES = MEASURES[:7]
MONEY_MEASURES = MEASURES[7:]


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def request_flags() -> dict[str, Column]:
    """Raw, valid and ad request conditions from request mode and process node."""
    rm, pn = _flag("requestmode"), _flag("processnode")
    return {
        "raw_requests": (rm == 1) & pn.isin(1, 2, 3),
        "valid_requests": (rm == 1) & pn.isin(2, 3),
        "ad_requests": (rm == 1) & (pn == 3),
    }


def engagement_flags() -> dict[str, Column]:
    """Impression and click conditions from request mode and effectiveness."""
    rm, effective = _flag("requestmode"), _flag("iseffective")
    return {
        "impressions": (rm == 2) & (effective == 1),
        "clicks": (rm == 3) & (effective == 1),
    }


def billable() -> Column:
    """Effective and billed."""
    return (_flag("iseffective") == 1) & (_flag("isbilling") == 1)


def won() -> Column:
    """Billable, not a bid, and won."""
    return billable() & (_flag("isbid") != 1) & (_flag("iswin") == 1)


def auction_flags() -> dict[str, Column]:
    """Bid and win conditions (bid and win are exclusive branches)."""
    return {
        "bids": billable() & (_flag("isbid") == 1),
        "wins": won() & (_flag("adorderid") != 0),
    }


def measure_columns() -> list[Column]:
    """Per-row values of the nine measures: 0/1 counters and two money amounts."""
    flags = {**request_flags(), **engagement_flags(), **auction_flags()}
    is_won = won()
    cols = [flags[name].cast("int").alias(name) for name in COUNT_MEASURES]
    cols.append(
        F.when(is_won, F.coalesce(F.col("winprice"), F.lit(0.0)) / 1000).otherwise(0.0).alias("win_spend")
    )
    cols.append(
        F.when(is_won, F.coalesce(F.col("adpayment"), F.lit(0.0)) / 1000).otherwise(0.0).alias("ad_payment")
    )
    return cols


def measure_sums(prefix: str = "") -> list[Column]:
    """Aggregates over rows carrying the per-row measures: bigint counts, double money."""
    return [F.sum(f"{prefix}{m}").cast("bigint").alias(m) for m in COUNT_MEASURES] + [
        F.sum(f"{prefix}{m}").cast("double").alias(m) for m in MONEY_MEASURES
    ]
