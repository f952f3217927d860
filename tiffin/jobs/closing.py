"""Period close: an append-only journal of payouts to restaurants and couriers.

Each close pays the difference between a payee's cumulative earnings and cumulative payouts. Late corrections are
therefore settled in the next close, and overpayments are carried forward until later earnings offset them.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.unions import labelled_union
from tiffin.reports.ledger import MONTH_COLUMNS
from tiffin.warehouse.catalog import PAYOUT_JOURNAL
from tiffin.warehouse.cursors import Cursor
from tiffin.warehouse.policies import append
from tiffin.warehouse.store import Transaction

CLOSE_CURSOR = Cursor("payout_journal", "last_close", datetime.min)
_PAYEE_KEY_COLUMNS = ["payee_type", "payee_key"]


def close_books(
    tx: Transaction, settlement: DataFrame, ledger: DataFrame, close_date: date
) -> int:
    """Record payouts for the marts' days and months ending before `close_date`. No-op if it is already closed."""
    last_close = CLOSE_CURSOR.read(tx).date()
    if close_date <= last_close:
        return 0
    daily_settlement = settlement.where(F.col("settlement_date") < close_date)
    monthly_ledger = ledger.where(
        F.last_day(F.make_date(*MONTH_COLUMNS, F.lit(1))) < close_date
    )
    rewards = {
        "restaurant": daily_settlement.selectExpr(
            "restaurant_key AS payee_key", "restaurant_reward_sum AS reward"
        ),
        "courier": monthly_ledger.selectExpr(
            "courier_key AS payee_key", "courier_reward_sum AS reward"
        ),
    }
    # Only the last close is needed: it holds the running total for every payee paid so far.
    last_close_entries = tx.read(PAYOUT_JOURNAL).where(
        f"close_date = DATE '{last_close}'"
    )
    entries = labelled_union("payee_type", rewards).unionByName(
        last_close_entries.selectExpr(
            *_PAYEE_KEY_COLUMNS, "paid_before + transfer_sum AS paid"
        ),
        allowMissingColumns=True,
    )
    amount_type = PAYOUT_JOURNAL.columns["transfer_sum"]
    payee_totals = entries.groupBy(_PAYEE_KEY_COLUMNS).agg(
        F.zeroifnull(F.sum("reward")).cast(amount_type).alias("earned_to_date"),
        F.zeroifnull(F.sum("paid")).cast(amount_type).alias("paid_before"),
    )
    amount_due = F.col("earned_to_date") - F.col("paid_before")
    transfers = {
        "transfer_sum": F.greatest(amount_due, F.lit(0)),
        "overpaid_sum": F.greatest(-amount_due, F.lit(0)),
    }
    CLOSE_CURSOR.save(tx, datetime.combine(close_date, time.min))
    return append(
        tx,
        PAYOUT_JOURNAL,
        payee_totals.withColumns({"close_date": F.lit(close_date), **transfers}),
    )
