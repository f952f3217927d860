"""Reports on the bonus programme."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState
from tiffin.functions.payouts import MONEY
from tiffin.operators.lookup import lookup

# The rank table does not grow with data volume. It is collected into a single expression, so its size is checked.
_MAX_RANKS = 1000


def earned_ranks(
    current: CurrentState, accounts: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Return each user's spend across all accounts, net of bonuses, and the highest rank it qualifies for."""
    lines = _closed_lines(current, "total_sum", "bonus_payment")
    account_spend = lines.groupBy(F.col("bonus_user_id").alias("id")).agg(
        F.expr("sum(total_sum - bonus_payment) AS paid")
    )
    users = (
        accounts.where("order_user_id IS NOT NULL")
        .join(account_spend, "id", "left")
        .groupBy(F.col("order_user_id").alias("user_key"))
        .agg(
            F.count("*").alias("accounts"),
            F.zeroifnull(F.sum("paid")).cast(MONEY).alias("paid_sum"),
        )
    )
    ranked = with_rank(users, ranks)
    return ranked.selectExpr(
        "user_key",
        "accounts",
        "paid_sum",
        "id AS rank_id",
        "name AS rank_name",
        "bonus_percent",
    )


def with_rank(users: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add the rank with the highest threshold at or below `paid_sum`, or nulls if none. Break ties by lowest id."""
    rank_rows = ranks.select("min_payment_threshold", "id").take(_MAX_RANKS + 1)
    if len(rank_rows) > _MAX_RANKS:
        raise ValueError(f"a bonus programme has at most {_MAX_RANKS} ranks")
    sorted_ranks = sorted(
        rank_rows, key=lambda row: (-row.min_payment_threshold, row.id)
    )
    rank_cases = (
        F.when(F.col("paid_sum") >= threshold, rank_id)
        for threshold, rank_id in sorted_ranks
    )
    earned_rank_id = F.coalesce(*rank_cases, F.lit(None)).cast("bigint")
    return users.withColumn("id", earned_rank_id).join(F.broadcast(ranks), "id", "left")


def running_balances(current: CurrentState) -> DataFrame:
    """Return daily bonuses granted and spent and the running balance per account. The window has one row per day."""
    lines = _closed_lines(current, "bonus_grant", "bonus_payment")
    daily_totals = lines.groupBy(
        "bonus_user_id", F.col("order_date").cast("date").alias("activity_date")
    ).agg(
        F.sum("bonus_grant").cast(MONEY).alias("granted"),
        F.sum("bonus_payment").cast(MONEY).alias("spent"),
    )
    running_window = Window.partitionBy("bonus_user_id").orderBy("activity_date")
    return daily_totals.withColumn(
        "balance",
        F.sum(F.col("granted") - F.col("spent")).over(running_window).cast(MONEY),
    )


def _closed_lines(current: CurrentState, *amount_columns: str) -> DataFrame:
    return lookup(
        current.paid_lines(["bonus_user_id", *amount_columns]),
        current.closed_orders(),
        "order_key",
    )
