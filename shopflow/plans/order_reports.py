"""Reports over stored orders and accounts.

Order records may be re-sent: copies are identical and share ``order_id``, so every
report first keeps one record per order id. That is a shuffle on ``order_id`` only,
which later joins and aggregations on other keys cannot avoid anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import ntz, whole_seconds_between
from shopflow.operators.keys import previous_in_groups, running_sum_within_groups
from shopflow.operators.layout import clustered_write
from shopflow.sources.lookups import CANCELLED_STATUS
from shopflow.sources.storage import new_folder
from shopflow.sources.tables import read_table

LATE_AFTER_SECONDS = 24 * 3600
DATE_RANGE = ("2023-12-01 00:00:00", "2024-01-01 00:00:00")


def one_record_per_order(orders: DataFrame) -> DataFrame:
    """Keep one record per order id (re-sent copies are identical)."""
    return orders.dropDuplicates(["order_id"])


def user_order_summary(orders: DataFrame) -> DataFrame:
    """Per account: orders, cancelled orders, spend on other orders, first and last date."""
    o = one_record_per_order(orders)
    cancelled = F.col("status_id") == CANCELLED_STATUS
    return o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(cancelled, F.lit(1))).alias("n_cancelled"),
        F.coalesce(F.sum(F.when(~cancelled, F.col("order_total"))), F.lit(0)).cast("decimal(20,2)").alias("total_spent"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )


def daily_order_revenue(orders: DataFrame) -> DataFrame:
    """Orders and exact revenue per calendar day and status."""
    o = one_record_per_order(orders)
    return o.groupBy(F.to_date("order_date").alias("day"), "status_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("order_total").cast("decimal(20,2)").alias("revenue")
    )


def payment_mix(orders: DataFrame, methods: DataFrame) -> DataFrame:
    """Orders and revenue per payment type of the payment method used."""
    o = one_record_per_order(orders)
    m = methods.select(F.col("user_payment_id").alias("_pm"), "payment_type_id").dropDuplicates(["_pm"])
    joined = o.join(m, o["payment_method_id"] == m["_pm"], "left")
    return joined.groupBy("payment_type_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("order_total").cast("decimal(20,2)").alias("revenue")
    )


def orders_after_deletion(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders dated after their account was deleted."""
    o = one_record_per_order(orders)
    u = users.where(F.col("deleted_at").isNotNull()).select(F.col("user_id").alias("_uid"), "deleted_at")
    joined = o.join(u, (o["user_id"] == u["_uid"]) & (u["deleted_at"] < o["order_date"]))
    return joined.select("order_id", "user_id", "order_date", "deleted_at")


def users_without_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Active accounts that never placed an order."""
    active = users.where(F.col("is_active"))
    return active.join(orders.select("user_id"), "user_id", "left_anti").select("user_id", "email", "created_at")


ORDER_SEQUENCE = ["order_date", "order_id"]


def order_intervals(orders: DataFrame) -> DataFrame:
    """Each order with the same account's previous order and the whole seconds since it.

    The previous order is found by position in the global (user, date, id) order, so an
    account with a large share of all orders is still spread over many tasks.
    """
    o = one_record_per_order(orders).select("order_id", "user_id", "order_date")
    linked = previous_in_groups(o, ["user_id"], ORDER_SEQUENCE, ["order_id", "order_date"])
    return linked.select(
        "order_id", "user_id", "order_date", F.col("prev_order_id"),
        whole_seconds_between(F.col("prev_order_date"), F.col("order_date")).alias("gap_seconds"),
    )


def running_spend(orders: DataFrame) -> DataFrame:
    """Each order with the account's cumulative spend up to and including it (skew-safe)."""
    o = one_record_per_order(orders).select("order_id", "user_id", "order_date",
                                            F.col("order_total").cast("decimal(38,2)").alias("order_total"))
    summed = running_sum_within_groups(o, ["user_id"], ORDER_SEQUENCE, "order_total", "running_total")
    return summed.select("order_id", "user_id", "order_date", F.col("running_total").cast("decimal(20,2)"))


def signup_cohort_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Ordering accounts and orders per signup-month cohort and order month."""
    o = one_record_per_order(orders).select("order_id", "user_id", "order_date")
    u = users.select(F.col("user_id").alias("_uid"), "created_at")
    joined = o.join(u, o["user_id"] == u["_uid"])
    return joined.groupBy(
        F.trunc("created_at", "month").alias("cohort_month"), F.trunc("order_date", "month").alias("order_month")
    ).agg(F.countDistinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_orders"))


def late_order_records(orders: DataFrame) -> DataFrame:
    """Records that arrived more than a day after their order, or before it."""
    o = one_record_per_order(orders).where(F.col("created_at").isNotNull())
    late = (F.col("created_at") > F.col("order_date") + F.expr("INTERVAL 24 HOURS")) | (
        F.col("created_at") < F.col("order_date")
    )
    return o.where(late).select(
        "order_id", "user_id", "order_date", "created_at",
        whole_seconds_between("order_date", "created_at").alias("lag_seconds"),
    )


def user_order_history(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every order (one record per id) with its account's email (NULL if unknown)."""
    o = one_record_per_order(orders).select("order_id", "user_id", "order_date", "order_total", "status_id")
    u = users.select(F.col("user_id").alias("_uid"), "email").dropDuplicates(["_uid"])
    joined = o.join(u, o["user_id"] == u["_uid"], "left")
    return joined.select("order_id", "user_id", "email", "order_date", "order_total", "status_id")


def orders_in_date_range(by_date: DataFrame, start: str = DATE_RANGE[0], end: str = DATE_RANGE[1]) -> DataFrame:
    """Order records with start <= order_date < end, from a copy clustered by order date."""
    return by_date.where((F.col("order_date") >= ntz(start)) & (F.col("order_date") < ntz(end)))


# --- jobs over a table folder ---------------------------------------------------------

def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_order")


def run_user_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order summary per account."""
    return user_order_summary(_orders(spark, tables_dir))


def run_daily_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per day and status."""
    return daily_order_revenue(_orders(spark, tables_dir))


def run_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per payment type."""
    return payment_mix(_orders(spark, tables_dir), read_table(spark, tables_dir, "user_payment_method"))


def run_orders_after_deletion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders placed after account deletion."""
    return orders_after_deletion(_orders(spark, tables_dir), read_table(spark, tables_dir, "site_user"))


def run_users_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active accounts without orders."""
    return users_without_orders(read_table(spark, tables_dir, "site_user"), _orders(spark, tables_dir))


def run_order_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous order and gap per order."""
    return order_intervals(_orders(spark, tables_dir))


def run_running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative spend per order."""
    return running_spend(_orders(spark, tables_dir))


def run_signup_cohort_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per signup cohort and order month."""
    return signup_cohort_orders(read_table(spark, tables_dir, "site_user"), _orders(spark, tables_dir))


def run_late_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records that arrived late or too early."""
    return late_order_records(_orders(spark, tables_dir))


def run_user_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order history with emails, written clustered by user and sorted by order date."""
    history = user_order_history(_orders(spark, tables_dir), read_table(spark, tables_dir, "site_user"))
    return clustered_write(history, new_folder(spark, "user_order_history"), ["user_id", "order_date", "order_id"])


def run_orders_in_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December 2023 order records, served from a copy clustered by order date."""
    by_date = clustered_write(_orders(spark, tables_dir), new_folder(spark, "shop_order_by_date"), ["order_date", "order_id"])
    return orders_in_date_range(by_date)


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

_ONE = "(SELECT * FROM shop_order QUALIFY row_number() OVER (PARTITION BY order_id) = 1)"

# Order summary per account.
USER_ORDER_SUMMARY_SQL = f"""SELECT user_id, count(*) AS n_orders, count(*) FILTER (WHERE status_id = 5) AS n_cancelled,
  CAST(coalesce(sum(order_total) FILTER (WHERE status_id <> 5), 0) AS DECIMAL(20,2)) AS total_spent,
  min(order_date) AS first_order_at, max(order_date) AS last_order_at FROM {_ONE} GROUP BY user_id"""

# Orders and revenue per day and status.
DAILY_ORDER_REVENUE_SQL = f"""SELECT CAST(order_date AS DATE) AS day, status_id, count(*) AS n_orders,
  CAST(sum(order_total) AS DECIMAL(20,2)) AS revenue FROM {_ONE} GROUP BY 1, 2"""

# Orders and revenue per payment type.
PAYMENT_MIX_SQL = f"""SELECT m.payment_type_id, count(*) AS n_orders, CAST(sum(o.order_total) AS DECIMAL(20,2)) AS revenue
FROM {_ONE} o LEFT JOIN (SELECT * FROM user_payment_method QUALIFY row_number() OVER (PARTITION BY user_payment_id) = 1) m
  ON o.payment_method_id = m.user_payment_id GROUP BY 1"""

# Orders placed after account deletion.
ORDERS_AFTER_DELETION_SQL = f"""SELECT o.order_id, o.user_id, o.order_date, u.deleted_at FROM {_ONE} o
JOIN site_user u ON u.user_id = o.user_id AND u.deleted_at IS NOT NULL AND u.deleted_at < o.order_date"""

# Active accounts without orders.
USERS_WITHOUT_ORDERS_SQL = """SELECT user_id, email, created_at FROM site_user u WHERE is_active
  AND NOT EXISTS (SELECT 1 FROM shop_order o WHERE o.user_id = u.user_id)"""

# Previous order and gap per order.
ORDER_INTERVALS_SQL = f"""SELECT order_id, user_id, order_date,
  lag(order_id) OVER w AS prev_order_id,
  CAST(floor(epoch_us(order_date - lag(order_date) OVER w) / 1000000) AS BIGINT) AS gap_seconds
FROM {_ONE} WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id)"""

# Cumulative spend per order.
RUNNING_SPEND_SQL = f"""SELECT order_id, user_id, order_date,
  CAST(sum(order_total) OVER (PARTITION BY user_id ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(20,2)) AS running_total FROM {_ONE}"""

# Orders per signup cohort and order month.
SIGNUP_COHORT_ORDERS_SQL = f"""SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS cohort_month,
  CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, count(DISTINCT o.user_id) AS n_users, count(*) AS n_orders
FROM {_ONE} o JOIN site_user u ON u.user_id = o.user_id GROUP BY 1, 2"""

# Late or early order records.
LATE_ORDER_RECORDS_SQL = f"""SELECT order_id, user_id, order_date, created_at,
  CAST(trunc(epoch_us(created_at - order_date) / 1000000) AS BIGINT) AS lag_seconds
FROM {_ONE} WHERE created_at IS NOT NULL
  AND (created_at > order_date + INTERVAL 24 HOUR OR created_at < order_date)"""

# Order history with account emails.
USER_ORDER_HISTORY_SQL = f"""SELECT o.order_id, o.user_id, u.email, o.order_date, o.order_total, o.status_id FROM {_ONE} o
LEFT JOIN (SELECT user_id, any_value(email) AS email FROM site_user GROUP BY user_id) u ON u.user_id = o.user_id"""

# December 2023 order records (all copies).
ORDERS_IN_DATE_RANGE_SQL = """SELECT * FROM shop_order
WHERE order_date >= TIMESTAMP '2023-12-01 00:00:00' AND order_date < TIMESTAMP '2024-01-01 00:00:00'"""
