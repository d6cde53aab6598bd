"""Changes to accounts that reach every table that refers to them: merging and erasing.

Both write the changed tables side by side and show them in one step, so no reader ever meets
an order without its account, or a name that was erased elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.context import DEFAULT_CONTEXT, RunContext
from shopflow.plans.accounts import USER_IDENTITY_CLUSTERS_SQL, lookup_key, reviewer_key, reviewer_key_sql, user_identity_clusters
from shopflow.sources.storage import TableStore, freeze, new_folder
from shopflow.sources.tables import read_table

ERASED = "erased"
STAGED_ID_COLUMNS = ["user_id", "external_user_id"]


def merge_duplicate_accounts(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Merge accounts of one person and move their orders, payment methods and carts.

    The kept account is the person's smallest active one, or the smallest if none is active.
    ``tables`` holds site_user, shop_order, user_payment_method and shopping_cart; rows of
    unknown accounts stay as they are. Returns user_id, merged_user_ids, n_orders,
    n_payment_methods and n_carts of every kept account.
    """
    users = tables["site_user"]
    people = user_identity_clusters(users).select("user_id", "cluster_id")
    active = users.where("is_active").select("user_id").distinct().withColumn("_active", F.lit(True))
    best = people.join(active, "user_id", "left").groupBy("cluster_id").agg(
        F.coalesce(F.min(F.when(F.col("_active"), F.col("user_id"))), F.min("user_id")).alias("kept"))
    moves = freeze(people.join(best, "cluster_id").select(F.col("user_id").alias("_id"), "kept"), "merged")

    paths = {"site_user": store.write_attempt("site_user", users.join(moves.where("_id <> kept"), users["user_id"] == F.col("_id"), "left_anti"))}
    out = moves.groupBy(F.col("kept").alias("user_id")).agg(
        F.array_sort(F.collect_list(F.when(F.col("_id") != F.col("kept"), F.col("_id")))).alias("merged_user_ids"))
    for name, count, rows in (("shop_order", "n_orders", F.countDistinct("order_id")),
                              ("user_payment_method", "n_payment_methods", F.count("*")), ("shopping_cart", "n_carts", F.count("*"))):
        moved = tables[name].join(moves, F.col("user_id") == F.col("_id"), "left")
        paths[name] = store.write_attempt(name, moved.withColumn("user_id", F.coalesce("kept", "user_id")).select(*tables[name].columns))
        # counted per account first, so a busy account sends one row for each task; copies of an order share their account
        counted = tables[name].groupBy("user_id").agg(rows.alias("_n")).join(moves, F.col("user_id") == F.col("_id"))
        out = out.join(counted.groupBy(F.col("kept").alias("user_id")).agg(F.sum("_n").alias(count)), "user_id", "left")
    store.publish_all({}, paths)
    return out.fillna(0, ["n_orders", "n_payment_methods", "n_carts"])


def is_closed():
    """Accounts that were deleted; without a time of deletion, or still active, an account is not closed."""
    return F.coalesce(~F.col("is_active") & F.col("deleted_at").isNotNull(), F.lit(False))


def erased_reviewers(staged: DataFrame, users: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Pairs of reviewer ids (user_id, external_user_id) that belong to closed accounts only.

    An account owns a reviewer id that equals its email without the shop's domain, ignoring
    case, accents and trailing spaces. Only distinct ids are compared, never whole reviews.
    """
    owners = users.groupBy(reviewer_key(ctx).alias("_key")).agg(
        F.max(is_closed()).alias("closed"), F.max(~is_closed()).alias("open"))
    pairs = staged.select(*STAGED_ID_COLUMNS).distinct()
    for i, c in enumerate(STAGED_ID_COLUMNS):
        own = owners.toDF(f"_key{i}", f"_closed{i}", f"_open{i}")
        pairs = pairs.join(own, lookup_key(pairs[c]) == own[f"_key{i}"], "left")
    return pairs.where("coalesce(_closed0, false) OR coalesce(_closed1, false)").where(
        "NOT (coalesce(_open0, false) OR coalesce(_open1, false))").select(*STAGED_ID_COLUMNS)


def erase_closed_accounts(store: TableStore, staged: DataFrame, users: DataFrame, methods: DataFrame,
                          ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Erase the personal data of closed accounts; returns all staged reviews afterwards.

    Their reviews lose reviewer ids and names, the accounts email, password and phone, and
    their payment methods provider and account number. A second run changes nothing.
    """
    gone = erased_reviewers(staged, users, ctx).toDF("_user", "_external").withColumn("_gone", F.lit(True))
    marked = staged.join(gone, (staged["user_id"] == gone["_user"]) & staged["external_user_id"].eqNullSafe(gone["_external"]), "left")
    hide = F.col("_gone").isNotNull()
    reviews = marked.withColumns({
        "user_id": F.when(hide, F.lit(ERASED)).otherwise(F.col("user_id")),
        "user_name": F.when(hide, F.lit(ERASED)).otherwise(F.col("user_name")),
        "external_user_id": F.when(~hide, F.col("external_user_id"))}).select(*staged.columns)
    placeholder = F.concat(F.lit(ERASED + "-"), F.col("user_id").cast("string"))
    accounts = users.withColumns({
        "email": F.when(is_closed(), placeholder).otherwise(F.col("email")),
        "password_hash": F.when(is_closed(), F.lit(ERASED)).otherwise(F.col("password_hash")),
        "phone": F.when(~is_closed(), F.col("phone"))})
    closed = users.where(is_closed()).select(F.col("user_id").alias("_id")).distinct()
    paid = methods.join(closed, methods["user_id"] == closed["_id"], "left")
    methods = paid.withColumns({c: F.when(F.col("_id").isNull(), F.col(c)) for c in ("provider", "account_number")}).select(*methods.columns)
    store.publish_all({}, {name: store.write_attempt(name, rows) for name, rows in
                           (("staged_review", reviews), ("site_user", accounts), ("user_payment_method", methods))})
    return store.read("staged_review")


def run_merge_duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One account for each person of the folder's tables, with what moved to it."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("site_user", "shop_order", "user_payment_method", "shopping_cart")}
    return merge_duplicate_accounts(TableStore(spark, new_folder(spark, "merged")), tables)


def run_erase_closed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's staged reviews without personal data of closed accounts."""
    names = ("staged_review", "site_user", "user_payment_method")
    return erase_closed_accounts(TableStore(spark, new_folder(spark, "erased")), *(read_table(spark, tables_dir, n) for n in names))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

# The kept account of every person, and how much it holds after the merge.
MERGED_ACCOUNTS_SQL = f"""WITH people AS ({USER_IDENTITY_CLUSTERS_SQL}),
best AS (SELECT cluster_id, coalesce(min(p.user_id) FILTER (WHERE p.user_id IN (SELECT user_id FROM site_user WHERE is_active)), min(p.user_id)) AS kept
         FROM people p GROUP BY 1),
moves AS (SELECT DISTINCT p.user_id, kept FROM people p JOIN best USING (cluster_id))
SELECT kept AS user_id, coalesce(list(m.user_id ORDER BY m.user_id) FILTER (WHERE m.user_id <> kept), []) AS merged_user_ids,
  (SELECT count(DISTINCT order_id) FROM shop_order JOIN moves x USING (user_id) WHERE x.kept = m.kept) AS n_orders,
  (SELECT count(*) FROM user_payment_method JOIN moves x USING (user_id) WHERE x.kept = m.kept) AS n_payment_methods,
  (SELECT count(*) FROM shopping_cart JOIN moves x USING (user_id) WHERE x.kept = m.kept) AS n_carts
FROM moves m GROUP BY kept"""

# Staged reviews without the ids and names of reviewers whose accounts are all closed.
ERASED_REVIEWS_SQL = f"""WITH accounts AS (SELECT {reviewer_key_sql('email')} AS k,
    coalesce(NOT is_active AND deleted_at IS NOT NULL, FALSE) AS closed FROM site_user),
keys AS (SELECT k, bool_or(closed) AS closed, bool_or(NOT closed) AS live FROM accounts GROUP BY k),
marked AS (SELECT s.*, (coalesce(a.closed, FALSE) OR coalesce(b.closed, FALSE)) AND NOT (coalesce(a.live, FALSE) OR coalesce(b.live, FALSE)) AS gone
           FROM staged_review s LEFT JOIN keys a ON a.k = lower(strip_accents(rtrim(s.user_id, ' ')))
             LEFT JOIN keys b ON b.k = lower(strip_accents(rtrim(s.external_user_id, ' '))))
SELECT * EXCLUDE (gone) REPLACE (CASE WHEN gone THEN 'erased' ELSE user_id END AS user_id,
  CASE WHEN gone THEN 'erased' ELSE user_name END AS user_name, CASE WHEN gone THEN NULL ELSE external_user_id END AS external_user_id) FROM marked"""
