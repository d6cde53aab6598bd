"""Account reports: email domains, identity resolution and bulk lookups of active accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.context import DEFAULT_CONTEXT, RunContext
from shopflow.functions.text import identity_key, rtrim_spaces, strip_accents, trim_spaces
from shopflow.operators.graph import connected_components
from shopflow.operators.layout import clustered_write
from shopflow.sources.storage import new_folder
from shopflow.sources.tables import read_table

MIN_PHONE_DIGITS = 7


def email_domain_counts(users: DataFrame) -> DataFrame:
    """Accounts and active accounts per email domain (text after the last '@')."""
    domain = F.when(
        F.col("email").contains("@"), F.lower(trim_spaces(F.substring_index(F.col("email"), "@", -1)))
    )
    return users.groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("n_users"), F.count(F.when(F.col("is_active"), F.lit(1))).alias("n_active")
    )


def normalized_email(col: str = "email"):
    """Email trimmed of spaces, lower-cased, accents removed."""
    return F.lower(strip_accents(trim_spaces(col)))


def phone_digits(col: str = "phone"):
    """Phone digits only, when there are at least seven of them."""
    d = F.regexp_replace(F.col(col), "[^0-9]", "")
    return F.when(F.length(d) >= MIN_PHONE_DIGITS, d)


def user_identity_clusters(users: DataFrame) -> DataFrame:
    """Accounts linked by a shared normalized email or phone, as connected components.

    Accounts sharing a key are linked to the key's smallest account (a star, not all
    pairs), so a phone shared by many accounts adds one edge per account.
    """
    ids = users.select("user_id", normalized_email().alias("_e"), phone_digits().alias("_p"))
    edges = None
    for k in ["_e", "_p"]:
        keyed = ids.where(F.col(k).isNotNull())
        hub = keyed.groupBy(k).agg(F.min("user_id").alias("dst"))
        star = keyed.join(hub, k).select(F.col("user_id").alias("src"), "dst")
        edges = star if edges is None else edges.unionByName(star)
    labels = connected_components(ids.select(F.col("user_id").alias("node")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def lookup_key(col):
    """Email key ignoring case, accents and trailing spaces."""
    return identity_key(rtrim_spaces(col))


def reviewer_key(ctx: RunContext = DEFAULT_CONTEXT):
    """The reviewer id that an account's email stands for, as a key: the address without the shop's domain in any case."""
    suffix = "".join("\\" + c if not c.isalnum() else c for c in ctx.email_suffix)
    return lookup_key(F.regexp_replace("email", f"(?i){suffix}", ""))


def active_user_lookup(active_by_email: DataFrame, staged: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Active accounts whose email equals some reviewer's probe address.

    ``active_by_email`` is the active-account copy with its ``email_key`` column (see
    ``cluster_active_by_email``); probes are the staged reviewer ids with the domain in
    capitals, compared by the same key. A semi join returns every account once.
    """
    ext = staged.select("external_user_id").where(F.col("external_user_id").isNotNull())
    probes = ext.select(
        lookup_key(F.concat(F.col("external_user_id"), F.lit(ctx.email_suffix.upper()))).alias("_probe")
    ).distinct()
    found = active_by_email.join(probes, active_by_email["email_key"] == probes["_probe"], "left_semi")
    return found.select("user_id", "email")


def cluster_active_by_email(spark: SparkSession, users: DataFrame) -> DataFrame:
    """Write active accounts clustered by normalized email, for repeated bulk lookups."""
    active = users.where(F.col("is_active")).select("user_id", "email", lookup_key("email").alias("email_key"))
    return clustered_write(active, new_folder(spark, "site_user_by_email"), ["email_key", "user_id"])


# --- jobs over a table folder ---------------------------------------------------------

def run_email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per email domain."""
    return email_domain_counts(read_table(spark, tables_dir, "site_user"))


def run_user_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that belong to one person."""
    return user_identity_clusters(read_table(spark, tables_dir, "site_user"))


def run_active_user_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active accounts of the staging snapshot's reviewers."""
    by_email = cluster_active_by_email(spark, read_table(spark, tables_dir, "site_user"))
    return active_user_lookup(by_email, read_table(spark, tables_dir, "staged_review"))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

def reviewer_key_sql(text: str) -> str:
    """DuckDB's form of a reviewer id or of an email without the shop's domain, as compared between accounts and reviews."""
    return f"lower(strip_accents(rtrim(regexp_replace({text}, '@example[.]com', '', 'gi'), ' ')))"


# Accounts per email domain.
EMAIL_DOMAIN_COUNTS_SQL = """SELECT CASE WHEN strpos(email, '@') > 0 THEN lower(trim(string_split(email, '@')[-1], ' ')) END AS domain,
  count(*) AS n_users, count(*) FILTER (WHERE is_active) AS n_active FROM site_user GROUP BY 1"""

# Active accounts found by reviewer probe addresses.
ACTIVE_USER_LOOKUP_SQL = """WITH ids AS (SELECT DISTINCT external_user_id AS ext FROM staged_review
  WHERE external_user_id IS NOT NULL),
probes AS (SELECT DISTINCT lower(strip_accents(rtrim(ext || '@EXAMPLE.COM', ' '))) AS k FROM ids)
SELECT user_id, email FROM site_user WHERE is_active
  AND lower(strip_accents(rtrim(email, ' '))) IN (SELECT k FROM probes)"""

# Accounts linked by normalized email or phone digits (at least 7), as components.
USER_IDENTITY_CLUSTERS_SQL = """WITH RECURSIVE u AS (SELECT user_id, lower(strip_accents(trim(email, ' '))) AS e,
  CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7 THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS p
  FROM site_user),
hubs AS (SELECT e AS k, 'e' AS t, min(user_id) AS hub FROM u WHERE e IS NOT NULL GROUP BY e
  UNION ALL SELECT p, 'p', min(user_id) FROM u WHERE p IS NOT NULL GROUP BY p),
e0 AS (SELECT u.user_id AS a, h.hub AS b FROM u JOIN hubs h ON (h.t = 'e' AND h.k = u.e) OR (h.t = 'p' AND h.k = u.p)),
edges AS (SELECT a AS src, b AS dst FROM e0 UNION SELECT b, a FROM e0),
reach(node, label) AS (SELECT DISTINCT user_id, user_id FROM site_user
  UNION SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node),
comp AS (SELECT node, min(label) AS label FROM reach GROUP BY node)
SELECT c.node AS user_id, c.label AS cluster_id, count(*) OVER (PARTITION BY c.label) AS cluster_size FROM comp c"""
