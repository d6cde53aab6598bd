"""Related products: for a shop page, the products whose reviewers overlap most with its own.

Comparing all products of each reviewer would cost the square of the busiest reviewer's
list. Three exact steps avoid that:

* Products with the same reviewers form one class, and only classes are compared.
* Related products share two reviewers at least, so each class leaves out its busiest one:
  the less busy of two shared reviewers still brings the pair together. Whether the
  reviewer left out is shared too is looked up for the pairs found.
* A long list is cut into blocks, and each pair of blocks is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources.storage import freeze
from shopflow.sources.tables import read_table

#: products listed for each product
TOP = 5
#: classes of one reviewer in a block
BLOCK = 1000


def reviewer_classes(reviewed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products grouped by equal sets of reviewers, two reviewers at least.

    Returns (product_id, class_id) of every product, and (class_id, size, members) with the
    smallest members of each class: no product can list more of them. ``class_id`` is the
    smallest member.
    """
    same = ["size", "print", "check"]
    sets = reviewed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("user_id")).alias("print"),
        F.bit_xor(F.xxhash64(F.lit("check"), "user_id")).alias("check")).where("size > 1")
    place = F.row_number().over(Window.partitionBy(*same).orderBy("product_id"))
    smallest = sets.withColumn("place", place).where(F.col("place") <= TOP + 1)
    classes = freeze(smallest.groupBy(*same).agg(F.sort_array(F.collect_list("product_id")).alias("members")).withColumn(
        "class_id", F.col("members")[0]), "reviewer_classes")
    return sets.join(classes, same).select("product_id", "class_id"), classes.select("class_id", "size", "members")


def _pairs_in_blocks(postings: DataFrame) -> DataFrame:
    """(a, b, met): how many reviewers bring each pair of classes together, a < b."""
    blocks = postings.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 0")
    cut = postings.join(blocks, "user_id").withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = cut.select("user_id", F.col("class_id").alias("a"), F.col("block").alias("i"), others.alias("j"))
    right = cut.select("user_id", F.col("class_id").alias("b"), F.col("block").alias("j"), others.alias("i"))
    return left.join(right, ["user_id", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("met"))


def count_shared(reviewers: DataFrame) -> DataFrame:
    """(a, b, n_shared) for all pairs a < b of classes that share two reviewers or more, from rows (class_id, user_id)."""
    busy = reviewers.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = freeze(reviewers.join(busy, "user_id").select("class_id", "user_id", F.struct("n", "user_id").alias("rank")), "reviewers")
    last = ranked.groupBy("class_id").agg(F.max("rank").alias("last"))
    pairs = _pairs_in_blocks(ranked.join(last, "class_id").where("rank < last").select("class_id", "user_id"))

    ends = pairs.join(last.toDF("a", "last_a"), "a").join(last.toDF("b", "last_b"), "b")
    # the less busy of two different last reviewers may stand among the other class's reviewers
    asked = ends.select("a", "b", "met", (F.col("last_a") == F.col("last_b")).alias("same"),
                        F.when(F.col("last_a") < F.col("last_b"), F.col("b")).otherwise(F.col("a")).alias("class_id"),
                        F.least("last_a", "last_b")["user_id"].alias("user_id"))
    there = ranked.select("class_id", "user_id", F.lit(1).alias("there"))
    more = F.when(F.col("same"), 1).otherwise(F.coalesce("there", F.lit(0)))
    return asked.join(there, ["class_id", "user_id"], "left").select("a", "b", (F.col("met") + more).alias("n_shared")).where("n_shared > 1")


def related_products(staged: DataFrame) -> DataFrame:
    """The ``TOP`` products most similar to each product, by shared reviewers over all reviewers of both.

    Related products share two reviewers or more; ties go to the smaller product id. Repeated
    rows count once, and rows without a product or reviewer don't count.
    """
    reviewed = freeze(staged.select("product_id", "user_id").dropna().distinct(), "reviewed")
    products, classes = reviewer_classes(reviewed)
    shared = count_shared(reviewed.withColumnRenamed("product_id", "class_id").join(classes.select("class_id"), "class_id"))

    both = shared.select(F.explode(F.array(F.struct(F.col("a").alias("class_id"), F.col("b").alias("other")),
                                           F.struct(F.col("b").alias("class_id"), F.col("a").alias("other")))).alias("p"), "n_shared").select("p.*", "n_shared")
    sized = both.join(classes.select("class_id", "size"), "class_id").join(
        classes.select(F.col("class_id").alias("other"), F.col("size").alias("other_size"), "members"), "other")
    similarity = F.col("n_shared") / (F.col("size") + F.col("other_size") - F.col("n_shared"))
    found = sized.select("class_id", similarity.alias("similarity"), "n_shared", F.explode("members").alias("related_product_id"))
    order = Window.partitionBy("class_id").orderBy(F.desc("similarity"), "related_product_id")
    across = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TOP).drop("place")
    within = classes.select("class_id", F.lit(1.0).alias("similarity"), F.col("size").alias("n_shared"), F.explode("members").alias("related_product_id"))

    # at most TOP + 1 members and TOP others for each class
    lists = across.unionByName(within).groupBy("class_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("similarity")).alias("distance"), "related_product_id", "n_shared", "similarity"))).alias("related"))
    own = F.filter("related", lambda r: r["related_product_id"] != F.col("product_id"))
    ranked = products.join(lists, "class_id").select("product_id", F.posexplode(F.slice(own, 1, TOP)).alias("place", "r"))
    return ranked.select("product_id", (F.col("place") + 1).alias("rank"), "r.related_product_id", "r.n_shared", "r.similarity")


def run_related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five related products for each product of the staging table."""
    return related_products(read_table(spark, tables_dir, "staged_review"))


# --- Reference SQL (DuckDB) for tests -------------------------------------------------

RELATED_PRODUCTS_SQL = """WITH r AS (SELECT DISTINCT product_id, user_id FROM staged_review WHERE product_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM r GROUP BY 1),
s AS (SELECT a.product_id, b.product_id AS related_product_id, count(*) AS n_shared
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2 HAVING count(*) > 1),
j AS (SELECT s.*, n_shared / (x.n + y.n - n_shared) AS similarity
  FROM s JOIN n x ON x.product_id = s.product_id JOIN n y ON y.product_id = s.related_product_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id) AS INT) AS rank,
  related_product_id, n_shared, similarity FROM j QUALIFY rank <= 5"""
