"""Products that belong together because the same customers reviewed them.

A customer who reviewed n products adds 1 / (n - 1) to each pair of them.  Writing out
every pair of every customer would grow with the square of the most prolific one.
Yet a pair only counts from a total of 1, and a prolific customer adds little, so
most of those pairs can be ruled out from counts per product alone:

* Order each product's customers from the most prolific down, and add up what they give.
  While the total is below 1, those customers alone can't make a pair.
* So the least prolific customer whom two strong products share is beyond that point for
  both.  Only products that a customer reaches beyond it are paired, and no pair is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import saved

PAIRED_AT_ONCE = 1000  # products of one customer that one task pairs with the others
SKETCH_WORDS = 8  # 64-bit words of the sketch of a product's customers


def also_reviewed_products(review: DataFrame) -> DataFrame:
    """Pairs id_a < id_b of products whose ``strength``, rounded to six decimals, is at least 1.

    Repeated reviews count once, and ratings don't matter.  Reviews without a customer are left out.
    """
    enough = 1 - 1e-6  # what rounds to 1, and a little less
    # One shuffle by customer serves all three steps.  From then on a number stands for the customer's text.
    reviewed = review.where("id_custumer is not null").select("id_custumer", "id_product").repartition("id_custumer").distinct()
    counts = saved(reviewed.groupBy("id_custumer").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                   .withColumn("customer", F.monotonically_increasing_id()), "customers")
    gives = 1 / (F.col("n") - 1)
    reviewed = saved(reviewed.join(counts, "id_custumer").select("customer", "id_product", "n"), "reviewed")

    # One row per product and customer size; ``reach`` is the size at which the total gets to 1.
    sizes = reviewed.groupBy("id_product", "n").agg((F.count(F.lit(1)) * gives).alias("given"))
    so_far = F.sum("given").over(Window.partitionBy("id_product").orderBy(F.desc("n")))
    reach = (sizes.withColumn("total", so_far).where(F.col("total") >= enough).groupBy("id_product")
             .agg(F.max("n").alias("reach"), F.min(F.col("total") - F.col("given")).alias("rest")))
    rows = saved(reviewed.join(reach, "id_product"), "reaching")

    # Customers of many products are paired block by block, in as many tasks.
    blocks = F.ceil(F.col("n") / PAIRED_AT_ONCE).cast("int")
    near = rows.where("n <= reach")
    one = near.select("customer", F.pmod(F.xxhash64("id_product"), blocks).cast("int").alias("block"), gives.alias("given"),
                      F.struct("reach", F.col("id_product").alias("id"), "rest").alias("a"))
    other = near.select("customer", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
                        F.struct("reach", F.col("id_product").alias("id"), "rest").alias("b"))
    # ``low`` is the product of a pair with the lower reach.  What the pair still lacks comes from low's customers above it.
    pairs = saved(one.join(other, ["customer", "block"]).where("a < b")
                  .groupBy(F.col("a.id").alias("low"), F.col("b.id").alias("high"), F.col("a.rest").alias("rest")).agg(F.sum("given").alias("given"))
                  .where(F.col("given") + F.col("rest") >= enough).select("low", "high", "given"), "pairs")
    above = rows.where("n > reach").select(F.col("id_product").alias("low"), "customer")
    # A product's sketch has the bit of each of its customers set.  Most customers who didn't review
    # ``high`` fail it, and needn't be shuffled; the join with the reviews then decides.
    word = F.pmod(F.hash("customer"), F.lit(SKETCH_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("customer"), F.lit(64)).cast("int"))
    sketches = reviewed.groupBy(F.col("id_product").alias("high")).agg(
        F.array(*[F.bit_or(F.when(word == i, bit).otherwise(F.lit(0))) for i in range(SKETCH_WORDS)]).alias("sketch"))
    lacking = (pairs.select("low", "high").join(sketches, "high").join(above, "low")
               .where(F.get("sketch", word).bitwiseAND(bit) != 0).select("low", "high", "customer")
               .join(reviewed.select("customer", F.col("id_product").alias("high"), gives.alias("given")), ["customer", "high"])
               .select("low", "high", "given"))
    return (pairs.union(lacking).groupBy(F.least("low", "high").alias("id_a"), F.greatest("low", "high").alias("id_b"))
            .agg(F.round(F.sum("given"), 6).alias("strength")).where("strength >= 1"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).
ALSO_REVIEWED_PRODUCTS_SQL = """
WITH pairs AS (SELECT DISTINCT id_custumer, id_product FROM review WHERE id_custumer IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY id_custumer) AS n FROM pairs)
SELECT a.id_product AS id_a, b.id_product AS id_b, round(sum(1 / (a.n - 1)), 6) AS strength
FROM sized a JOIN sized b ON a.id_custumer = b.id_custumer AND a.id_product < b.id_product
GROUP BY ALL HAVING round(sum(1 / (a.n - 1)), 6) >= 1
"""
