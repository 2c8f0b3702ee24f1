from pyspark.sql import functions as F

from shelfscope.llm.components import components


def test_estimated_sizes_do_not_grow_with_the_steps(spark):
    path = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(path)
    assert {(r.node, r.root) for r in found.collect()} == {(i, 0) for i in range(201)}
    # As a product of all steps' sizes, the estimate would have thousands of digits, and planning would fill the driver.
    assert len(str(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 20
