import time

from pyspark.sql import functions as F

from shelfscope.session import freeing_shuffles, saved


def test_shuffle_files_go_with_their_step(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = files()
    with freeing_shuffles(spark):
        counts = saved(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    for _ in range(50):  # files are deleted in the background
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert counts.count() == 10
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
