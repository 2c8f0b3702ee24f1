"""shelfscope: product catalogue and customer review analytics on Spark.

The library turns a raw product metadata dump into six validated store
tables (product, category, category_hierarchy, category_product,
product_similar, review) and answers questions over them: helpful reviews,
better-selling similar products, daily ratings, group leaders, integrity
checks, keyed lookups and CSV export.  Every job is a DataFrame plan; no
rows pass through the Spark driver.
"""

__all__ = ["session", "schema"]
