"""Reports over the whole sales history: subtotals, restated months and the words of poor reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.plans import silver
from emporium.plans.gold import MONEY, money_sum
from emporium.plans.model import ShopModel
from emporium.plans.silver import live
from emporium.plans.specs import SPECS

#: Money values this close are the same.
HALF_A_CENT = 0.005
#: A review up to this score is poor.
POOR_SCORE = 2
#: A letter of any script with the letters and combining marks after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def month_of(time: Column) -> Column:
    return F.to_date(F.date_trunc("month", time))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buyers, items and sales by category, state and month, with the subtotals of every subset.

    ``by_category``, ``by_state`` and ``by_month`` tell a subtotal from a value that is NULL.
    """
    m = ShopModel(spark, root)
    products = m.current("products").select("product_id", "product_category_name")
    customers = m.current("customers").select("customer_id", "customer_unique_id", "customer_state")
    orders = live(m.current("orders")).select("order_id", "customer_id", month_of(F.col("order_purchase_timestamp")).alias("purchase_month"))
    lines = live(m.current("order_items")).select("order_id", "product_id", (F.col("price") + F.col("freight_value")).alias("value"))
    lines = lines.join(products, "product_id", "left").join(orders.join(customers, "customer_id", "left"), "order_id")
    cells = ["product_category_name", "customer_state", "purchase_month"]
    # Every row is repeated for each subset, so the lines of an order are added up first.
    baskets = lines.groupBy("order_id", "customer_unique_id", *cells).agg(F.count(F.lit(1)).alias("items"), money_sum(F.col("value")).alias("value"))
    kept = [(F.grouping(c) == 0).alias(n) for c, n in zip(cells, ("by_category", "by_state", "by_month"))]
    totals = [
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_unique_id").alias("buyers"),
        F.sum("items").alias("items"), money_sum(F.col("value")).alias("sales"),
    ]
    return baskets.cube(*cells).agg(*kept, *totals).select("by_category", "by_state", "by_month", *cells, "orders", "buyers", "items", "sales")


def monthly_states(landed: DataFrame, keys: Sequence[str], version: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Which version of each key the month-end reports showed, from month ``begins`` until before ``ends`` (NULL: still).

    The greatest ``version`` landed so far counts, NULL lowest; equal ones are told apart by their values.
    """
    newest = F.max(F.struct(*version, *values))
    monthly = landed.groupBy(*keys, month_of(F.col("extracted_at")).alias("begins")).agg(newest.alias("_newest"))
    by_month = Window.partitionBy(*keys).orderBy("begins")
    states = monthly.select(
        *keys, "begins", F.lead("begins").over(by_month).alias("ends"),
        F.max("_newest").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_newest"),
    )
    return states.select(*keys, "begins", "ends", *[F.col(f"_newest.{v}").alias(v) for v in values])


def sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month-end report changed the sales of earlier months, by lines that came, went or were corrected.

    Instead of building a report for every month, each line is followed through the months
    in which it or its order changed.
    """
    m = ShopModel(spark, root)
    landed = {n: silver.cleanse(m.landed(SPECS[n].source), SPECS[n]) for n in ("orders", "order_items")}
    orders = monthly_states(landed["orders"], ["order_id"], ["updated_at", "extracted_at"], ["is_deleted", "order_purchase_timestamp"])
    orders = live(orders).where("order_purchase_timestamp is not null")
    orders = orders.select("order_id", F.col("begins").alias("_from"), F.col("ends").alias("_to"), month_of(F.col("order_purchase_timestamp")).alias("purchase_month"))
    lines = monthly_states(landed["order_items"], ["order_id", "order_item_id"], ["extracted_at"], ["is_deleted", "price", "freight_value"])
    both = live(lines).join(orders, "order_id").select(
        "order_id", "order_item_id", "purchase_month", F.greatest("begins", "_from").alias("begins"), F.least("ends", "_to").alias("ends"),
        F.coalesce(F.col("price") + F.col("freight_value"), F.lit(0.0)).alias("value"),
    ).where("ends is null or begins < ends")
    nothing = F.lit(None).cast("double")
    turns = F.array(
        F.struct(F.col("begins").alias("report_month"), F.col("value").alias("new"), nothing.alias("old")),
        F.struct(F.col("ends").alias("report_month"), nothing.alias("new"), F.col("value").alias("old")),
    )
    line = ["order_id", "order_item_id", "purchase_month"]
    steps = both.select(*line, F.inline(turns)).where("report_month is not null")
    steps = steps.groupBy(*line, "report_month").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    new, old = F.col("new"), F.col("old")
    corrected = F.when(F.abs(new - old) >= HALF_A_CENT, new - old)
    none = F.lit(0.0)
    reports = steps.groupBy("purchase_month", "report_month").agg(
        F.count_if(new.isNull() | old.isNull() | corrected.isNotNull()).alias("lines_changed"),
        F.coalesce(money_sum(F.when(old.isNull(), new)), none).alias("added"),
        F.coalesce(money_sum(F.when(new.isNull(), old)), none).alias("removed"),
        F.coalesce(money_sum(corrected), none).alias("corrected"),
        money_sum(F.coalesce(new, none) - F.coalesce(old, none)).alias("_moved"),
    )
    so_far = Window.partitionBy("purchase_month").orderBy("report_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sales = F.sum(F.col("_moved").cast(MONEY)).over(so_far).cast("double")
    return reports.withColumn("sales", sales).where("lines_changed > 0").drop("_moved")


def complaint_words(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the reviews per product category, and how much more often its reviews are poor than others there."""
    m = ShopModel(spark, root)
    products = m.current("products").select("product_id", "product_category_name")
    sold = live(m.current("order_items")).select("order_id", "product_id").join(products, "product_id", "left").select("order_id", "product_category_name").distinct()
    text = F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    reviews = live(m.current("reviews")).where("review_score is not null").select(
        "order_id", (F.col("review_score") <= POOR_SCORE).cast("int").alias("poor"), F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("words")
    )
    reviews = reviews.where(F.size("words") > 0).join(sold, "order_id", "left")
    # The empty word stands for all reviews of a category, so one pass over the texts counts both.
    words = reviews.select("product_category_name", "poor", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
    counts = words.groupBy("product_category_name", "word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("poor").alias("poor_reviews"))
    all_reviews = counts.where("word = ''").select(
        F.col("product_category_name").alias("_category"), F.when(F.col("poor_reviews") > 0, F.col("poor_reviews") / F.col("reviews")).alias("_share")
    )
    joined = counts.where("word <> ''").join(all_reviews, F.col("product_category_name").eqNullSafe(F.col("_category")))
    return joined.select("product_category_name", "word", "reviews", "poor_reviews", (F.col("poor_reviews") / F.col("reviews") / F.col("_share")).alias("lift"))
