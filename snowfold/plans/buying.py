"""Reports on how customers buy over time, and the wide table of all sales.

They start from the distinct sale dates or quarters of each customer, which the calendar bounds,
so a customer with a large share of all sales costs no more than others after the first
aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowfold.plans.reports import REVENUE_TYPE, sales_by_quarter

Tables = Mapping[str, DataFrame]


def repeat_buyers_by_quarter(t: Tables, within_days: int = 90) -> DataFrame:
    """Customers per quarter who bought again within ``within_days`` days of an earlier date.

    The earlier purchase may lie in the quarter before. Sales on one date are one purchase.
    """
    visits = t["fact_sales"].select("customer_id", "date_id").distinct()
    visits = visits.join(t["dim_date"].select("date_id", "full_date", "year", "quarter"), "date_id")
    earlier = F.lag("full_date").over(Window.partitionBy("customer_id").orderBy("full_date"))
    again = visits.withColumn("again", F.coalesce(F.date_diff("full_date", earlier) <= within_days, F.lit(False)))
    per_customer = again.groupBy("year", "quarter", "customer_id").agg(F.max("again").alias("again"))
    return per_customer.groupBy("year", "quarter").agg(F.count_if("again").alias("repeat_buyers"))


def customer_retention(t: Tables) -> DataFrame:
    """Customers of each first-purchase quarter who buy in that quarter and in later ones."""
    dates = t["dim_date"].select("date_id", (F.col("year") * 4 + F.col("quarter") - 1).alias("bought"))
    active = t["fact_sales"].select("customer_id", "date_id").distinct().join(dates, "date_id").select("customer_id", "bought").distinct()
    joined = F.min("bought").over(Window.partitionBy("customer_id"))
    counted = active.select(joined.alias("joined"), "bought").groupBy("joined", "bought").agg(F.count(F.lit(1)).alias("customers"))
    return counted.select(
        F.floor(F.col("joined") / 4).cast("int").alias("cohort_year"),
        (F.col("joined") % 4 + 1).cast("int").alias("cohort_quarter"),
        (F.col("bought") - F.col("joined")).cast("int").alias("quarters_since"),
        "customers",
    )


def customer_email_variants(t: Tables) -> DataFrame:
    """Emails that several customers share but for case and outer spaces, with those customers' sales."""
    totals = t["fact_sales"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("sale_total_price").alias("total"))
    members = t["dim_customer"].select("customer_id", F.lower(F.trim("email")).alias("common"))
    shared = members.groupBy("common").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    found = members.join(shared, "common").join(totals, "customer_id", "left")
    return found.groupBy(F.col("common").alias("email"), "members").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sales_count"), F.sum("total").cast(REVENUE_TYPE).alias("revenue")
    )


def quarter_restatement(before: Tables, added: Tables) -> DataFrame:
    """Quarters that gain sales by a delivery, with sale count and revenue before and after it.

    ``added`` holds the delivery's own sales and the dates of the whole warehouse.
    """
    old, new = (
        sales_by_quarter(tables).select("year", "quarter", F.col("sales_count").alias(f"{name}_n"), F.col("revenue").alias(f"{name}_sum"))
        for name, tables in (("old", before), ("new", added))
    )
    after = F.coalesce(F.col("old_sum") + F.col("new_sum"), "old_sum", "new_sum")
    return new.join(old, ["year", "quarter"], "left").select(
        "year", "quarter",
        F.coalesce("old_n", F.lit(0)).cast("bigint").alias("sales_before"), F.col("old_sum").alias("revenue_before"),
        (F.coalesce("old_n", F.lit(0)) + F.col("new_n")).cast("bigint").alias("sales_after"), after.cast(REVENUE_TYPE).alias("revenue_after"),
    )


# Products of a basket that meet in one task; larger baskets are dealt out in pairs of parts.
BASKET_PRODUCTS = 1000


def products_bought_together(t: Tables, part_products: int = BASKET_PRODUCTS) -> DataFrame:
    """Pairs of products with the number of baskets that hold both; a basket is a customer's sales of one date.

    The first product of a pair is the one whose name, or then brand, comes first; no brand is last.
    """
    basket = ["customer_id", "date_id"]
    lines = t["fact_sales"].select(*basket, "product_id").distinct()
    sizes = lines.groupBy(*basket).agg(F.ceil(F.count(F.lit(1)) / part_products).alias("parts"), F.count(F.lit(1)).alias("n")).where("n > 1")
    lines = lines.join(sizes.drop("n"), basket).withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("parts")))
    # Any two lines of a basket meet once: where the one's part is a row and the other's a column.
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    left = lines.select(*basket, F.col("product_id").alias("a"), F.col("own").alias("row"), every.alias("column"))
    right = lines.select(*basket, F.col("product_id").alias("b"), every.alias("row"), F.col("own").alias("column"))
    pairs = left.join(right, [*basket, "row", "column"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))

    order = F.struct("product_name", F.col("brand").isNull().alias("none"), "brand")
    named = t["dim_product"].select("product_id", order.alias("product"))
    for side in ("a", "b"):
        pairs = pairs.join(named.withColumnsRenamed({"product_id": side, "product": f"product_{side}"}), side)
    first, second = F.least("product_a", "product_b"), F.greatest("product_a", "product_b")
    return pairs.select(first.alias("first"), second.alias("second"), "baskets").select(
        F.col("first.product_name").alias("product_a"), F.col("first.brand").alias("brand_a"),
        F.col("second.product_name").alias("product_b"), F.col("second.brand").alias("brand_b"), "baskets",
    )


def sales_by_key(t: Tables) -> DataFrame:
    """Every sale with the natural keys of what it refers to, so that warehouses with other ids can be compared."""
    return (
        t["fact_sales"]
        .join(t["dim_customer"].select("customer_id", F.col("email").alias("customer_email")), "customer_id")
        .join(t["dim_seller"].select("seller_id", F.col("email").alias("seller_email")), "seller_id")
        .join(t["dim_product"].select("product_id", "product_name", "brand"), "product_id")
        .join(t["dim_store"].select("store_id", "store_name", "city"), "store_id")
        .join(t["dim_date"].select("date_id", "full_date"), "date_id")
        .select("customer_email", "seller_email", "product_name", "brand", "store_name", "city", "full_date", "sale_quantity", "sale_total_price")
    )


def sales_flat(t: Tables, *ids: str) -> DataFrame:
    """Every sale with the stored attributes of all that it refers to, named as in the source records.

    ``ids`` are columns of the fact to return as well.
    """

    def attributes(table: str, key: str, *refs: str, **names: str) -> DataFrame:
        return t[table].select(key, *refs, *[F.col(column).alias(name) for name, column in names.items()])

    person = ("first_name", "last_name", "email", "country", "postal_code")
    place = ("location", "city", "state", "country", "phone", "email")
    goods = ("price", "quantity", "weight", "color", "size", "brand", "material", "description", "rating", "reviews",
             "release_date", "expiry_date")
    products = attributes("dim_product", "product_id", "category_id", "supplier_id", product_name="product_name",
                          **{f"product_{c}": c for c in goods})
    products = products.join(
        attributes("dim_product_category", "category_id", product_category="category_name", pet_category="pet_category"),
        "category_id", "left",
    ).join(
        attributes("dim_supplier", "supplier_id", supplier_name="supplier_name", supplier_contact="contact_name",
                   **{f"supplier_{c}": c for c in ("email", "phone", "address", "city", "country")}),
        "supplier_id", "left",
    )
    sales = (
        t["fact_sales"]
        .join(attributes("dim_date", "date_id", sale_date="full_date"), "date_id")
        .join(attributes("dim_customer", "customer_id", customer_age="age", **{f"customer_{c}": c for c in person}), "customer_id")
        .join(attributes("dim_seller", "seller_id", **{f"seller_{c}": c for c in person}), "seller_id")
        .join(attributes("dim_store", "store_id", store_name="store_name", **{f"store_{c}": c for c in place}), "store_id")
        .join(products, "product_id")
    )
    return sales.select(*ids, *SALES_FLAT_COLUMNS)


SALES_FLAT_COLUMNS = """
    sale_date sale_quantity sale_total_price
    customer_first_name customer_last_name customer_age customer_email customer_country customer_postal_code
    seller_first_name seller_last_name seller_email seller_country seller_postal_code
    store_name store_location store_city store_state store_country store_phone store_email
    product_name product_brand product_category pet_category product_price product_quantity product_weight
    product_color product_size product_material product_description product_rating product_reviews
    product_release_date product_expiry_date
    supplier_name supplier_contact supplier_email supplier_phone supplier_address supplier_city supplier_country
""".split()
