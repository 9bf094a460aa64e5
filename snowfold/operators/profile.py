"""Profiles of staging records: blanks, repeated records, key cardinality and key conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowfold.functions import blank_to_null, cast_int, non_blank, parse_date
from snowfold.schema import STAGING_TEXT_COLUMNS


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def blank_profile(staging: DataFrame) -> DataFrame:
    """(column_name, null_count, empty_count) for each of the fifty text columns, in one scan."""
    aggs = []
    for c in STAGING_TEXT_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c) == F.lit("")).alias(f"{c}__empty"))
    counts = staging.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}__null`").cast("bigint").alias("null_count"),
            F.col(f"`{c}__empty`").cast("bigint").alias("empty_count"),
        )
        for c in STAGING_TEXT_COLUMNS
    ])
    return counts.select(F.inline(rows))


def _record_digest() -> Column:
    """SHA-256 of all fifty columns, each written with its length so that no two records read alike."""
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in STAGING_TEXT_COLUMNS]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_records(staging: DataFrame) -> DataFrame:
    """Groups of records equal in all fifty text columns: first position and group size.

    Records are told apart by a 256-bit digest, so only digests and positions are shuffled, after
    counting them on the map side. A position is one decimal number, in source order for any file number.
    """
    lines = F.lit(1 << 31).cast("decimal(10,0)")
    position = F.col("file_no").cast("decimal(19,0)") * lines + F.col("line_no").cast("decimal(10,0)")
    groups = staging.groupBy(_record_digest().alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(position).alias("_first"),
    )
    line_no = F.pmod("_first", lines)
    file_no = F.call_function("div", F.col("_first") - line_no, lines)
    return groups.where(F.col("copies") > 1).select(
        file_no.cast("bigint").alias("first_file_no"), line_no.cast("int").alias("first_line_no"), "copies"
    )


def natural_keys(staging: DataFrame) -> dict[str, DataFrame]:
    """The natural key of each entity per record, for records whose first key part is present.

    Optional key parts have '' turned into NULL, so NULL and '' name the same key.
    """
    s = staging
    return {
        "customer_email": s.where(non_blank("customer_email")).select(F.col("customer_email").alias("k1"),
                                                                      F.lit(None).cast("string").alias("k2")),
        "seller_email": s.where(non_blank("seller_email")).select(F.col("seller_email").alias("k1"),
                                                                  F.lit(None).cast("string").alias("k2")),
        "product": s.where(non_blank("product_name")).select(F.col("product_name").alias("k1"),
                                                             blank_to_null("product_brand").alias("k2")),
        "store": s.where(non_blank("store_name")).select(F.col("store_name").alias("k1"),
                                                         blank_to_null("store_city").alias("k2")),
        "supplier": s.where(non_blank("supplier_name")).select(F.col("supplier_name").alias("k1"),
                                                               blank_to_null("supplier_city").alias("k2")),
        "sale_date": s.where(non_blank("sale_date")).select("sale_date").distinct().select(
            parse_date("sale_date").cast("string").alias("k1"), F.lit(None).cast("string").alias("k2")),
    }


KEY_NAMES = ["customer_email", "seller_email", "product", "store", "supplier", "sale_date"]


def key_cardinality(staging: DataFrame) -> DataFrame:
    """Exact distinct natural keys of each entity; NULL matches NULL in optional parts."""
    keys = natural_keys(staging)
    parts = [
        keys[name].distinct().agg(F.lit(name).alias("key_name"), F.count(F.lit(1)).alias("distinct_keys"))
        for name in KEY_NAMES
    ]
    return _union(parts)


# HyperLogLog sketch size: 2**14 buckets, about 0.8% standard error, well within 5%.
SKETCH_LG_K = 14


def approx_key_cardinality(staging: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """HyperLogLog estimates of the same counts.

    Each task builds a fixed-size sketch and only sketches are merged, so no distinct key set
    is ever shuffled or held in one task. Optional key parts are encoded so that NULL and a
    value never collide.
    """
    keys = natural_keys(staging)
    parts = []
    for name in KEY_NAMES:
        encoded = F.concat_ws("\u0000", F.col("k1"), F.coalesce(F.concat(F.lit("v"), F.col("k2")), F.lit("n")))
        parts.append(keys[name].agg(
            F.lit(name).alias("key_name"),
            F.hll_sketch_estimate(F.hll_sketch_agg(encoded, lg_k)).cast("double").alias("approx_distinct"),
        ))
    return _union(parts)


def customer_conflicts(staging: DataFrame) -> DataFrame:
    """Emails whose records disagree on customer attributes: records and distinct variants.

    Counted in two aggregations (per email and variant, then per email), both partial on the
    map side, so one very frequent email never gathers its records in one place.
    """
    variants = staging.where(non_blank("customer_email")).select(
        F.col("customer_email").alias("email"),
        "customer_first_name", "customer_last_name",
        cast_int("customer_age").alias("age"),
        blank_to_null("customer_country").alias("country"),
        blank_to_null("customer_postal_code").alias("postal_code"),
    )
    per_variant = variants.groupBy(
        "email", "customer_first_name", "customer_last_name", "age", "country", "postal_code"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_email = per_variant.groupBy("email").agg(
        F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("variants")
    )
    return per_email.where(F.col("variants") > 1)


def product_category_conflicts(staging: DataFrame) -> DataFrame:
    """Products whose records name more than one category pair."""
    pairs = staging.where(non_blank("product_name", "product_category")).select(
        "product_name",
        blank_to_null("product_brand").alias("brand"),
        "product_category",
        blank_to_null("pet_category").alias("pet_category"),
    ).distinct()
    per_product = pairs.groupBy("product_name", "brand").agg(F.count(F.lit(1)).alias("pairs"))
    return per_product.where(F.col("pairs") > 1)


# The natural key of each entity: its first part must be present, '' in the second one means NULL.
ENTITY_KEYS = {
    "customer": ("customer_email", None),
    "seller": ("seller_email", None),
    "product": ("product_name", "product_brand"),
    "store": ("store_name", "store_city"),
    "supplier": ("supplier_name", "supplier_city"),
}


def column_dependencies(staging: DataFrame) -> DataFrame:
    """Per entity and text column: keys with a value, and keys whose records hold different values.

    A key's values differ when the smallest and the largest of their 64-bit hashes do, so every
    key costs a fixed number of bytes, however many records and values it has.
    """
    found = []
    for entity, (first, second) in ENTITY_KEYS.items():
        keys = [F.col(first).alias("_k1"), (blank_to_null(second) if second else F.lit(None).cast("string")).alias("_k2")]
        hashes = staging.where(non_blank(first)).select(
            *keys, *[F.when(non_blank(c), F.xxhash64(c)).alias(c) for c in STAGING_TEXT_COLUMNS]
        )
        per_key = hashes.groupBy("_k1", "_k2").agg(
            *[f(c).alias(f"{c}_{f.__name__}") for c in STAGING_TEXT_COLUMNS for f in (F.min, F.max)]
        )
        counts = per_key.agg(*[
            F.struct(
                F.lit(entity).alias("key_name"), F.lit(c).alias("column_name"), F.count(f"{c}_min").alias("filled_keys"),
                F.count_if(F.col(f"{c}_min") != F.col(f"{c}_max")).alias("conflicting_keys"),
            ).alias(c)
            for c in STAGING_TEXT_COLUMNS
        ])
        found.append(counts.select(F.inline(F.array(*STAGING_TEXT_COLUMNS))))
    return _union(found)


def file_count_check(records: DataFrame, load_files: DataFrame) -> DataFrame:
    """Files whose declared record count differs from the records loaded, and unlisted files."""
    loaded = records.groupBy("file_no").agg(F.count(F.lit(1)).alias("loaded_rows"))
    listed = load_files.select("file_no", "file_name", "declared_rows")
    declared = (
        listed.where(F.col("declared_rows").isNotNull())
        .join(loaded, "file_no", "left")
        .select("file_no", "file_name", "declared_rows", F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"))
        .where(F.col("declared_rows").cast("bigint") != F.col("loaded_rows"))
    )
    unlisted = loaded.join(listed.select("file_no"), "file_no", "left_anti").select(
        "file_no", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("declared_rows"),
        "loaded_rows",
    )
    return declared.unionByName(unlisted).select(
        F.col("file_no").cast("bigint"), "file_name", F.col("declared_rows").cast("int"),
        F.col("loaded_rows").cast("bigint"),
    )


def late_sales_by_file(records: DataFrame, load_files: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per file: its records, those dated more than ``late_after_days`` before the file was
    received (by its UTC date), and the oldest sale date.

    A delivered file without records has zeros; records of an unlisted file have no file name and
    no late records. Records are counted per file and date before they meet the file list.
    """
    per_date = records.groupBy("file_no", parse_date("sale_date").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    received = F.to_date(F.date_trunc("day", F.convert_timezone(None, F.lit("UTC"), F.col("received_at").cast("timestamp_ntz"))))
    per_file = per_date.join(load_files.select("file_no", "file_name", received.alias("received")), "file_no", "full")
    late = F.col("d") < F.date_sub("received", late_after_days)
    return per_file.groupBy("file_no", "file_name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_records"),
        F.min("d").alias("oldest_sale_date"),
    )


def prior_customer_drift(prior: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored customers whose attributes differ from the email's first delivered record.

    ``delivered`` is the customer dimension built from the records; ``changed`` lists the
    differing columns in table order, NULL compared equal to NULL.
    """
    cols = ["first_name", "last_name", "age", "country", "postal_code"]
    fresh = delivered.select("email", *[F.col(c).alias(f"new_{c}") for c in cols])
    joined = prior.select("customer_id", "email", *cols).join(fresh, "email")
    flags = [F.when(~F.col(c).eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in cols]
    changed = F.concat_ws(",", *flags)
    return joined.select("customer_id", "email", changed.alias("changed")).where(F.col("changed") != "")
