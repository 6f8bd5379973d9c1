"""Uploaded daily-sales files and the planning requests that point to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.dates import parse_form_date, parse_iso_date

HORIZON_DAYS = 45


def validate_requests(plan_requests: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Parse the typed start date of each request.

    'defaulted' when the text is NULL or blank (the period starts on the submission
    day), 'ok' when it is y-M-d of a real date, 'invalid' otherwise (no period).
    The period ends ``horizon_days`` after it starts; the end day is exclusive.
    """
    parsed = parse_form_date(F.col("start_date"))
    blank = F.col("start_date").isNull() | (F.trim("start_date") == "")
    verdict = F.when(blank, "defaulted").when(parsed.isNotNull(), "ok").otherwise("invalid")
    start = F.when(blank, F.col("submitted_at").cast("date")).otherwise(parsed)
    return (plan_requests.select("upload_id", "branch_id", "start_date", verdict.alias("verdict"),
                                 start.alias("period_start"))
            .withColumn("period_end", F.date_add("period_start", horizon_days)))


def ingest_uploads(sales_uploads: DataFrame) -> DataFrame:
    """Type each uploaded row and say what it can be used for.

    Codes and names stay exactly as uploaded. ``sale_date`` is set only for exact
    ``yyyy-MM-dd`` text of a real date; NaN quantities become NULL. verdict:
    'rejected' without a code, 'training' with a positive quantity and a date,
    otherwise 'planning_only'. ``raw_sale_date`` keeps the text for quarantine.
    """
    units = F.when(~F.isnan("units_sold"), F.col("units_sold"))
    sale_date = parse_iso_date(F.col("sale_date"))
    verdict = (F.when(F.col("product_code").isNull(), "rejected")
               .when(units.isNotNull() & (units > 0) & sale_date.isNotNull(), "training")
               .otherwise("planning_only"))
    return sales_uploads.select(
        "upload_id", "row_seq", "product_code", "product_name", units.alias("units_sold"),
        sale_date.alias("sale_date"), "branch_id", "units_moved", verdict.alias("verdict"),
        F.col("sale_date").alias("raw_sale_date"))


def upload_rows_for_requests(sales_uploads: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of each request's upload, all assigned to the request's branch.

    The file's own branch column is ignored: planning always uses the branch chosen
    on the request.
    """
    return (sales_uploads.drop("branch_id").where(F.col("product_code").isNotNull())
            .join(requests.select("upload_id", "branch_id"), "upload_id", "inner"))


def recent_rows(rows: DataFrame, window: int = 24) -> DataFrame:
    """The last ``window`` rows by file position per (upload, product); recency 1 = last."""
    w = Window.partitionBy("upload_id", "product_code").orderBy(F.desc("row_seq"))
    return rows.withColumn("recency", F.row_number().over(w).cast("int")).where(F.col("recency") <= window)


def products_in_upload(sales_uploads: DataFrame) -> DataFrame:
    """Distinct products per upload in order of first appearance, with counts and first names."""
    per_product = (sales_uploads.where(F.col("product_code").isNotNull())
                   .groupBy("upload_id", "product_code")
                   .agg(F.min("row_seq").alias("first_row_seq"), F.count(F.lit(1)).cast("int").alias("rows"),
                        F.min_by("product_name", "row_seq").alias("first_name")))
    w = Window.partitionBy("upload_id").orderBy("first_row_seq")
    return per_product.select("upload_id", "product_code", F.row_number().over(w).cast("int").alias("position"),
                              "first_row_seq", "rows", "first_name")


def upload_profile(sales_uploads: DataFrame) -> DataFrame:
    """Size, products, readable date span, date order and unusable rows of each upload.

    Date order is checked on one row per (upload, date) -- its first and last file
    position -- instead of on every row: the readable dates never decrease with the
    file position exactly when each date's last row comes before the next date's
    first row. A very large file therefore collapses to at most one row per day
    before the (per-upload) window runs.
    """
    d = parse_iso_date(F.col("sale_date"))
    typed = sales_uploads.select("upload_id", "row_seq", "product_code", "units_sold", d.alias("d"))
    spans = (typed.where(F.col("d").isNotNull()).groupBy("upload_id", "d")
             .agg(F.min("row_seq").alias("first_seq"), F.max("row_seq").alias("last_seq")))
    w = Window.partitionBy("upload_id").orderBy("d")
    order_breaks = (spans.withColumn("prev_last", F.lag("last_seq").over(w))
                    .groupBy("upload_id").agg(F.count_if(F.col("first_seq") < F.col("prev_last")).alias("breaks")))
    u = F.col("units_sold")
    stats = typed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("product_code").alias("products"),
        F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.count_if(F.col("d").isNull()).alias("bad_dates"),
        F.count_if(u.isNull() | F.isnan(u) | (u <= 0)).alias("non_positive"))
    return (stats.join(order_breaks, "upload_id", "left")
            .select("upload_id", "rows", "products", "first_date", "last_date",
                    (F.coalesce("breaks", F.lit(0)) == 0).alias("date_ordered"), "bad_dates", "non_positive"))


def _strip_zeros(c):
    return F.regexp_replace(c, "^0+", "")


def unknown_codes(sales_uploads: DataFrame, products: DataFrame) -> DataFrame:
    """Uploaded codes missing from the catalogue, with catalogue codes equal up to leading zeros."""
    used = (sales_uploads.where(F.col("product_code").isNotNull())
            .groupBy("upload_id", "product_code").agg(F.count(F.lit(1)).alias("rows")))
    unknown = used.join(products.select("product_code"), "product_code", "left_anti")
    variants = (products.groupBy(_strip_zeros(F.col("product_code")).alias("stripped"))
                .agg(F.sort_array(F.collect_list("product_code")).alias("candidates")))
    return (unknown.withColumn("stripped", _strip_zeros(F.col("product_code")))
            .join(variants, "stripped", "left")
            .select("upload_id", "product_code", "rows",
                    F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates")))
