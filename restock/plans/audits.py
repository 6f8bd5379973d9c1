"""Data-quality audits: what the sales figures drop, double count or cannot read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.dates import parse_sale_time, sale_time_verdict
from restock.operators.sales import (EXPORT_BRANCHES, HISTORY_END, HISTORY_START, by_folio, exclude_refused,
                                     ticket_product_groups, to_quantity, typed_movements, units,
                                     valid_tickets)
from restock.schemas import DENIED_KEY, MOVE_KEY, SERIES_KEY, TICKET_KEY
from restock.session import scratch_path
from restock.sources.tables import load_tables

AUDITED_TABLES = ["ticket_lines", "movements", "denied_sales", "stock_levels"]


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per raw table (every column equal, NULLs equal to NULLs).

    One grouping on all columns gives both counts: its groups are the distinct rows
    and the sum of group sizes the total. Rows are dealt out before they are grouped: few repeat,
    so a task that read a large file would hold nearly all its rows in memory to save nothing.
    """
    tables = load_tables(spark, data_dir)
    parts = []
    for name in AUDITED_TABLES:
        df = getattr(tables, name)
        parts.append(df.repartition(*df.columns).groupBy(*df.columns).count()
                     .agg(F.lit(name).alias("table_name"), F.sum("count").alias("rows"),
                          F.count(F.lit(1)).alias("distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      "distinct_rows", (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("repeated"))


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket lines whose ticket never arrived, per branch."""
    tables = load_tables(spark, data_dir)
    orphans = tables.ticket_lines.join(tables.tickets.select(*TICKET_KEY), TICKET_KEY, "left_anti")
    return (orphans.groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("double").alias("qty"),
                 F.countDistinct("doc_type", "station_id", "folio").alias("folios")))


def lines_without_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines dropped only because no typed movement matches them, per branch.

    Lines are first reduced to (branch, till, product) counts; the refusal and
    catalogue filters then run on those few rows rather than on every line, so a
    best-selling product never concentrates a line-level join on one task.
    """
    tables = load_tables(spark, data_dir)
    branches = EXPORT_BRANCHES
    tickets = by_folio(valid_tickets(tables.tickets, HISTORY_START, HISTORY_END, branches), tables)
    lines = (by_folio(tables.ticket_lines.where(F.col("branch_id").between(1, 39)), tables)
             .join(tickets, TICKET_KEY, "inner"))
    moves = (by_folio(tables.movements.where(F.col("branch_id").between(1, 39)), tables).groupBy(*MOVE_KEY)
             .agg(F.count_if(F.col("move_type").isNotNull()).alias("typed"),
                  F.count(F.lit(1)).alias("any_moves")))
    missing = (lines.join(moves, MOVE_KEY, "left")
               .where(F.coalesce("typed", F.lit(0)) == 0)
               .groupBy("branch_id", "station_id", "product_code")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum(units("qty")).alias("qty"),
                    F.count_if(F.col("any_moves") > 0).alias("untyped_only")))
    kept = (exclude_refused(missing, tables.denied_sales, branches)
            .join(tables.products.select("product_code"), "product_code", "left_semi"))
    return (kept.groupBy("branch_id")
            .agg(F.sum("lines").alias("lines"), to_quantity(F.sum("qty")).alias("qty"),
                 F.sum("untyped_only").alias("untyped_only")))


def denied_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refused (product, branch, till): refusals, and the history lines they remove.

    Lines are aggregated to the refusal key before the join, so a refused best-seller
    collapses into one row per key in map-side partial aggregation instead of
    landing on one reducer.
    """
    tables = load_tables(spark, data_dir)
    denials = tables.denied_sales.groupBy(*DENIED_KEY).agg(F.count(F.lit(1)).alias("denials"))
    tickets = valid_tickets(tables.tickets, HISTORY_START, HISTORY_END, None)
    removed = (tables.ticket_lines.join(tickets, TICKET_KEY, "inner")
               .groupBy(*DENIED_KEY)
               .agg(F.count(F.lit(1)).alias("lines_removed"), F.sum("qty").alias("qty_removed")))
    return (denials.join(removed, DENIED_KEY, "left")
            .select(*DENIED_KEY, "denials",
                    F.coalesce("lines_removed", F.lit(0)).alias("lines_removed"),
                    F.col("qty_removed").cast("double").alias("qty_removed")))


def movement_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket-product groups by number k of typed movements, and what k*k does to their sales."""
    tables = load_tables(spark, data_dir)
    branches = EXPORT_BRANCHES
    groups = ticket_product_groups(tables, HISTORY_START, HISTORY_END, branches)
    with_k = (groups.join(typed_movements(tables, branches), MOVE_KEY, "left")
              .withColumn("k", F.coalesce("k", F.lit(0)).cast("int")))
    per_key = (with_k.groupBy("branch_id", "station_id", "product_code", "k")
               .agg(F.count(F.lit(1)).alias("groups"), F.sum("q").alias("q_total"),
                    F.sum(F.col("q") * (F.col("k") * F.col("k"))).alias("units_counted")))
    kept = (exclude_refused(per_key, tables.denied_sales, branches)
            .join(tables.products.select("product_code"), "product_code", "left_semi"))
    return (kept.groupBy("k")
            .agg(F.sum("groups").alias("groups"), to_quantity(F.sum("q_total")).alias("q_total"),
                 to_quantity(F.sum("units_counted")).alias("units_counted")))


def shared_folios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folios present under both document types (they share movements), per branch."""
    tables = load_tables(spark, data_dir)
    folio = ["branch_id", "station_id", "folio"]
    shared = (tables.tickets.groupBy(*folio)
              .agg(F.count_if(F.col("doc_type") == 1).alias("d1"), F.count_if(F.col("doc_type") == 2).alias("d2"))
              .where((F.col("d1") > 0) & (F.col("d2") > 0)).select(*folio))
    line_counts = tables.ticket_lines.groupBy(*folio).agg(F.count(F.lit(1)).alias("lines"))
    return (shared.join(line_counts, folio, "left").groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("folios"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")))


def uncatalogued_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that pass every history rule except that the code is not in the catalogue."""
    tables = load_tables(spark, data_dir)
    branches = EXPORT_BRANCHES
    groups = (ticket_product_groups(tables, HISTORY_START, HISTORY_END, branches)
              .join(typed_movements(tables, branches).select(*MOVE_KEY),
                    MOVE_KEY, "left_semi"))
    per_key = (groups.groupBy("branch_id", "station_id", "product_code")
               .agg(F.sum("lines").alias("lines"), F.sum("q").alias("qty"),
                    F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date")))
    lost = (exclude_refused(per_key, tables.denied_sales, branches)
            .join(tables.products.select("product_code"), "product_code", "left_anti"))
    return (lost.groupBy(*SERIES_KEY)
            .agg(F.sum("lines").alias("lines"), to_quantity(F.sum("qty")).alias("qty"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))


def classify_tickets(tickets: DataFrame) -> DataFrame:
    """Every ticket with its typed sale time (or NULL) and verdict ok / missing / invalid."""
    parsed = parse_sale_time(F.col("sold_at"))
    return (tickets.select(*TICKET_KEY, "sold_at", parsed.alias("sale_time"))
            .withColumn("sale_date", F.col("sale_time").cast("date"))
            .withColumn("verdict", sale_time_verdict(F.col("sold_at"), F.col("sale_time"))))


def ticket_time_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split tickets into typed valid ones and a quarantine of unreadable sale times.

    Valid tickets go to ``out_dir/valid`` (partitioned by branch), the rest with their
    raw text to ``out_dir/quarantine``. Returns every ticket with its verdict.
    """
    out_dir = out_dir or scratch_path(spark, "ticket_times")
    tables = load_tables(spark, data_dir)
    classified = classify_tickets(tables.tickets).checkpoint()
    (classified.where(F.col("verdict") == "ok").write.mode("overwrite")
     .partitionBy("branch_id").parquet(f"{out_dir}/valid"))
    classified.where(F.col("verdict") != "ok").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return classified


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long valid tickets take to reach the store after the sale, per branch."""
    tables = load_tables(spark, data_dir)
    t = (tables.tickets.select("branch_id", "loaded_at", parse_sale_time(F.col("sold_at")).alias("sale_time"))
         .where(F.col("sale_time").isNotNull()))
    hours = F.timestamp_diff("MICROSECOND", F.col("sale_time"), F.col("loaded_at")) / F.lit(3.6e9)
    cls = (F.when(F.col("h") < 1, "under 1 hour").when(F.col("h") < 24, "1 to 24 hours")
           .when(F.col("h") < 24 * 7, "1 to 7 days").otherwise("over 7 days"))
    return (t.withColumn("h", hours).groupBy("branch_id", cls.alias("delay_class"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.max("h").alias("max_delay_hours")))


# ---- Reference SQL (DuckDB) ------------------------------------------------------------

_VALID_T = """
WITH t AS (
  SELECT doc_type, branch_id, station_id, folio,
         CAST(try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS sale_date
  FROM tickets
  WHERE regexp_full_match(sold_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    AND try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

REPEATED_ROW_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in AUDITED_TABLES)

ORPHAN_LINES_SQL = """
SELECT l.branch_id, COUNT(*) AS lines, CAST(SUM(l.qty) AS DOUBLE) AS qty,
       COUNT(DISTINCT (l.doc_type, l.station_id, l.folio)) AS folios
FROM ticket_lines l
WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.doc_type = l.doc_type AND t.branch_id = l.branch_id
                  AND t.station_id = l.station_id AND t.folio = l.folio)
GROUP BY l.branch_id"""

LINES_WITHOUT_MOVEMENTS_SQL = _VALID_T + """
, l AS (
  SELECT l.* FROM ticket_lines l JOIN t ON l.doc_type = t.doc_type AND l.branch_id = t.branch_id
       AND l.station_id = t.station_id AND l.folio = t.folio
  WHERE l.branch_id BETWEEN 1 AND 39 AND t.sale_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
    AND l.product_code IN (SELECT product_code FROM products)
    AND NOT EXISTS (SELECT 1 FROM denied_sales d WHERE d.product_code = l.product_code
                    AND d.branch_id = l.branch_id AND d.station_id = l.station_id)
), mv AS (
  SELECT branch_id, station_id, folio, product_code, COUNT(move_type) AS typed, COUNT(*) AS n
  FROM movements GROUP BY 1, 2, 3, 4
)
SELECT l.branch_id, COUNT(*) AS lines, CAST(SUM(l.qty) AS DOUBLE) AS qty,
       COUNT(*) FILTER (WHERE mv.n > 0) AS untyped_only
FROM l LEFT JOIN mv ON l.branch_id = mv.branch_id AND l.station_id = mv.station_id
     AND l.folio = mv.folio AND l.product_code = mv.product_code
WHERE COALESCE(mv.typed, 0) = 0
GROUP BY l.branch_id"""

DENIED_SALES_IMPACT_SQL = _VALID_T + """
, d AS (SELECT product_code, branch_id, station_id, COUNT(*) AS denials FROM denied_sales GROUP BY 1, 2, 3),
  r AS (SELECT l.product_code, l.branch_id, l.station_id, COUNT(*) AS n, SUM(l.qty) AS q
        FROM ticket_lines l JOIN t ON l.doc_type = t.doc_type AND l.branch_id = t.branch_id
             AND l.station_id = t.station_id AND l.folio = t.folio
        WHERE t.sale_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31' GROUP BY 1, 2, 3)
SELECT d.product_code, d.branch_id, d.station_id, d.denials, COALESCE(r.n, 0) AS lines_removed,
       CAST(r.q AS DOUBLE) AS qty_removed
FROM d LEFT JOIN r ON d.product_code = r.product_code AND d.branch_id = r.branch_id
     AND d.station_id = r.station_id"""

MOVEMENT_MULTIPLICITY_SQL = _VALID_T + """
, g AS (
  SELECT l.doc_type, l.branch_id, l.station_id, l.folio, l.product_code, SUM(l.qty) AS q
  FROM ticket_lines l JOIN t ON l.doc_type = t.doc_type AND l.branch_id = t.branch_id
       AND l.station_id = t.station_id AND l.folio = t.folio
  WHERE l.branch_id BETWEEN 1 AND 39 AND t.sale_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
    AND l.product_code IN (SELECT product_code FROM products)
    AND NOT EXISTS (SELECT 1 FROM denied_sales d WHERE d.product_code = l.product_code
                    AND d.branch_id = l.branch_id AND d.station_id = l.station_id)
  GROUP BY 1, 2, 3, 4, 5
), mv AS (
  SELECT branch_id, station_id, folio, product_code, COUNT(*) AS k FROM movements
  WHERE move_type IS NOT NULL GROUP BY 1, 2, 3, 4
), gk AS (
  SELECT g.q, CAST(COALESCE(mv.k, 0) AS INTEGER) AS k FROM g LEFT JOIN mv ON g.branch_id = mv.branch_id
       AND g.station_id = mv.station_id AND g.folio = mv.folio AND g.product_code = mv.product_code
)
SELECT k, COUNT(*) AS groups, CAST(SUM(q) AS DOUBLE) AS q_total, CAST(SUM(q * k * k) AS DOUBLE) AS units_counted
FROM gk GROUP BY k"""

SHARED_FOLIOS_SQL = """
WITH s AS (SELECT branch_id, station_id, folio FROM tickets GROUP BY 1, 2, 3
           HAVING COUNT(*) FILTER (WHERE doc_type = 1) > 0 AND COUNT(*) FILTER (WHERE doc_type = 2) > 0),
     lc AS (SELECT branch_id, station_id, folio, COUNT(*) AS n FROM ticket_lines GROUP BY 1, 2, 3)
SELECT s.branch_id, COUNT(*) AS folios, COALESCE(SUM(lc.n), 0) AS lines
FROM s LEFT JOIN lc ON s.branch_id = lc.branch_id AND s.station_id = lc.station_id AND s.folio = lc.folio
GROUP BY s.branch_id"""

UNCATALOGUED_SALES_SQL = _VALID_T + """
SELECT l.branch_id, l.product_code, COUNT(*) AS lines, CAST(SUM(l.qty) AS DOUBLE) AS qty,
       MIN(t.sale_date) AS first_date, MAX(t.sale_date) AS last_date
FROM ticket_lines l JOIN t ON l.doc_type = t.doc_type AND l.branch_id = t.branch_id
     AND l.station_id = t.station_id AND l.folio = t.folio
WHERE l.branch_id BETWEEN 1 AND 39 AND t.sale_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
  AND l.product_code NOT IN (SELECT product_code FROM products)
  AND NOT EXISTS (SELECT 1 FROM denied_sales d WHERE d.product_code = l.product_code
                  AND d.branch_id = l.branch_id AND d.station_id = l.station_id)
  AND EXISTS (SELECT 1 FROM movements m WHERE m.move_type IS NOT NULL AND m.product_code = l.product_code
              AND m.branch_id = l.branch_id AND m.station_id = l.station_id AND m.folio = l.folio)
GROUP BY l.branch_id, l.product_code"""

TICKET_TIME_VALIDATION_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(sold_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                 THEN try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') END AS st FROM tickets)
SELECT doc_type, branch_id, station_id, folio, sold_at, st AS sale_time, CAST(st AS DATE) AS sale_date,
       CASE WHEN st IS NOT NULL THEN 'ok' WHEN sold_at IS NULL OR trim(sold_at) = '' THEN 'missing'
            ELSE 'invalid' END AS verdict
FROM p"""

ARRIVAL_DELAY_PROFILE_SQL = """
WITH p AS (
  SELECT branch_id, (epoch_us(loaded_at) - epoch_us(try_strptime(sold_at, '%Y-%m-%d %H:%M:%S'))) / 3.6e9 AS h
  FROM tickets
  WHERE regexp_full_match(sold_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    AND try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT branch_id, CASE WHEN h < 1 THEN 'under 1 hour' WHEN h < 24 THEN '1 to 24 hours'
                       WHEN h < 168 THEN '1 to 7 days' ELSE 'over 7 days' END AS delay_class,
       COUNT(*) AS tickets, MAX(h) AS max_delay_hours
FROM p GROUP BY 1, 2"""
