"""Daily sales per branch, product and day from the point-of-sale tables.

Rules, in order:

* a ticket counts when its branch is requested and ``sold_at`` is valid
  ``yyyy-MM-dd HH:mm:ss`` text of a real time whose date lies in the window;
* lines join their ticket on (doc_type, branch_id, station_id, folio); lines
  without a ticket are dropped;
* per ticket and product, ``q`` is the summed quantity, ``k`` the number of typed
  movements on (branch_id, station_id, folio, product_code) -- the document type
  is not part of that key, so documents sharing a folio share movements -- and
  ``m`` their summed quantity; groups with no typed movement are dropped;
* a refusal of a product at a till (denied_sales) removes all that product's sales
  at that till;
* only catalogued codes are kept (exact text);
* per product and day, ``units_sold = sum(q * k * k)`` and ``units_moved = sum(m)``.

The square in ``units_sold`` reproduces the established figures, where each line is
matched against its movements once before and once after the per-ticket sum.
``count_once=True`` gives ``sum(q)`` instead.

Plan shape: the ticket filter is pushed into the Parquet scan (branch range and a
text range on ``sold_at``); movements are reduced to one row per key before the join
(so they are never multiplied out); the refusal anti-join and the catalogue join run
after aggregating to (branch, till, product, day), which is orders of magnitude
smaller than the lines and spreads a hot product over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions.dates import in_date_range, parse_sale_time, sale_time_text_range
from restock.schemas import DENIED_KEY, MOVE_KEY, TICKET_KEY

HISTORY_START, HISTORY_END = "2022-01-01", "2023-12-31"
HOLDOUT_START, HOLDOUT_END = "2024-01-01", "2024-01-31"
EXPORT_BRANCHES = range(1, 40)


def branch_filter(c: Column, branches: Sequence[int] | range | None) -> Column:
    """Keep the requested branches; a contiguous range becomes a pushed-down range."""
    if branches is None:
        return F.lit(True)
    if isinstance(branches, range) and branches.step == 1:
        return c.between(branches.start, branches.stop - 1)
    return c.isin([int(b) for b in branches])


def valid_tickets(tickets: DataFrame, start: str, end: str, branches=None) -> DataFrame:
    """Tickets with a valid sale time dated in [start, end], with their sale date."""
    return (tickets
            .where(branch_filter(F.col("branch_id"), branches)
                   & sale_time_text_range(F.col("sold_at"), start, end))
            .select(*TICKET_KEY, parse_sale_time(F.col("sold_at")).cast("date").alias("sale_date"))
            .where(in_date_range(F.col("sale_date"), start, end)))


QTY_SCALE = 10_000  # quantities have four decimal places


def units(c: str) -> Column:
    """A decimal(18,4) quantity as an exact count of 1/10000 units (a long).

    Sums of longs stay in the fast fixed-width aggregation path; wide decimal sums go
    through arbitrary-precision arithmetic. Overflow raises under ANSI mode.
    """
    return (F.col(c) * QTY_SCALE).cast("long")


def to_quantity(c: Column) -> Column:
    """Back from 1/10000 units to a double (exact for sums below 2^53 units)."""
    return c.cast("double") / F.lit(float(QTY_SCALE))


FOLIO_KEY = ["branch_id", "station_id", "folio"]


def by_folio(df: DataFrame, tables, branches=None, otherwise: Sequence[str] = ()) -> DataFrame:
    """Hash-partition by folio, which tickets, lines and movements share.

    Both joins and the per-ticket sum then run with one shuffle per input, if the session lets
    joins reuse a partitioning on a subset of their keys; in other sessions this would only add
    a shuffle, unless the rows are about to be grouped: they are then partitioned by the keys ``otherwise``,
    as a task that groups nearly unique keys before the shuffle holds all it reads. No count is given, so adaptive execution merges small partitions. Tables stored
    in buckets are partitioned by folio already. A few listed branches are left to the planner,
    which may broadcast their tickets and then needs no shuffle of the lines.
    """
    strict = df.sparkSession.conf.get("spark.sql.requireAllClusterKeysForCoPartition", "true").lower() != "false"
    keys = otherwise if strict else FOLIO_KEY
    return df if not keys or tables.in_buckets or isinstance(branches, list) else df.repartition(*keys)


def typed_movements(tables, branches=None) -> DataFrame:
    """One row per movement key: k typed movements (repeats counted) and their quantity m.

    ``m`` is in 1/10000 units (see ``units``).
    """
    typed = (tables.movements.where(branch_filter(F.col("branch_id"), branches) & F.col("move_type").isNotNull())
             .select(*MOVE_KEY, "move_qty"))
    return (by_folio(typed, tables, branches, MOVE_KEY).groupBy(*MOVE_KEY)
            .agg(F.count(F.lit(1)).alias("k"), F.sum(units("move_qty")).alias("m")))


def ticket_product_groups(tables, start: str, end: str, branches=None) -> DataFrame:
    """Per dated ticket and product: q = summed quantity in 1/10000 units, and its line count."""
    tickets = by_folio(valid_tickets(tables.tickets, start, end, branches), tables, branches)
    lines = by_folio(tables.ticket_lines
                     .where(branch_filter(F.col("branch_id"), branches))
                     .select(*TICKET_KEY, "product_code", "qty"), tables, branches)
    return (lines.join(tickets, TICKET_KEY, "inner")
            .groupBy(*TICKET_KEY, "product_code", "sale_date")
            .agg(F.sum(units("qty")).alias("q"), F.count(F.lit(1)).alias("lines")))


def matched_groups(tables, start: str, end: str, branches=None) -> DataFrame:
    """Ticket-product groups with at least one typed movement: q, k, m."""
    groups = ticket_product_groups(tables, start, end, branches)
    return groups.join(typed_movements(tables, branches), MOVE_KEY, "inner")


def refused_keys(denied_sales: DataFrame, branches=None) -> DataFrame:
    """Distinct (product, branch, till) refusals."""
    return (denied_sales.where(branch_filter(F.col("branch_id"), branches))
            .select(*DENIED_KEY).distinct())


def exclude_refused(df: DataFrame, denied_sales: DataFrame, branches=None) -> DataFrame:
    """Drop rows whose (product, branch, till) was ever refused.

    Written as a left join plus a NULL test rather than an anti join on purpose:
    the optimizer pushes anti joins below aggregations, back onto the raw lines,
    which would shuffle every line once more by a key with a hot product. This form
    stays where it is written, on rows already aggregated per till and day.
    """
    flagged = refused_keys(denied_sales, branches).withColumn("_refused", F.lit(True))
    return (df.join(flagged, DENIED_KEY, "left").where(F.col("_refused").isNull())
            .drop("_refused"))


def daily_sales(tables, start: str = HISTORY_START, end: str = HISTORY_END,
                branches=EXPORT_BRANCHES, count_once: bool = False) -> DataFrame:
    """Daily sales rows: branch_id, product_code, product_name, units_sold, sale_date, units_moved.

    One row per (branch_id, product_code, sale_date) with sales; days without sales
    have no row. Sums ignore nulls and are null when every input is null.
    """
    groups = matched_groups(tables, start, end, branches)
    sold = F.col("q") if count_once else F.col("q") * (F.col("k") * F.col("k"))
    # Partitioned by day, the rows serve the sums per till and then those per day. Few groups share a till and day
    # within a task, so summing before the shuffle would cost memory and save little.
    by_day = (groups.select("branch_id", "station_id", "product_code", "sale_date", sold.alias("sold"), "m")
              .repartition("branch_id", "product_code", "sale_date"))
    per_till = (by_day.groupBy("branch_id", "station_id", "product_code", "sale_date")
                .agg(F.sum("sold").alias("units_sold"), F.sum("m").alias("units_moved")))
    kept = exclude_refused(per_till, tables.denied_sales, branches)
    per_day = (kept.groupBy("branch_id", "product_code", "sale_date")
               .agg(F.sum("units_sold").alias("units_sold"), F.sum("units_moved").alias("units_moved")))
    return (per_day.join(tables.products.select("product_code", "product_name"), "product_code", "inner")
            .select("branch_id", "product_code", "product_name",
                    to_quantity(F.col("units_sold")).alias("units_sold"), "sale_date",
                    to_quantity(F.col("units_moved")).alias("units_moved")))
