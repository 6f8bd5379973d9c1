"""Typed reads of the point-of-sale, catalogue, stock, upload and model tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import md5
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from restock.schemas import SOURCE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def registered_name(data_dir: str, name: str) -> str:
    """The catalog name of a table that is stored in buckets (see ``restock.sources.snapshot``)."""
    return f"restock_{md5(data_dir.rstrip('/').encode()).hexdigest()[:16]}_{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (no inference).

    Parquet columns are bound by name; a column whose stored type differs from the
    declared one makes the scan fail rather than silently re-typing it.
    """
    schema = SOURCE_SCHEMAS[name]
    if spark.catalog.tableExists(registered_name(data_dir, name)):
        return spark.table(registered_name(data_dir, name)).select(*schema.names)
    # Partition columns, as in a snapshot, are read last; keep the declared order.
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.names)


@dataclass
class Tables:
    """Lazy handles on the source tables of one data set.

    Each attribute is read on first use, so a job only plans scans of what it touches. Tables
    from elsewhere, such as a database, are given with ``with_table``.
    """

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def in_buckets(self) -> bool:
        """Whether tickets, lines and movements are stored in buckets by folio."""
        return self.spark.catalog.tableExists(registered_name(self.data_dir, "tickets"))

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy in which ``name`` is replaced by ``df`` (for example a filtered slice)."""
        copy = Tables(self.spark, self.data_dir, dict(self._cache))
        copy._cache[name] = df
        return copy


def load_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """The tables of a folder; ready ``Tables`` are passed on, so every job takes either."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def even_ranges(keys: DataFrame, column: str, parts: int) -> list[str]:
    """SQL conditions that deal the rows to at most ``parts`` ranges of ``column`` with about as many rows each.

    The bounds are quantiles of the key, so gaps and dense stretches do not matter; a single
    value is never split. Together the conditions hold for every row once, nulls included.
    """
    bounds = sorted(set(keys.approxQuantile(column, [i / parts for i in range(1, parts)], 0.1 / parts)))
    bounds = [int(b) for b in bounds]
    if not bounds:
        return ["1 = 1"]
    return [f"{column} < {bounds[0]} OR {column} IS NULL",
            *(f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)), f"{column} >= {bounds[-1]}"]


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, num_partitions: int = 64) -> DataFrame:
    """Read a table of the point-of-sale database over JDBC.

    With a whole-number ``partition_column`` its values are read first, and the table then
    arrives through ``num_partitions`` range queries of equal size that run in parallel on the
    executors; without one it arrives through one connection. The caller supplies the URL,
    credentials and driver class in ``properties``.
    """
    props = dict(properties or {})
    whole = spark.read.jdbc(url, table, properties=props)
    if partition_column is None:
        return whole
    return spark.read.jdbc(url, table, predicates=even_ranges(whole.select(partition_column), partition_column, num_partitions),
                           properties=props)


def jdbc_tables(spark: SparkSession, url: str, properties: dict | None = None, split_by: dict[str, str] | None = None) -> Tables:
    """The source tables of a database under their own names, for use in place of a folder.

    ``split_by`` names the column by which a large table is read in parallel.
    """
    split_by = {"tickets": "folio", "ticket_lines": "folio", "movements": "folio"} if split_by is None else split_by
    scans = {name: jdbc_scan(spark, url, name, properties, split_by.get(name)).select(*schema.names) for name, schema in SOURCE_SCHEMAS.items()}
    return Tables(spark, url, scans)


def parameterized_query(spark: SparkSession, sql: str, args: dict | list | None = None,
                        **views: DataFrame) -> DataFrame:
    """Run SQL text with bound parameters over the given DataFrames.

    Values are bound with named (``:name``) or positional (``?``) markers, never spliced
    into the text. Keyword DataFrames are visible to the query under their names.
    """
    if views:
        return spark.sql(sql, args=args, **views)
    return spark.sql(sql, args=args)
