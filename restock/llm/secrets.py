"""Secrets in texts, judged by who else has them, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.llm.corpus import corpus_table
from restock.session import checkpoint_root

#: What is always reported: its pattern, the group that holds the value and the value's least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Any other long run of the characters that credentials are made of is reported only if it is live.
LIVE, RUN = "live", r"[A-Za-z0-9+/_.=-]{20,}"
#: Live-looking values have letters and digits, this many different characters and no word that marks a sample.
DIFFERENT_CHARACTERS = 10
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|changeme|your|xxxx|1234567"
#: From this number of owners on, a value counts as a copied example.
MANY_OWNERS = 3
#: The rows of a frequent value are dealt to this many tasks.
SALTS = 16


def matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """The pattern's matches in order: kind, the length of the text before each, the match and its value.

    The text between matches and the matches themselves give the places; most texts have none
    and are read once.
    """
    found = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, match: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), match.alias("match")))
    found = F.filter(found, lambda m: m.match.isNotNull())
    value = (lambda m: F.regexp_extract(m.match, pattern, group)) if group else (lambda m: m.match)
    found = F.transform(found, lambda m: F.struct(m.kind.alias("kind"), m.gap.alias("gap"), F.length(m.match).alias("length"),
                                                  value(m).alias("value")))
    return F.when(text.rlike(pattern), found)


def looks_live(value: Column) -> Column:
    different = F.size(F.array_distinct(F.split(value, "")))
    return (value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (different >= DIFFERENT_CHARACTERS) & ~value.rlike(PLACEHOLDER))


def ownership(spans: DataFrame) -> DataFrame:
    """For each value's hash, in how many repositories and with how many owners it occurs.

    Repositories are counted for each owner first, so a value that is everywhere is spread
    over the owners, and each partition sends a repository once.
    """
    return (spans.select("hash", "owner", "repository").distinct().groupBy("hash", "owner").agg(F.count("*").alias("n"))
            .groupBy("hash").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners")))


def find_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Find credentials in every text and tell those of one owner from examples that many have copied.

    Takes ``doc_id`` and ``text``; ``repository`` and ``owner`` say where a text comes from (null
    is a value of its own). Returns one row per input row: doc_id and ``secrets``, an array of
    kind, start, end (code points, end exclusive), verdict, n_repositories and n_owners, sorted
    by start and then by kind as listed in ``PATTERNS``, ``live`` last.

    ``verdict`` is ``copied`` for a value with many owners, ``live`` for one that has a single
    owner and looks random, else ``unclear``. Matches of ``PATTERNS`` are always listed; other
    runs of credential characters only where they are live. Kinds may overlap: an assigned
    value can be a hex string too. Null and empty texts have no secrets; rows that repeat an id
    stay rows of their own; no rows give no rows.
    """
    checkpoint_root(docs.sparkSession)
    text, none = F.coalesce("text", F.lit("")), F.array().cast("array<struct<kind:string,gap:int,length:int,value:string>>")
    by_kind = F.array(*(F.coalesce(matches(text, kind, pattern, group), none)
                        for kind, (pattern, group, _) in {**PATTERNS, LIVE: (RUN, 0, 20)}.items()))
    found = docs.select("doc_id", repository.alias("repository"), owner.alias("owner"), by_kind.alias("found"),
                        F.monotonically_increasing_id().alias("row")).checkpoint()

    order = Window.partitionBy("row", "kind").orderBy("place")
    shortest = F.coalesce(*(F.when(F.col("kind") == kind, least) for kind, (_, _, least) in PATTERNS.items()), F.lit(0))
    live = looks_live(F.col("value"))
    spans = (found.select("row", "doc_id", "repository", "owner", F.explode("found").alias("found"))
             .select("row", "doc_id", "repository", "owner", F.posexplode("found").alias("place", "m"))
             .select("row", "doc_id", "repository", "owner", "place", "m.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(order))
             .where((F.length("value") >= shortest) & ((F.col("kind") != LIVE) | live))
             .select("row", "doc_id", "repository", "owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end",
                     F.xxhash64("value").alias("hash"), live.alias("looks_live"), F.pmod("row", F.lit(SALTS)).alias("salt"))
             .checkpoint())
    owners = ownership(spans).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    verdict = (F.when(F.col("n_owners") >= MANY_OWNERS, "copied").when((F.col("n_owners") == 1) & F.col("looks_live"), "live")
               .otherwise("unclear"))
    rank = F.array_position(F.array(*map(F.lit, [*PATTERNS, LIVE])), F.col("kind"))
    judged = (spans.join(owners, ["hash", "salt"]).withColumn("verdict", verdict)
              .where((F.col("kind") != LIVE) | (F.col("verdict") == "live"))
              .select("row", F.struct("start", rank.alias("rank"), "end", "kind", "verdict", "n_repositories", "n_owners").alias("s"))
              .groupBy("row").agg(F.sort_array(F.collect_list("s")).alias("s")))
    kept = F.transform("s", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.verdict.alias("verdict"),
                                               s.n_repositories.alias("n_repositories"), s.n_owners.alias("n_owners")))
    nothing = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,verdict:string,n_repositories:bigint,n_owners:bigint>>")
    has_any = F.exists("found", lambda kind: F.size(kind) > 0)
    return (found.where(has_any).join(judged, "row", "left").select("doc_id", F.coalesce(kept, nothing).alias("secrets"))
            .union(found.where(~has_any).select("doc_id", nothing)))


def listed(secrets: Column) -> Column:
    """kind:start:end of every secret, joined by commas."""
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets; each document counts as a repository of its source."""
    found = find_secrets(corpus_table(spark, data_dir, "documents"), F.col("doc_id"), F.col("source"))
    of_kinds = lambda kinds: F.filter("secrets", lambda s: s.kind.isin(*kinds))
    judged = lambda verdict: F.size(F.filter("secrets", lambda s: s.verdict == verdict)).cast("long")
    return found.select("doc_id", *(F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(listed(of_kinds(PATTERNS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        judged("live").alias("n_live"), judged("copied").alias("n_copied"))
