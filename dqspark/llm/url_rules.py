"""Allow and block rules for URL prefixes, by a sort-merge range join.

A rule's host, its labels in reverse order, and its path form a key; all keys
that begin with it lie in an interval.  Intervals of one host are nested or apart.  In key order, an interval's
start puts its rule on a stack and its end takes it off; the rule on
top is the longest that holds for the URLs in between.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Sorts after every other character; it closes the interval of a prefix.
LAST = "\U0010FFFF"
#: Pages of one domain that are sorted together, about; the number of groups follows from the table's size.
GROUP_PAGES = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def stack_changes(rules: DataFrame) -> DataFrame:
    """``site, path, top``: in path order, the rule on top of the site's stack from that path on.

    ``rules`` has ``host, path, verdict``.  Of rules for the same prefix a blocking one wins; null hosts or paths are left out.
    """
    rules = (rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(reversed_host(F.col("host")).alias("site"), "path",
                     F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict").alias("own")))
    shorter = rules.withColumn("n", F.explode(F.sequence(F.lit(0), F.greatest(F.length("path") - 1, F.lit(0))))).where("n < length(path)")
    outer = rules.select("site", F.col("path").alias("start"), F.col("own").alias("outer"))
    around = (shorter.withColumn("start", F.expr("substring(path, 1, n)")).join(outer, ["site", "start"])
              .groupBy("site", "path").agg(F.max("outer").alias("outer")))
    ends = rules.join(around, ["site", "path"], "left").select("site", F.concat("path", F.lit(LAST)).alias("path"), F.struct(F.col("outer").alias("rule")).alias("top"))
    return rules.select("site", "path", F.struct(F.col("own").alias("rule")).alias("top")).union(ends)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow", spread: int | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    A rule fits its host and all subdomains where the URL's path begins with the rule's; the longest fitting
    rule decides, and ``otherwise`` is the verdict without one.  URLs that are null or have no ``://`` have an empty host and path.
    Pages of one domain are dealt to ``spread`` groups, each with all of that domain's rules, so a frequent domain is
    no burden to one task; by default there are enough groups for a domain that has all pages.  Rows equal in id, host and path give one row; other columns are not read.
    """
    spread = spread or 1 + pages.count() // GROUP_PAGES
    changes = stack_changes(rules)
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    judged = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = F.reverse(F.split("host", r"\."))
    # A host is subject to the rules of itself and of every domain above it.
    sites = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, deepest)))), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    probes = (judged.select("*", F.explode(sites).alias("site")).join(changes.select("site").distinct(), "site")
              .withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(spread)).cast("int")))
    dealt = changes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    both = (probes.select("site", "part", "path", F.lit(1).alias("page"), F.lit(None).cast(changes.schema["top"].dataType).alias("top"), "page_id", "host")
            .union(dealt.select("site", "part", "path", F.lit(0), "top", F.lit(None), F.lit(None))))
    sweep = Window.partitionBy("site", "part").orderBy("path", "page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fitting = both.withColumn("top", F.last("top", ignorenulls=True).over(sweep)["rule"]).where("page = 1 and top is not null")
    every = judged.select("page_id", "host", "path", F.lit(None).cast(fitting.schema["top"].dataType).alias("top"))
    return (every.union(fitting.select("page_id", "host", "path", "top")).groupBy("page_id", "host", "path").agg(F.max("top").alias("top"))
            .select("page_id", "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(otherwise)).alias("verdict")))
