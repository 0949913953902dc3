"""Judge web addresses by allow and block rules, with DataFrame functions only.

Every address is expanded into expressions, suffixes of its host with prefixes of
its path, that have as many labels and characters as some rule.  So a host of many
labels takes no more expressions than others.  Expressions meet rules in
an equi-join on the first PREFIX hex digits of their SHA-256 digests; the full
digests then confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = 8


def host_and_path(url: str) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased, and from there up to ``?`` or ``#``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` (url and other columns) with host, path, rule and verdict.

    ``rules`` has verdict (allow or block), host and path.  A rule fits its host
    and every subdomain, if the address's path starts with the rule's.  The longest
    fitting rule wins, and block wins where rules are equal; ``rule`` is its host
    and path.  An address that no rule fits has a null rule and the verdict
    ``otherwise``.  Null addresses and those without ``://`` have an empty host
    and path, which no rule fits, and neither does a rule whose path starts without
    a slash fit any address.  Columns of the same names are replaced.
    """
    rule = F.concat(F.translate("host", ascii_uppercase, ascii_lowercase), F.coalesce("path", F.lit("")))
    long = F.length(F.coalesce("path", F.lit("")))
    rules = (rules.where("host rlike '^[^/?#]+$' and coalesce(path, '') rlike '^(/|$)'")
             .select(rule.alias("rule"), "verdict", F.size(F.split("host", r"\.")).alias("labels"), long.alias("long"))
             .withColumn("digest", F.sha2("rule", 256)).withColumn("start", F.left("digest", F.lit(PREFIX))))
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.long).alias("long")) for r in rules.select("labels", "long").distinct().collect()]
    host, path = host_and_path("url")
    pages = pages.withColumns({"host": host, "path": path})

    expanded = (pages.select("host", "path").where("host != ''").distinct()
                .withColumns({"host_labels": F.size(F.split("host", r"\.")), "path_long": F.length("path")})
                .select("*", F.explode(F.array(*shapes).cast("array<struct<labels:int,long:int>>")).alias("shape"))
                .where("shape.labels <= host_labels and shape.long <= path_long")
                .select("host", "path", F.expr("sha2(concat(substring_index(host, '.', -shape.labels), left(path, shape.long)), 256)").alias("found")))
    fits = (expanded.withColumn("start", F.left("found", F.lit(PREFIX))).join(rules, "start").where(F.col("found") == F.col("digest"))
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("size"), "verdict", "rule")).alias("best")))
    return (pages.drop("rule", "verdict").join(fits, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(otherwise))}).drop("best"))
