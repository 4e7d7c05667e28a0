"""Allow and block rules for URLs by a sort-merge range join.

A rule (host, path) becomes the key ``<labels of the host in reverse order>/<path>``.
It fits a URL if it is a prefix of the URL's key, cut after as many host labels as
the rule has: prefixes are intervals of sorted keys.  Rules and URLs are sorted
together, and the sweep over them hands every URL the stack of rules that contain
the last rule begun before it.  The deepest of these whose interval has not ended
yet is the longest rule that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlens.llm.text import ascii_lower


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.substring_index(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), "#", 1), F.lit(""))
    rest = F.substring_index(rest, "?", 1)
    host = F.substring_index(rest, "/", 1)
    return ascii_lower(host), F.substring(rest, F.length(host) + 1, F.length(rest))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """``site, path, stack``: every rule with the rules of its site that contain it,
    the longest first and itself included."""
    rules = rules.select(
        _reversed(ascii_lower(F.col("host"))).alias("site"), F.col("path"), F.col("verdict"),
        F.concat(ascii_lower(F.col("host")), "path").alias("rule"),
    ).groupBy("site", "path").agg(F.max("rule").alias("rule"), F.max("verdict").alias("verdict"))
    cuts = rules.select("site", "path", F.explode(F.sequence(F.lit(0), F.length("path"))).alias("cut"))
    outer = rules.select("site", F.col("path").alias("start"), "rule", "verdict")
    entry = F.struct(F.length("start").alias("length"), "start", "rule", "verdict")
    return (
        cuts.withColumn("start", F.expr("left(path, cut)")).join(outer, ["site", "start"])
        .groupBy("site", "path").agg(F.sort_array(F.collect_list(entry), asc=False).alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow",
               slices: int | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains if the
    URL's path starts with the rule's path.  The longest rule (host and path together)
    wins, between equally long ones the one with the longer host; of rules repeated
    with different verdicts, ``block``.  ``rule`` is null and the verdict ``default``
    where none fits.

    A URL is judged once however often it occurs.  URLs of one site are spread over
    ``slices`` sweeps (default: the number of shuffle partitions), each with that
    site's rules, so that a busy site fills no single task.

    * Null URL, or one without ``://``: empty host and path, which no rule fits.
    * No rules, or an empty table: defaults, or an empty result.
    * Other columns are passed through, but those named like a result are replaced.
    """
    slices = slices or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stacks = _rule_stacks(rules)
    host, path = host_and_path(F.col("_url"))
    urls = (
        pages.select(F.col(url_column).alias("_url")).distinct().select("_url", host.alias("host"), path.alias("path"))
    )
    labels = F.split(_reversed(F.col("host")), r"\.")
    sites = urls.select(
        "_url", "path", F.explode(F.transform(
            F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, F.lit(1), n), ".")
        )).alias("site"),
    )
    ruled = sites.join(stacks.select("site").distinct(), "site", "left_semi")
    points = ruled.select(
        "site", F.pmod(F.xxhash64("_url"), F.lit(slices)).alias("slice"), "path", F.lit(1).alias("kind"), "_url",
        F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"),
    )
    begins = stacks.select(
        "site", F.explode(F.expr(f"sequence(0L, {slices - 1}L)")).alias("slice"), "path",
        F.lit(0).alias("kind"), F.lit(None).cast("string").alias("_url"), "stack",
    )
    sweep = Window.partitionBy("site", "slice").orderBy("path", "kind").rowsBetween(Window.unboundedPreceding, 0)
    active = F.filter("active", lambda rule: F.startswith(F.col("path"), rule["start"]))
    best = (
        points.union(begins).withColumn("active", F.last("stack", ignorenulls=True).over(sweep))
        .filter("kind = 1").select("_url", "site", F.get(active, F.lit(0)).alias("best")).filter("best is not null")
        .groupBy("_url").agg(F.max(F.struct(
            F.length("best.rule").alias("length"), F.length("site").alias("host_length"), "best.rule", "best.verdict"
        )).alias("best"))
    )
    judged = urls.join(best, "_url", "left").select(
        "_url", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
    results = ["host", "path", "rule", "verdict"]
    packed = pages.select(F.struct(*map(F.col, pages.columns)).alias("_row"), F.col(url_column).alias("_page_url"))
    return packed.join(judged, F.col("_page_url").eqNullSafe(F.col("_url")), "left").select(
        *(F.col("_row")[c].alias(c) for c in pages.columns if c not in results), *results
    )
