"""Allow or block pages by host and path, using rule lists of any size.

With its labels reversed, a host is a prefix of all its subdomains: ``org.example.`` of ``org.example.www.``. One
sorted sweep therefore finds the rule hosts that match each URL, and a second finds the matching paths on those hosts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
)

from tallyseal.llm.columns import ascii_lower
from tallyseal.llm.prefix_sweep import find_matching_prefixes

RULE_SCHEMA = "host string, path string, verdict string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path continues
    from there to ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``.

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule wins; ties go to ``block``, then to the longer host. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A rule with a null path matches every path; a rule without a host or verdict is ignored.
    Duplicate pages are preserved, duplicate rules count once, and other columns are not read.
    """
    rules = _deduplicate_rules(rules)
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", ascii_lower(host).alias("host"), path.alias("path"))

    host_matches = find_matching_prefixes(
        urls.select(_host_key("host").alias("key"), struct("*").alias("point")),
        rules.selectExpr("host_key AS key", "host_key AS entry").distinct(),
    )
    # URLs with no matching host get an empty host key, which matches no rule.
    probes = host_matches.selectExpr(
        "point.*", "position", "explode_outer(entries) AS host_key"
    ).fillna("", "host_key")
    path_matches = find_matching_prefixes(
        probes.select(
            _path_key().alias("key"), struct("position", *urls.columns).alias("point")
        ),
        rules.select(_path_key().alias("key"), "entry"),
    )
    best_matches = path_matches.groupBy("point").agg(
        F.max(array_max("entries")).alias("best")
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return best_matches.select(
        "point.page_id", "point.host", "point.path", "best.rule", verdict
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one ``entry`` per ``host_key`` and ``path``. The entry that sorts highest takes precedence."""
    entry = """struct(length(host || path) AS size, verdict = 'block' AS blocks, length(host) AS host_size,
        host || path AS rule, verdict)"""
    return (
        rules.select(
            ascii_lower("host").alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        )
        .filter("host <> '' AND NOT contains(host, '?') AND verdict IS NOT NULL")
        .groupBy(_host_key("host").alias("host_key"), "path")
        .agg(F.max(expr(entry)).alias("entry"))
    )


def _host_key(host_col: str) -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _path_key() -> Column:
    """Concatenate the host key and path with a delimiter that cannot occur in a host."""
    return concat("host_key", lit("?"), "path")
