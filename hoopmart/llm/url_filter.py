"""URL filtering against allow and block lists of any size, running entirely in the JVM.

With its labels reversed, a host is a prefix of all its subdomains: `com.example.` is a prefix of
`com.example.www.`. A first range join finds the rule hosts that match each host. A second one,
keyed on those hosts followed by the path, finds the rules whose path also matches.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.prefix_join import with_enclosing_prefixes
from hoopmart.operators.lineage import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches credentials, a port and a trailing dot, none of which changes the site a URL refers to.
HOST_STRIP_PATTERN = r"(?s)^.*@|\.?:[0-9]*+\z|\.\z"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns to `pages`, derived from `url`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    runs from there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path; a null path matches any path. The longest rule
    (host plus path) takes precedence, with ties broken by the longer host and then in favour of
    `block`. Rules with a null or empty host, or an unknown verdict, are ignored.

    If no rule matches the raw host, `rule` is null. The verdict then falls back to that of the
    normalized host (without credentials, port or trailing dot), or to `default` if no rule matches
    that either.

    Other columns are passed through. They are shuffled unless few URLs match a rule, so drop large
    columns such as the page content first.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    best_rules = _find_best_matching_rules(
        parsed.select("host", "path"), _normalize_rules(rules)
    )
    joined = parsed.join(best_rules, ["host", "path"], "left")
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path. `block` sorts last, so `max` prefers it."""
    valid = rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    return valid.groupBy(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).agg(F.max("verdict").alias("verdict"))


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and `verdict` for each distinct `host` and `path` with a match."""
    with Scratch(urls.sparkSession) as scratch:
        rules = scratch.write(rules)
        host_prefixes = rules.select(
            _reverse_host(F.col("host")).alias("key")
        ).distinct()
        host_matches = with_enclosing_prefixes(
            _host_variants(urls), host_prefixes, scratch
        )
        rule_hosts = scratch.write(
            host_matches.selectExpr(
                "host", "as_written", "explode(stack.key) AS rule_host"
            )
        )

        probes = urls.join(rule_hosts, "host").select(
            "host", "path", "as_written", _path_key(F.col("rule_host"))
        )
        path_prefixes = rules.select(
            _path_key(_reverse_host(F.col("host"))),
            F.expr(
                "(length(host || path), length(host), host || path AS rule, verdict) AS claim"
            ),
        )
        matches = with_enclosing_prefixes(probes, path_prefixes, scratch).filter(
            "size(stack) > 0"
        )
        best_match_expr = F.expr(
            "max((as_written, array_max(stack.claim) AS claim)) AS best"
        )
        best_matches = matches.groupBy("host", "path").agg(best_match_expr)
        rule_expr = "IF(best.as_written, best.claim.rule, NULL) AS rule"
        return materialize(
            best_matches.selectExpr("host", "path", rule_expr, "best.claim.verdict")
        )


def _host_variants(urls: DataFrame) -> DataFrame:
    """Return each distinct `host`'s raw `key` (`as_written`), and its normalized one if different."""
    host, variant = F.col("host"), F.col("spelling")
    variants = F.array_distinct(
        F.array(host, F.regexp_replace(host, HOST_STRIP_PATTERN, ""))
    )
    exploded = (
        urls.select(host).distinct().select(host, F.explode(variants).alias("spelling"))
    )
    is_raw_host = (variant == host).alias("as_written")
    return exploded.select(host, is_raw_host, _reverse_host(variant).alias("key"))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(reversed_host: Column) -> Column:
    """Build the prefix join key from a reversed host and the path.

    Hosts never contain `#`, so a rule's key can only be a prefix of keys with the same host.
    """
    return F.concat(reversed_host, F.lit("#"), F.col("path")).alias("key")
