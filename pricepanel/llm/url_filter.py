"""URL allow/block rules, matched with a sort-merge range join using built-in functions.

Reversing the labels of ``www.example.net`` gives ``net.example.www.``, so a domain and all its
subdomains form one contiguous key range, as do all paths with a common prefix. These ranges are
either nested or disjoint, so a sweep in key order finds the innermost range containing each URL.
The first sweep finds a URL's domains that have rules, and the second finds the longest matching
path prefix under each. Rules are never broadcast or collected, so the rules table can be as large
as the URL table.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    last,
    length,
    lit,
    regexp_count,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    transform,
    translate,
)

from pricepanel.llm.columns import add_lookup_column
from pricepanel.llm.slices import KeySlices
from pricepanel.sources.staging import stage_result

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so prefix + sentinel sorts after every string with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns, overwriting any existing ones.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host, then in favour of ``block``. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    The host is the text between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased.
    A null URL or one without ``://`` has an empty host and path. A null rule path matches every
    path; rules without a host or a valid verdict are ignored. Duplicate rows are preserved.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    url = coalesce(col(url_col), lit(""))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    distinct_urls = stage_result(parsed.select("host", "path").distinct(), "addresses")
    best_rules = _find_best_rules(
        distinct_urls, stage_result(_normalize_rules(rules), "url_rules")
    )
    joined, match_col = add_lookup_column(parsed, concat("host", "path"), best_rules)
    verdict = coalesce(col(match_col)["verdict"], lit(default))
    return joined.withColumns(
        {"rule": col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per ``site`` and ``path``; a greater ``match`` means higher precedence."""
    valid_rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter(
        col("host").rlike(r"\A[^/?#]+\z")
        & ~col("path").rlike("[?#]")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    deduplicated = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    rule = concat("host", "path")
    match = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return deduplicated.select(
        _reverse_host_key("host").alias("site"), "path", match.alias("match")
    )


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence matching rule per distinct URL, omitting unmatched URLs.

    Each probe key is suffixed with the rest of its URL to make it unique. This lets slice
    boundaries split a skewed host or path shared by a large fraction of the URLs.
    """
    host_probes = urls.withColumn(
        "key", concat(_reverse_host_key("host"), lit("/"), "path")
    )
    site_prefixes = rules.select(
        col("site").alias("prefix"), col("site").alias("match")
    ).distinct()
    site_matches = _match_longest_prefix(host_probes, site_prefixes).withColumn(
        "site", explode(_ancestor_site_keys("match"))
    )

    key = concat("site", lit("/"), "path", lit("?"), "host")
    path_probes = stage_result(
        site_matches.select("host", "path", key.alias("key")), "ruled_addresses"
    )
    path_prefixes = rules.select(
        concat("site", lit("/"), "path").alias("prefix"), "match"
    )
    return (
        _match_longest_prefix(path_probes, path_prefixes)
        .groupBy(concat("host", "path"))
        .agg(F.max("match"))
    )


def _match_longest_prefix(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add the ``match`` of the longest ``prefix`` of each ``key``, dropping unmatched probes.

    The sweep simulates a stack, pushing a prefix at the start of its range and popping it at the
    end. The running sum of these steps is the stack height, and the top is the last prefix pushed
    at that height. Each range is replicated to every slice it overlaps, so slices are independent.
    """
    probes = probes.withColumn("key", col("key").cast("binary"))
    range_start = col("prefix").cast("binary")
    range_end = concat(range_start, lit(_UPPER_BOUND_SENTINEL))
    slices = KeySlices.balancing(
        probes.select("key").union(prefixes.select(range_start))
    )

    slice_ids = sequence(slices.number_of(range_start), slices.number_of(range_end))
    boundary_events = array(
        struct(range_start.alias("key"), lit(1).alias("step")),
        struct(range_end.alias("key"), lit(-1).alias("step")),
    )
    sliced_prefixes = prefixes.withColumn("slice", explode(slice_ids))
    probe_events = probes.withColumns(
        {"slice": slices.number_of(col("key")), "step": lit(0)}
    )
    events = probe_events.unionByName(
        sliced_prefixes.select("slice", "match", inline(boundary_events)),
        allowMissingColumns=True,
    )

    sweep_window = Window.orderBy("key", desc("step")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    stack_top = last("match", ignorenulls=True).over(
        sweep_window.partitionBy("slice", "height")
    )
    return (
        slices.spread(events, "slice")
        .withColumn("height", F.sum("step").over(sweep_window.partitionBy("slice")))
        .filter("height > 0 AND step >= 0")
        .withColumn("match", stack_top)
        .filter("step = 0")
        .drop("key", "slice", "step", "height")
    )


def _reverse_host_key(host_col: str) -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _ancestor_site_keys(site_col: str) -> Column:
    """Return an array of the keys of a site and all its parent domains."""
    depths = sequence(lit(1), regexp_count(site_col, lit(r"\.")))
    dot = lit(".")
    return transform(
        depths,
        lambda depth: concat(
            call_function("substring_index", site_col, dot, depth), dot
        ),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
