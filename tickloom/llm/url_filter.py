"""Match URLs against allow and block rules with a sort-merge range join, using only DataFrame functions.

Reversing ``www.example.net`` gives ``net.example.www.``, which makes a domain a prefix of all its subdomains. Keys
that share a prefix form an interval in sort order, and any two such intervals are nested or disjoint. A stack-based
sweep over the sorted interval endpoints and keys therefore finds all prefixes of every key.

The first sweep matches hosts to rule hosts. The second matches paths to the rule paths under each matched host.
Neither the rules nor the URLs need to fit in memory.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    substring,
    when,
)

from tickloom.llm.documents import ascii_lower, unique_column_name, with_lookup
from tickloom.llm.ranges import assign_range_partitions
from tickloom.operators.ordered import running_window
from tickloom.runtime import write_and_reread

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Sweep event types, encoded as their change in stack depth.
PUSH, PROBE, POP = 1, 0, -1
# This byte never occurs in UTF-8, so it sorts after anything that can follow a prefix.
PREFIX_END_SENTINEL = b"\xff"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`apply_url_rules` from a short list of (verdict, host, path) tuples."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add the URL's ``host``, ``path``, best matching ``rule`` and ``verdict`` to each row.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; the path runs from there
    up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest ``rule`` (host plus path) takes precedence, with ties going to the
    longer host; conflicting duplicates resolve to block. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A rule with a null path matches every path, and one with a null host or verdict is ignored.
    """
    rules = write_and_reread(_normalise_rules(rules))
    host, path = (
        coalesce(regexp_extract(url_column, URL_PARTS_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    # Characters beyond the longest rule path cannot affect matching, so truncate to get few distinct keys per site.
    max_path_length = rules.agg(F.max(length("path"))).first()[0] or 0
    url_key = struct("host", substring("path", 1, max_path_length).alias("path"))
    url_keys = write_and_reread(parsed.select(url_key.alias("address")).distinct())
    match_column = unique_column_name(parsed, "winner")
    with_matches = with_lookup(
        parsed, url_key, _select_best_rules(url_keys, rules), match_column
    )
    verdict = coalesce(col(match_column)["verdict"], lit(default))
    return with_matches.withColumns(
        {"rule": col(match_column)["rule"], "verdict": verdict}
    ).drop(match_column)


def prefix_join(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each ``probe`` to the ``value`` of every prefix of its ``key``.

    ``probes`` has the columns ``key`` and ``probe``; ``prefixes`` has a unique ``key`` and a ``value``. Events are
    range-partitioned evenly, which spreads a skewed host across partitions, and each partition is swept independently.
    """
    key = col("key").cast("binary")
    pushes = prefixes.select(
        key.alias("position"), lit(PUSH).alias("step"), "key", "value"
    )
    pops = pushes.withColumns(
        {"position": concat(key, lit(PREFIX_END_SENTINEL)), "step": lit(POP)}
    )
    probe_events = probes.select(
        key.alias("position"), lit(PROBE).alias("step"), "probe"
    )
    events = (
        pushes.union(pops)
        .unionByName(probe_events, allowMissingColumns=True)
        .withColumn("turn", -col("step"))
    )
    partitioned = assign_range_partitions(events, ["position", "turn", "probe"])
    partitioned = partitioned.unionByName(
        _propagate_open_prefixes(partitioned), allowMissingColumns=True
    )

    sweep_window = running_window(
        Window.partitionBy("cell").orderBy("position", "turn")
    )
    depth = F.sum("step").over(sweep_window).cast("int").alias("depth")
    max_depth = (
        partitioned.filter(col("step") != PROBE)
        .select(depth)
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )
    # Each stack level holds the value most recently pushed at that depth.
    levels = [
        last(
            when((col("step") == PUSH) & (col("depth") == level), col("value")), True
        ).over(sweep_window)
        for level in range(1, max_depth + 1)
    ]
    with_stack = partitioned.select("*", depth).withColumn(
        "stack", F.slice(array(*levels), 1, col("depth"))
    )
    return with_stack.filter(col("step") == PROBE).select(
        "probe", explode("stack").alias("value")
    )


def _propagate_open_prefixes(events: DataFrame) -> DataFrame:
    """Replicate each prefix's push event into every later partition that starts inside its interval."""
    endpoints = events.filter(col("step") != PROBE).groupBy("key", "value")
    spanning = endpoints.agg(
        F.min("cell").alias("opens"), F.max("cell").alias("closes")
    ).filter("opens < closes")
    return spanning.select(
        col("key").cast("binary").alias("position"),
        lit(PUSH).alias("step"),
        lit(-PUSH).alias("turn"),
        "value",
        explode(sequence(col("opens") + 1, "closes")).alias("cell"),
    )


def _select_best_rules(url_keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence matching rule for each (host, path) key. Unmatched keys are omitted."""
    hosts = url_keys.select(
        _reverse_host(col("address.host")).alias("key"), col("address").alias("probe")
    )
    domains = prefix_join(
        hosts,
        rules.select(
            col("domain").alias("key"), col("domain").alias("value")
        ).distinct(),
    )
    paths = domains.select(concat_ws("/", "value", "probe.path").alias("key"), "probe")
    rule = concat("host", "path")
    sort_key = struct(
        length(rule).alias("size"),
        length("host").alias("host_size"),
        rule.alias("rule"),
        "verdict",
    )
    matches = prefix_join(
        paths,
        rules.select(
            concat_ws("/", "domain", "path").alias("key"), sort_key.alias("value")
        ),
    )
    return matches.groupBy("probe").agg(F.max("value"))


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path. Rules with a slash in the host can never match and are dropped."""
    valid_rules = rules.filter(~col("host").contains("/") & col("verdict").isNotNull())
    grouped = valid_rules.groupBy(
        ascii_lower("host").alias("host"), coalesce("path", lit("")).alias("path")
    )
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(F.max("verdict"))
    return grouped.agg(verdict.alias("verdict")).withColumn(
        "domain", _reverse_host(col("host"))
    )


def _reverse_host(host: Column) -> Column:
    """Reverse the host's labels. The trailing dot prevents ``example.net`` from matching ``examples.net``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
