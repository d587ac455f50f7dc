"""Classify URLs by explicit rules, falling back to the labels of similar URLs on the same host.

Each host's paths form a tree, which is built to any depth using only DataFrame operations:

1. Numbers and hexadecimal ids in a segment are masked as ``{n}`` and ``{id}``, and a segment that
   is rare under its parent is replaced by ``*``.
2. Sibling branches are categorised as cleaner, typical or dirtier by a two-proportion test on their
   labels. Those that do not differ significantly from their category are merged, subtrees included.

The path from the root to a URL is its *template*, which is blocked if its bad-label rate is high.
Each iteration advances every node to its next fork, so even very long paths need few iterations.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.llm.tasks import pack_columns, unpack_columns
from haulpay.operators.joins import lookup_join, lookup_found
from haulpay.sources.datasets import stage, stage_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
)
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_TEMPLATE_KEY = ["host", "template"]
# A node is identified by its nearest ancestor fork and its depth below that fork.
_NODE_KEY = ["fork", "depth"]


class UrlRule(NamedTuple):
    """A verdict for URLs with the prefix ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building the path tree and blocking templates.

    Attributes:
        min_urls: Minimum number of URLs for a segment to keep its name.
        min_labels: Minimum number of labels for a branch to be compared with its siblings.
        significance: The z-score above which branches are considered different.
        prior_labels: Number of pseudo-labels, half of them bad, used to smooth a template's
            purity (its fraction of bad labels).
        min_purity: The purity at or above which a template is blocked.
    """

    min_urls: int = 5
    min_labels: int = 5
    significance: float = 2.58
    prior_labels: float = 2.0
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    keep: Sequence[str] = ("page_id",),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``keep`` plus ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The verdict comes from the longest rule matching ``url`` (the first on a tie), or from the
    template if no rule matches. Labels are the rule verdicts, falling back to nullable ``is_bad``.

    URLs that are null or lack ``://`` get an empty host and path, and are classified as one group.
    Long paths are not truncated. Duplicate rows are each counted and returned. Templates without
    labels are allowed, empty input returns no rows, and output columns overwrite ``keep`` columns
    of the same name.
    """
    urls = pages.select(
        pack_columns(keep), is_bad.alias("is_bad"), *_parse_host_and_path(F.col("url"))
    )
    urls = urls.select(
        "*",
        _match_longest_rule(rules).alias("fit"),
        _mask_path_ids(F.col("path")).alias("shape"),
    )

    label = F.coalesce(F.col("fit.verdict") == BLOCK, F.col("is_bad").cast("boolean"))
    shape_counts = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("bad"),
    )
    scored_urls = lookup_join(
        urls, _build_templates(shape_counts, settings), ["host", "shape"]
    )
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("fit.rule"),
        "verdict": F.coalesce("fit.verdict", template_verdict),
        "template": F.col("template"),
        "purity": F.col("purity"),
    }
    return scored_urls.select(unpack_columns(keep, output_columns))


def looks_like_junk(html: Column, max_symbol_ratio: float = 0.1) -> Column:
    """Return a weak label: whether the visible text has too many symbols, or null if it is empty."""
    visible_text = F.regexp_replace(html.cast("string"), _MARKUP_PATTERN, "")
    # Wrap the text in a single-element array so it is evaluated once, not once per reference.
    symbol_ratios = F.transform(
        F.array(visible_text),
        lambda text: F.try_divide(
            F.regexp_count(text, F.lit(r"[\p{P}\p{S}]")), F.length(text)
        ),
    )
    return symbol_ratios[0] > max_symbol_ratio


def _parse_host_and_path(url: Column) -> list[Column]:
    url = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [host.alias("host"), path.alias("path")]


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule:string, verdict:string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}: {rule}")
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        decision = F.struct(name.alias("rule"), verdict.alias("verdict"))
        matched_rule = matched_rule.when(
            host_matches & F.col("path").startswith(rule.path), decision
        )
    return matched_rule


def _mask_path_ids(path: Column) -> Column:
    hex_masked = F.regexp_replace(F.btrim(path, F.lit("/")), _HEX_ID_PATTERN, "{id}")
    return F.regexp_replace(hex_masked, "[0-9]+", "{n}")


def _build_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and its ``purity`` for each host and shape (masked path)."""
    initial_columns = {
        "id": F.monotonically_increasing_id(),
        "template": F.lit(""),
        "level": F.lit(0),
    }
    pending_df = stage(shapes.withColumns(initial_columns))
    completed_dfs = []
    is_pending = F.col("level") < F.size(F.split("shape", "/"))
    while pending_df is not None:
        extended_df = _extend_to_next_fork(pending_df, settings)
        extended_df, metrics = stage_with_metrics(
            extended_df, left=F.count_if(is_pending)
        )
        completed_dfs.append(extended_df.filter(~is_pending))
        pending_df = extended_df.filter(is_pending) if metrics["left"] else None

    shapes = reduce(DataFrame.union, completed_dfs)
    prior = settings.prior_labels
    purity = F.try_divide(F.sum("bad") + prior / 2, F.sum("labelled") + prior).alias(
        "purity"
    )
    return lookup_join(
        shapes[[*_TEMPLATE_KEY, "shape"]],
        shapes.groupBy(_TEMPLATE_KEY).agg(purity),
        _TEMPLATE_KEY,
    )


def _extend_to_next_fork(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each ``template`` through the first level at which its shapes get different names.

    The shapes share one node down to that level, so all those levels can be named in one pass.
    """
    segments = F.split("shape", "/")
    remaining_segments = F.slice(segments, F.col("level") + 1, F.size(segments))
    segments_df = shapes.withColumn("fork", F.unhex(F.md5(F.concat(*_TEMPLATE_KEY))))
    segments_df = segments_df.select(
        "id",
        "fork",
        *_COUNT_COLUMNS,
        F.posexplode(remaining_segments).alias("depth", "segment"),
    )
    branch_names = stage(_assign_branch_names(segments_df, settings))

    nodes = branch_names.groupBy(_NODE_KEY).agg(
        (F.min("name") != F.max("name")).alias("is_fork")
    )
    fork_depths = (
        nodes.filter("is_fork").groupBy("fork").agg(F.min("depth").alias("last_depth"))
    )
    resolved_names = lookup_join(branch_names, fork_depths, ["fork"]).filter(
        "last_depth IS NULL OR depth <= last_depth"
    )
    ordered_names = F.sort_array(F.collect_list(F.struct("depth", "name")))[
        "name"
    ].alias("names")
    suffixes = (
        lookup_found(segments_df, resolved_names, [*_NODE_KEY, "segment"])
        .groupBy("id")
        .agg(ordered_names)
    )
    template = F.concat_ws("/", "template", "names")
    level = F.col("level") + F.size("names")
    extended_df = lookup_join(shapes, suffixes, ["id"]).withColumns(
        {"template": template, "level": level}
    )
    return extended_df.drop("names")


def _assign_branch_names(segments_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the branch ``name`` assigned to each ``segment`` under its node."""
    segment_counts = _sum_counts(segments_df, [*_NODE_KEY, "segment"])
    branch = F.when(F.col("urls") >= settings.min_urls, F.col("segment")).otherwise("*")
    segment_counts = stage(segment_counts.withColumn("branch", branch))

    branches = _sum_counts(segment_counts, [*_NODE_KEY, "branch"])
    branches = branches.filter(F.col("labelled") >= settings.min_labels)
    branches = _add_proportion_test(branches, _NODE_KEY, settings).withColumnRenamed(
        "side", "sort"
    )
    merged_df = _add_proportion_test(branches, [*_NODE_KEY, "sort"], settings).filter(
        F.col("side") == 0
    )
    category_name = F.lit(["{cleaner}", "{typical}", "{dirtier}"])[F.col("sort") + 1]
    merged_df = merged_df.select(*_NODE_KEY, "branch", category_name.alias("merged"))
    named_df = lookup_join(segment_counts, merged_df, [*_NODE_KEY, "branch"])
    return named_df.select(
        *_NODE_KEY, "segment", F.coalesce("merged", "branch").alias("name")
    )


def _add_proportion_test(
    branches: DataFrame, group_keys: list[str], settings: TreeSettings
) -> DataFrame:
    """Add ``side`` (-1, 0 or 1) from a two-proportion z-test against the rest of the group.

    ``side`` is null if the rest of the group has no labels.
    """
    totals = branches.groupBy(*group_keys).agg(
        F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad")
    )
    branch_count = F.col("labelled")
    other_count = F.col("all_labelled") - F.col("labelled")
    pooled_rate = F.col("all_bad") / F.col("all_labelled")
    residual = F.col("bad") - branch_count * pooled_rate
    std_dev = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * branch_count
        * other_count
        / F.col("all_labelled")
    )
    is_significant = F.abs(residual) > settings.significance * std_dev
    side = F.when(
        other_count > 0, F.when(is_significant, F.signum(residual)).otherwise(0)
    ).cast("int")
    return lookup_join(branches, totals, group_keys).select(
        *branches.columns, side.alias("side")
    )


def _sum_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
