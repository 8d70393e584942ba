"""Filter URLs with explicit rules, falling back to a per-host path-template tree.

Uses only built-in Spark functions. The tree is built from counts per distinct path shape, so a
skewed host with a third of all pages is aggregated map-side and never sorted in a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.llm.tasks import require, unique_column_name, store
from hourloom.operators.joins import join_aggregate, join_lookup
from hourloom.sources.scratch import discard

WILDCARD = "*"

# Keywords found in gambling, pharmacy and adult spam URLs.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "lottery",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

# Page identifiers within a path: long hexadecimal IDs (optionally hyphenated) and numbers.
_VARIABLE_PATTERN = (
    r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+(?![a-z])|[0-9]++"
)

_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block `verdict` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def looks_like_spam(
    url: Column, html: Column, max_symbol_share: float = 0.05
) -> Column:
    """Weakly label unreviewed pages that have a spam keyword in the URL or symbol-heavy text.

    Returns null if the page has no text and its URL has no spam keyword.
    """
    text = F.regexp_replace(html, r"<[^<>]*+>|&#?\w++;", "")
    symbol_count = F.length(text) - F.length(F.regexp_replace(text, "[#*$%|!]+", ""))
    has_spam_word = url.rlike(f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    return has_spam_word | (
        F.try_divide(symbol_count, F.length(text)) > max_symbol_share
    )


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    min_purity: float = 0.8,
    **tree_params: float,
) -> DataFrame:
    """Add or replace `host`, `path`, `rule`, `template`, `purity` and `verdict` for each `url`.

    The longest matching rule applies, with ties going to the first. Unmatched pages are blocked if
    their template's purity is at least `min_purity`. The tree is trained on rule verdicts, falling
    back to `is_bad`, a boolean column over `pages` that is null for unlabelled rows. A null URL,
    or one without `://`, has an empty host and path. Duplicate rows are each counted and get the
    same verdict. `tree_params` are passed to `learn_templates`.
    """
    require(
        all(r.verdict in ("allow", "block") for r in rules),
        "A rule must allow or block",
    )
    label_col = unique_column_name(pages, "bad")
    shape_col = unique_column_name(pages, "shape")
    url = F.col("url").cast("string")
    parsed = pages.withColumns(
        {label_col: is_bad, "host": url_host(url), "path": url_path(url)}
    )
    rule = _match_longest_rule(rules)
    parsed = parsed.drop("template", "purity").withColumn(
        shape_col, path_shape(F.col("path"))
    )

    label = F.coalesce(rule["verdict"] == "block", label_col).alias("bad")
    examples = parsed.select("host", F.col(shape_col).alias("shape"), label)
    templates = learn_templates(examples, **tree_params).withColumnRenamed(
        "shape", shape_col
    )
    prediction = F.when(F.col("purity") >= min_purity, "block").otherwise("allow")
    return (
        join_lookup(
            parsed,
            store(templates, measure=True),
            ["host", shape_col],
            spread_by=["url"],
        )
        .withColumns(
            {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], prediction)}
        )
        .drop(label_col, shape_col)
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def path_shape(path: Column) -> Column:
    """Replace each number and long hexadecimal ID in the path with a wildcard."""
    return F.regexp_replace(path, _VARIABLE_PATTERN, WILDCARD)


def learn_templates(
    examples: DataFrame,
    min_pages: int = 3,
    z_limit: float = 2.58,
    smoothing: float = 2.0,
) -> DataFrame:
    """Learn a `template` and `purity` per `host` and `shape` from pages with a nullable `bad`.

    Each host's tree is built one branch point at a time, to the end of every path. A branch is
    merged into its parent's wildcard branch if it has fewer than `min_pages` pages, or if its
    bad-page rate is within `z_limit` standard errors of the parent's; merged branches share their
    subtrees. Purity is the bad-page rate among a template's labelled pages, after adding
    `smoothing` pseudo-counts split evenly between bad and good, so it is 0.5 without labels.
    """
    require(smoothing > 0, "smoothing must be positive")
    frontier = store(
        examples.groupBy("host", "shape")
        .agg(
            F.count("*").alias("pages"),
            F.count("bad").alias("labelled"),
            F.count_if("bad").alias("bad"),
        )
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn("template", F.lit(""))
        .withColumn("rest", F.split(F.substring("shape", 2, 2**31 - 1), "/"))
    )
    is_complete = F.get("rest", 0).isNull()
    shapes = frontier.filter(is_complete)
    while not frontier.filter(~is_complete).isEmpty():
        frontier = _descend_to_next_branch(
            frontier.filter(~is_complete), min_pages, z_limit
        )
        shapes = shapes.unionByName(frontier.filter(is_complete))

    purity = (F.sum("bad") + smoothing / 2) / (F.sum("labelled") + smoothing)
    purities = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    joined = join_aggregate(shapes, purities, ["host", "template"])
    return joined.select("host", "shape", "template", "purity")


def _descend_to_next_branch(
    shapes: DataFrame, min_pages: int, z_limit: float
) -> DataFrame:
    """Move segments from `rest` to `template`, through the first level where its shapes diverge.

    Up to that point the shapes share one node per level, so one pass can evaluate all those levels.
    """
    # Key nodes by a hash to avoid repeating the full template for every segment.
    node = F.unhex(F.sha2(F.to_json(F.struct("host", "template")), 256)).alias("node")
    segments = shapes.select("id", node, *_COUNT_COLUMNS, "rest").select(
        "id", "node", *_COUNT_COLUMNS, F.posexplode("rest").alias("level", "segment")
    )
    steps = store(_generalize_segments(segments, min_pages, z_limit))
    first_split_level = F.min(F.when(F.col("parts"), F.col("level")))
    splits = (
        steps.groupBy("node", "level")
        .agg((F.min("step") != F.max("step")).alias("parts"))
        .groupBy("node")
        .agg(F.coalesce(first_split_level, F.max("level")).alias("fork"))
    )
    prefix_steps = join_aggregate(steps, splits, ["node"]).filter(
        F.col("level") <= F.col("fork")
    )
    prefixes = (
        segments.join(prefix_steps, ["node", "level", "segment"])
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("level", "step")))["step"].alias(
                "route"
            )
        )
    )
    extended_shapes = store(
        shapes.join(prefixes, "id")
        .withColumn("template", F.concat_ws("/", "template", "route"))
        .withColumn("rest", F.slice("rest", F.size("route") + 1, F.size("rest")))
        .drop("route")
    )
    discard(steps)
    return extended_shapes


def _generalize_segments(
    segments: DataFrame, min_pages: int, z_limit: float
) -> DataFrame:
    """Map each `node`, `level` and `segment` to a `step`: the literal segment or a wildcard."""
    keys = ["node", "level"]
    branches = segments.groupBy(*keys, "segment").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
    bad_rate = F.try_divide(F.sum("bad"), F.sum("labelled"))
    parents = branches.groupBy(*keys).agg(bad_rate.alias("rate"))

    expected = F.col("labelled") * F.col("rate")
    std_error = F.sqrt(expected * (1 - F.col("rate")))
    similar = (F.col("labelled") > 0) & (
        F.abs(F.col("bad") - expected) <= z_limit * std_error
    )
    step = F.when((F.col("pages") >= min_pages) & ~similar, F.col("segment")).otherwise(
        WILDCARD
    )
    return join_aggregate(branches, parents, keys).select(
        *keys, "segment", step.alias("step")
    )
