"""Allows or blocks URLs by allowlist and blocklist rules, falling back to association rules mined from labelled URLs.

Everything here runs in the JVM.
"""

from collections.abc import Callable, Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    length,
    min_by,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
)

from tenantframe.llm.urls import url_host, url_path, url_tokens
from tenantframe.operators.joins import lookup, union_all
from tenantframe.session import get_shuffle_partitions, create_small_dataframe
from tenantframe.sources.workspace import materialize

LISTED_RULES_SCHEMA = "verdict string, host string, path string"
MINED_RULES_SCHEMA = (
    "anchor string, tokens array<string>, confidence double, support double"
)


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_urls: int = 3,
    min_confidence: float = 0.95,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine the token combinations that predict blocking from ``(url, blocked)`` rows, using FP-growth.

    A rule has any number of tokens and must match at least ``min_urls`` blocked URLs. These must make up at least
    ``min_support`` of all labelled rows and ``min_confidence`` of the rows with its tokens. A rule that is a
    superset of another is dropped. A rule's ``anchor`` is its rarest token. Rows with a null label are ignored.

    Neither rows nor tokens are sampled. FP-growth enumerates frequent itemsets of all sizes, and their number
    doubles with each token that URLs share, so URLs with more than ``basket_tokens`` frequent tokens are mined
    level-wise instead. Itemsets from both methods are then counted over all rows, so ``basket_tokens`` never
    affects the result.
    """
    spark = labelled.sparkSession
    examples = labelled.select(
        url_tokens("url").alias("tokens"), col("blocked").cast("boolean")
    )
    count_exprs = count("blocked").alias("urls"), count_if("blocked").alias(
        "blocked_urls"
    )
    token_sets = materialize(examples.groupBy("tokens").agg(*count_exprs))
    total_urls = token_sets.agg(F.sum("urls")).first()[0] or 0
    min_count = max(min_urls, min_support * total_urls, 1)

    occurrences = token_sets.withColumn("token", explode("tokens"))
    frequent_tokens = _sum_url_counts(occurrences, "token").filter(
        col("blocked_urls") >= min_count
    )
    frequent_tokens = materialize(
        frequent_tokens.selectExpr("token", "urls AS token_urls")
    )
    baskets = materialize(
        lookup(occurrences, frequent_tokens, "token", "inner")
        .groupBy(*token_sets.columns)
        .agg(sort_array(collect_list("token")).alias("items"))
    )
    distinct_baskets = _sum_url_counts(baskets, "items").withColumnRenamed(
        "items", "tokens"
    )

    def score_itemsets(itemsets: DataFrame) -> DataFrame:
        items = lookup(
            itemsets.select("tokens", explode("tokens").alias("token")),
            frequent_tokens,
            "token",
            "inner",
        )
        anchored = items.groupBy("tokens").agg(
            min_by("token", struct("token_urls", "token")).alias("anchor")
        )
        itemset_counts = _sum_url_counts(
            _matches(distinct_baskets, anchored), "rule.anchor", "rule.tokens"
        )
        metrics = {
            "confidence": expr("blocked_urls / urls"),
            "support": col("blocked_urls") / total_urls,
        }
        return materialize(
            itemset_counts.filter(col("blocked_urls") >= min_count).withColumns(metrics)
        )

    blocked = baskets.filter("blocked_urls > 0")
    is_short = size("items") <= basket_tokens
    candidates = []
    if (
        num_transactions := blocked.filter(is_short)
        .agg(F.sum("blocked_urls"))
        .first()[0]
        or 0
    ) >= min_count:
        # FP-growth does not support weights, so join the baskets back to get one transaction per row.
        transactions = lookup(
            examples.filter("blocked"), blocked.filter(is_short), "tokens", "inner"
        ).select("items")
        # Subtract an epsilon, since FP-growth rounds up the product of support and row count.
        fp_growth = FPGrowth(
            minSupport=(min_count - 1e-6) / num_transactions,
            numPartitions=get_shuffle_partitions(spark),
        )
        itemsets = fp_growth.fit(materialize(transactions)).freqItemsets.selectExpr(
            "sort_array(items) AS tokens"
        )
        candidates.append(score_itemsets(itemsets))
    if not (
        long_baskets := blocked.filter(~is_short).selectExpr("items AS tokens")
    ).isEmpty():
        candidates += _grow_frequent_itemsets(
            long_baskets.distinct(), score_itemsets, min_confidence
        )
    if not candidates:
        return create_small_dataframe(spark, [], MINED_RULES_SCHEMA)

    rules = union_all(candidates).filter(col("confidence") >= min_confidence).distinct()
    redundant = _matches(rules.select("tokens"), rules).filter(
        "size(rule.tokens) < size(tokens)"
    )
    return materialize(
        rules.join(redundant, "tokens", "anti").select(
            "anchor", "tokens", "confidence", "support"
        )
    )


def apply_listed_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching ``(verdict, host, path)`` rule.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. Ties are broken by the longer
    host, then in favour of block. If no rule matches, ``rule`` and ``verdict`` are null. A null URL has an empty
    host and path.
    """
    parsed = pages.withColumns(
        {"host": url_host(url_column), "path": url_path(url_column)}
    ).drop("rule", "verdict")
    rows = parsed.select("host", "path", struct("*").alias("row"))
    prefix_rules = rules.selectExpr(
        "host AS domain", "coalesce(path, '') AS prefix", "verdict"
    )
    max_depth = prefix_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    best_matches = (
        rows.select("host", "path", explode(domains).alias("domain"))
        .join(prefix_rules, "domain")
        .filter(startswith("path", "prefix"))
        .withColumn("rule", concat("domain", "prefix"))
        .groupBy("host", "path")
        .agg(
            F.max(struct(length("rule"), length("domain"), "verdict", "rule")).alias(
                "best"
            )
        )
    )
    return lookup(rows, best_matches, ["host", "path"]).select(
        "row.*", "best.rule", "best.verdict"
    )


def apply_mined_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add ``mined_rule`` and ``confidence`` of the highest-confidence rule whose tokens all occur in the URL.

    Both are null if no rule matches. Ties are broken by higher support, then by the lexicographically last tokens.
    All of a URL's tokens are considered.
    """
    rows = (
        pages.drop("mined_rule", "confidence")
        .select(url_tokens(url_column), struct("*"))
        .toDF("tokens", "row")
    )
    ranked = rules.select("confidence", "support", "tokens", "anchor")
    best_matches = (
        _matches(rows.select("tokens").distinct(), ranked)
        .groupBy("tokens")
        .agg(F.max("rule").alias("best"))
    )
    return lookup(rows, best_matches, "tokens").select(
        "row.*", array_join("best.tokens", " ").alias("mined_rule"), "best.confidence"
    )


def filter_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    url_column: str = "url",
) -> DataFrame:
    """Apply both rule sets. A listed rule sets ``verdict``; otherwise block if a mined rule matches, else allow."""
    annotated = apply_mined_rules(
        apply_listed_rules(pages, listed_rules, url_column), mined_rules, url_column
    )
    return annotated.withColumn(
        "verdict", expr("coalesce(verdict, if(mined_rule IS NULL, 'allow', 'block'))")
    )


def _grow_frequent_itemsets(
    baskets: DataFrame,
    score_itemsets: Callable[[DataFrame], DataFrame],
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield, level by level (Apriori-style), the frequent itemsets in ``baskets`` that are or may become minimal rules.

    An itemset is not extended once it is a rule, or if one of its tokens excludes no URL, since any rule containing
    it would also hold without that token. A candidate is counted only if all its subsets were extendable. Iteration
    stops when no extendable itemsets remain.
    """
    level = score_itemsets(
        baskets.selectExpr("explode(tokens) AS token")
        .selectExpr("array(token) AS tokens")
        .distinct()
    )
    yield level
    while not (frontier := level.filter(col("confidence") < min_confidence)).isEmpty():
        subsets = (
            _matches(baskets, frontier)
            .selectExpr("rule", "explode(tokens) AS token")
            .filter("token > array_max(rule.tokens)")
            .selectExpr("array_append(rule.tokens, token) AS tokens")
            .distinct()
            .selectExpr(
                "tokens",
                "explode(transform(tokens, token -> array_remove(tokens, token))) AS subset",
            )
        )
        candidates = materialize(
            lookup(
                subsets,
                frontier.selectExpr("tokens AS subset", "urls"),
                "subset",
                "inner",
            )
            .groupBy("tokens")
            .agg(count("*").alias("subsets"), F.min("urls").alias("urls_before"))
            .filter("subsets = size(tokens)")
            .drop("subsets")
        )
        level = (
            score_itemsets(candidates)
            .join(candidates, "tokens")
            .filter("urls < urls_before")
            .drop("urls_before")
        )
        yield level


def _sum_url_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("urls", "blocked_urls"))
    )


def _matches(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` contained in its ``tokens``, using the rule's rarest token as the join key."""
    index = rules.select("anchor", struct("*").alias("rule"))
    probes = token_sets.withColumn("anchor", explode("tokens"))
    return (
        probes.join(index, "anchor")
        .filter(size(array_except("rule.tokens", "tokens")) == 0)
        .drop("anchor")
    )
