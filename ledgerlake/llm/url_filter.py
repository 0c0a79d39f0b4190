"""URL filter: allow and block rules, and boosted trees for the URLs that no rule fits.

The trees see only the shape of a URL: lengths, depth, digits, entropy, parameters,
and how often its host's suffix is blocked. They learn from URLs that rules decide.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import saved

MAX_LABELLED = 20_000  #: most URLs that the trees are fitted on
SHAPE = ["url_length", "host_length", "host_labels", "path_depth", "longest_segment", "digit_share",
         "hyphens", "parameters", "entropy", "suffix_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null and without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    ``rules`` maps a host and path, such as ``example.org/es/``, to a verdict. A rule
    fits its host and all subdomains, where the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = (host == name.lower()) | host.endswith("." + name.lower())
        found = F.when(fits & path.startswith(slash + start), rule).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy of a string's characters, in bits; 0 for an empty one."""
    size = F.length(text)
    share = F.transform(F.array_distinct(F.split(text, "")),
                        lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / F.greatest(size, F.lit(1)))
    return F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def with_shape(urls: DataFrame) -> DataFrame:
    """Lexical measures of ``url``, with its ``host`` and ``path``; a null URL counts as empty."""
    url = F.coalesce("url", F.lit(""))
    segments = F.split("path", "/")
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "host_labels": F.size(F.split("host", r"\.")),
        "path_depth": F.size(segments) - 1,
        "longest_segment": F.array_max(F.transform(segments, F.length)),
        "digit_share": (F.length(url) - F.length(F.translate(url, "0123456789", ""))) / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.length(url) - F.length(F.translate(url, "-", "")),
        "parameters": F.when(F.contains(url, F.lit("?")), F.size(F.split(url, "[&;]"))).otherwise(0),
        "entropy": entropy(url), "suffix": F.substring_index("host", ".", -1),
    })


def filter_urls(pages: DataFrame, rules: dict[str, str], trees: int = 12) -> DataFrame:
    """Per row of ``pages``, ``page_id, host, path, rule, verdict, p_block``.

    A fitting rule decides; else the trees do, which block from a probability of
    one half. They are fitted on at most ``MAX_LABELLED`` URLs that a rule decides,
    chosen by a hash. Without examples of both verdicts, the others are allowed and
    ``p_block`` is null. Null, empty and malformed URLs have an empty host and path.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    blocks = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    known = (urls.where(F.col("rule").isNotNull()).select("url", "host", "path", blocks.cast("double").alias("label"))
             .orderBy(F.xxhash64("url"), "url").limit(MAX_LABELLED))
    known = saved(with_shape(known), "labelled-urls")
    # Smoothed block rates; no more suffixes than labelled URLs, so they can be broadcast.
    suffixes = known.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))

    def assembled(df: DataFrame) -> DataFrame:
        df = df.join(F.broadcast(suffixes), "suffix", "left").fillna(0.5, ["suffix_blocked"])
        return VectorAssembler(inputCols=SHAPE, outputCol="shape").transform(df)

    result = with_shape(urls)
    if known.select("label").distinct().count() < 2:
        result = result.withColumn("p_block", F.lit(None).cast("double"))
    else:
        learner = GBTClassifier(featuresCol="shape", labelCol="label", maxIter=trees, maxDepth=3, stepSize=0.3, seed=1)
        model = learner.fit(assembled(known).select("shape", "label").coalesce(2))
        result = model.transform(assembled(result)).withColumn("p_block", vector_to_array("probability")[1])
    verdict = (F.when(F.col("rule").isNull(), F.when(F.col("p_block") >= 0.5, "block").otherwise("allow"))
               .when(blocks, "block").otherwise("allow"))
    return result.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "p_block")
