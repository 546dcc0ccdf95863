"""Allow or block web pages by rules and, beyond them, by boosted trees on their URLs."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.columns import UPPER, bind
from tripwright.llm.storage import written

#: Host, path and verdict; a rule fits its host's subdomains and all paths it starts.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Labelled URLs that the trees are fitted on, at most; the sample is drawn by URL.
FITTED_ROWS = 20_000
TREES, DEPTH = 12, 4
FEATURES = ["length", "host_length", "depth", "host_parts", "digit_ratio", "entropy", "parameters",
            "has_fragment", "suffix_share"]
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, URL, 1), UPPER, UPPER.lower()), F.regexp_extract(url, URL, 2)


def _ruled(rules) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, own in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, own).otherwise(verdict)
    return name, verdict


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add what a URL's characters tell: lengths, depth, digits, entropy and parameters."""
    url = F.coalesce("url", F.lit(""))
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    size = F.greatest(F.char_length(url), F.lit(1))
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    entropy = bind(letters, lambda all_: F.aggregate(
        F.array_distinct(all_), F.lit(0.0), lambda total, c: total - bind(
            F.size(F.filter(all_, lambda x: x == c)) / F.size(all_), lambda share: share * F.log2(share))))
    return urls.withColumns({
        "length": F.char_length(url).cast("double"), "host_length": F.char_length("host").cast("double"),
        "depth": F.size(F.split("path", "/")).cast("double"),
        "host_parts": F.size(F.split("host", r"\.")).cast("double"), "digit_ratio": count("[0-9]") / size,
        "entropy": entropy, "parameters": count("[?&][^=&#]+="), "has_fragment": F.contains(url, F.lit("#")).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def judge_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url",
               labels: DataFrame | None = None, rows: int = FITTED_ROWS) -> DataFrame:
    """Judge every URL by the longest rule that fits it, else by boosted trees.

    ``labels`` has ``url`` and ``allowed`` (boolean); without it the URLs that a rule
    fits teach the trees what the rules' authors allow. Returns ``id_col``, ``host``,
    ``path``, ``rule``, ``verdict`` and ``chance`` (of being allowed, by the trees).

    Null URLs and those without ``://`` have an empty host and path, so no rule fits
    them. Without labels of both kinds, everything beyond the rules is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    parts = parts.withColumns({"host": host, "path": path})
    rule, verdict = _ruled(rules)
    judged = parts.withColumns({"rule": rule, "ruled": verdict})
    if labels is None:
        labels = judged.where("ruled is not null").select("url", (F.col("ruled") == "allow").alias("allowed"))
    known = labels.select("url", F.col("allowed").cast("double").alias("allowed")).where("allowed is not null")
    known = known.withColumns(dict(zip(("host", "path"), host_and_path(F.col("url")), strict=True)))
    sample = written(lexical_features(known.orderBy(F.xxhash64("url"), "url").limit(rows)), "urls")
    total, allowed = sample.agg(F.count("*"), F.coalesce(F.sum("allowed"), F.lit(0.0))).first()
    if not 0 < allowed < total:
        return judged.select(F.col("id").alias(id_col), "host", "path", "rule",
                             F.coalesce("ruled", F.lit("allow")).alias("verdict"), F.lit(1.0).alias("chance"))
    # Shares are drawn towards the overall one, which also stands for unknown suffixes.
    share = allowed / total
    suffixes = sample.groupBy("suffix").agg(((F.sum("allowed") + 20 * share) / (F.count("*") + 20))
                                            .alias("suffix_share"))
    def complete(urls):
        # At most as many suffixes as fitted rows.
        return urls.join(F.broadcast(suffixes), "suffix", "left").fillna(share, "suffix_share")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="allowed", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(
        assemble.transform(complete(sample)))
    scored = trees.transform(assemble.transform(complete(lexical_features(judged))))
    chance = vector_to_array("probability")[1]
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(
        "ruled", F.when(chance >= 0.5, "allow").otherwise("block")).alias("verdict"), chance.alias("chance"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"))
