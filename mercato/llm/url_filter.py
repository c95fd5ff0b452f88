"""URL filter: listed rules decide where one fits, boosted trees on the URL's form decide the rest.

The trees see lengths, depth, share of digits, entropy, number of parameters and
what is known of the host's last labels. They learn from labelled URLs, such as
those that the rules judge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import LOWER, UPPER
from mercato.session import materialize

MAX_EXAMPLES = 50_000
TREES, DEPTH, BINS, STEP = 20, 4, 64, 0.25
#: Statistics of host suffixes are kept by hash in a table of at most this many rows, so it can be broadcast.
SUFFIX_SLOTS = 1 << 16
#: A suffix seen on few labelled URLs leans to the overall share of blocked ones, as if on this many more.
SUFFIX_PRIOR = 20
SAMPLE_BUCKETS = 1 << 30


def host(url: Column) -> Column:
    """What follows the first ://, up to a slash, question mark or hash, A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the (verdict, rule) pairs that fits, as a struct of verdict and rule; null if none does.

    A rule such as ``example.org/en/`` fits its host and all subdomains where the
    path begins with the rule's. Of equally long ones, a block comes first.
    """
    chain = F
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[0] != "block", r[1])):
        at = rule.index("/") if "/" in rule else len(rule)
        fits = F.concat(F.lit("."), host).endswith("." + rule[:at]) & path.startswith(rule[at:])
        chain = chain.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
    return chain if rules else F.lit(None).cast("struct<verdict:string,rule:string>")


def _suffix_slots(url: Column) -> Column:
    """Slots of the host's last label and of its last two labels."""
    slot = lambda labels: F.pmod(F.xxhash64(F.lit(labels), F.substring_index(host(url), ".", -labels)),
                                 F.lit(SUFFIX_SLOTS))
    return F.array(slot(1), slot(2))


def _entropy(text: Column) -> Column:
    """Bits per character over the printable ASCII characters of a text."""
    ascii_text = F.regexp_replace(text, r"[^\x21-\x7E]", "")
    n = F.greatest(F.length(ascii_text), F.lit(1))
    times = lambda c: (F.length(ascii_text) - F.length(F.replace(ascii_text, c, F.lit("")))) / n
    characters = F.filter(F.array_distinct(F.split(ascii_text, "")), lambda c: c != "")
    return F.aggregate(characters, F.lit(0.0), lambda bits, c: bits - times(c) * F.log2(times(c)))


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add column _features to rows with a column ``url``; null counts as an empty URL."""
    url = F.coalesce("url", F.lit(""))
    n = F.length(url)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    form = [n, F.length(host(url)), F.length(path(url)),
            n - F.length(F.replace(url, F.lit("/"))), F.size(F.split(host(url), r"\.")),
            F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(n, F.lit(1)), _entropy(url),
            F.when(query == "", 0).otherwise(F.length(query) - F.length(F.replace(query, F.lit("&"))) + 1)]
    rows = urls.withColumn("_slots", _suffix_slots(url))
    known = []
    for i in range(2):
        names = [f"_slot{i}", f"_seen{i}", f"_blocked{i}"]
        rows = rows.join(F.broadcast(suffixes.toDF(*names)), F.col("_slots")[i] == F.col(names[0]), "left")
        known += [F.coalesce(names[1], F.lit(0.0)), F.coalesce(names[2], F.lit(-1.0))]
    features = F.array(*(f.cast("double") for f in [*form, *known]))
    return rows.select(*urls.columns, array_to_vector(features).alias("_features"))


@dataclass
class UrlModel:
    """Trees and suffix statistics; without trees every URL scores ``base``."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    base: float


def fit(labelled: DataFrame) -> UrlModel:
    """Learn from URLs (url, label), label 1 for those to block.

    Suffix statistics cover all of them; the trees train on MAX_EXAMPLES different
    URLs at most, taken by hash. Rows with a null label are left out.
    """
    labelled = labelled.where("label is not null").select(F.coalesce("url", F.lit("")).alias("url"),
                                                          F.col("label").cast("double").alias("label"))
    n, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    base = (blocked + 1) / (n + 2)
    seen = labelled.select("label", F.explode(_suffix_slots(F.col("url"))).alias("slot"))
    suffixes = materialize(seen.groupBy("slot").agg(
        F.log1p(F.count("*")).alias("seen"),
        ((F.sum("label") + base * SUFFIX_PRIOR) / (F.count("*") + SUFFIX_PRIOR)).alias("blocked")), "url-suffixes")
    if blocked in (0, n):
        return UrlModel(None, suffixes, base)
    share = min(1.0, MAX_EXAMPLES / n)
    sample = labelled.where(F.pmod(F.xxhash64("url", F.lit(17)), F.lit(SAMPLE_BUCKETS)) < int(SAMPLE_BUCKETS * share))
    examples = materialize(with_features(sample.groupBy("url").agg(F.max("label").alias("label")), suffixes)
                           .select("label", "_features"), "url-examples")
    if examples.agg(F.count_distinct("label")).first()[0] < 2:
        return UrlModel(None, suffixes, base)
    trainer = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=TREES, maxDepth=DEPTH,
                            maxBins=BINS, stepSize=STEP, seed=1)
    return UrlModel(trainer.fit(examples.coalesce(8)), suffixes, base)


def judge_urls(urls: DataFrame, rules: list[tuple[str, str]], model: UrlModel) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to rows with a column ``url``.

    The longest fitting rule decides; where none fits, rule is null and the model
    blocks what is likelier blocked than not. A null URL counts as empty. Every
    row stays, repeated ones too; columns with these four names are replaced.
    """
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    rows = with_features(urls.select(*kept), model.suffixes)
    if model.trees is None:
        blocks = F.lit(model.base > 0.5)
    else:
        trees = model.trees.setPredictionCol("_label").setRawPredictionCol("").setProbabilityCol("")
        rows, blocks = trees.transform(rows), F.col("_label") == 1
    rule = fitting_rule(host(F.col("url")), path(F.col("url")), rules)
    return (rows.select(*kept, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                        rule.alias("_rule"), blocks.alias("_blocks"))
            .select(*kept, "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(F.col("_blocks"), "block").otherwise("allow")).alias("verdict")))
