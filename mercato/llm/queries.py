"""Jobs on the tables of a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (exact_dedup, fingerprints, importance, labelled, line_dedup, mixing, near_dedup,
                         pieces, quality, secret_scan, sharding, toxicity, url_filter)
from mercato.session import materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three of four folds of the labels."""
    documents = _table(spark, data_dir, "documents")
    held_out = labelled.fold(F.col("doc_id"), 4) == 2
    examples = labelled.labelled_sample(documents, _table(spark, data_dir, "labels"), "quality",
                                        ~held_out, quality.MAX_EXAMPLES)
    scored = quality.score_quality(documents.select("doc_id", "text"), quality.fit(examples), "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document with its nearest labelled examples, learned from four of five folds."""
    documents = _table(spark, data_dir, "documents")
    held_out = labelled.fold(F.col("doc_id"), 5) == 0
    examples = labelled.labelled_sample(documents, _table(spark, data_dir, "labels"), "toxic",
                                        ~held_out, toxicity.MAX_EXAMPLES)
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), toxicity.fit(examples))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("toxicity.evidence").alias("evidence"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts, the document that stays, and the text's digest."""
    documents = _table(spark, data_dir, "documents")
    digests = documents.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("text_sha256"))
    return exact_dedup.exact_duplicates(documents).join(digests, "doc_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    sizes = materialize(_table(spark, data_dir, "documents")
                        .select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "mix-sizes")
    sources, pieces = mixing.mix(sizes)
    taken = pieces.groupBy("doc_id").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    sources = sources.withColumnRenamed("source", "_source")
    return (sizes.join(taken, "doc_id", "left")
            .join(sources, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    known = F.filter("secrets", lambda s: s.kind != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one of 64 shards that it belongs to."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), [f"shard-{i:03d}" for i in range(64)])


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document: their number, and digests of the ids and of the text decoded from them."""
    encoded = pieces.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return pieces.decode_ids(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates and the one document that stays."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def fingerprint_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it is to that of an edited copy and of the next document.

    The edited copy has its last third replaced by the beginning of the next document.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = documents.withColumn("print", fingerprints.fingerprint(F.col("text")))
    both = fingerprints.with_next(printed, ["text", "print"]).withColumn("n_chars", F.length("text"))
    third = F.expr("n_chars div 3").cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - third), F.substring("next_text", F.lit(1), third))
    compared = (both.select("doc_id", "n_chars", "print", "next_print", edited.alias("edited"))
                .withColumn("edited_print", fingerprints.fingerprint(F.col("edited"))))
    return compared.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join("print", " ").alias("fingerprint"), F.array_join("edited_print", " ").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def repeated_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat, closely or exactly, a line kept elsewhere."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


#: Rules that judge pages by host and path; the rest is judged by the form of their URLs.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take every page, by the rule that fits its URL or else by trees learned from the URLs with a rule."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    rule = url_filter.fitting_rule(url_filter.host(F.col("url")), url_filter.path(F.col("url")), URL_RULES)
    labelled = pages.select("url", (rule.verdict == "block").cast("int").alias("label"))
    return url_filter.judge_urls(pages, URL_RULES, url_filter.fit(labelled)).drop("url")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts, and the weights of all."""
    return importance.importance_ranks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
