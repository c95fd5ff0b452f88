"""A mix of sources by target weight, in blocks of equal length.

The words of each source are packed into fixed-length blocks. Each output shard
draws how many blocks it takes from each source; these places run through a
pseudorandom permutation of the source's block numbers, one permutation per
pass over the source, and are joined with the blocks by number. So a source is
used up evenly before any of it repeats, and reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_BLOCKS = 65_536
MAX_REPEATS = 3
ROWS_A_BUCKET = 20_000
PERMUTATION_ROUNDS = 16
PLACES_A_TASK = 250_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(number: Column) -> Column:
    """Weights 1, 2, 3, repeating, for sources numbered from 0."""
    return (number % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight=rotating_weights) -> DataFrame:
    """One row per source: number, source, source_size, target words.

    Sources are numbered by code point, null last. Together they share the words
    of all sources by weight; no target exceeds MAX_REPEATS times its source, and
    the excess goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room_by_weight", "number")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(ordered) - 1)
            .withColumn("weight", weight(F.col("number")))
            .withColumn("room", F.col("source_size") * F.lit(float(MAX_REPEATS)))
            .withColumn("room_by_weight", F.col("room") / F.col("weight"))
            .withColumn("level", level)
            # The first source with more room than the level sets the level for all from there on.
            .withColumn("level", F.min_by(F.when(F.col("room_by_weight") > F.col("level"), F.col("level")),
                                          F.when(F.col("room_by_weight") > F.col("level"), F.struct("room_by_weight", "number")))
                        .over(everything))
            .select("number", "source", "source_size",
                    F.coalesce(F.least("room", F.col("level") * F.col("weight")), "room").alias("target")))


def _permuted(index: str, length: str) -> Column:
    """``index`` under a pseudorandom permutation of 0 to length - 1 that depends on number and pass.

    Each round pairs the positions around a random centre and swaps a random half of the pairs.
    """
    mirrored = f"pmod(xxhash64(number, pass, r) % {length} - x, {length})"
    return F.expr(f"""aggregate(sequence(1, {PERMUTATION_ROUNDS}), {index}, (x, r) ->
        if(xxhash64(number, pass, r, greatest(x, {mirrored})) % 2 = 0, x, {mirrored}))""")


def _block_uses(sources: DataFrame) -> DataFrame:
    """How often the mix takes each block that it takes at all: number, block, times."""
    quota = sources.where("source_size > 0").select(
        "number", F.ceil(F.col("source_size") / BLOCK_WORDS).alias("blocks"),
        (F.col("target") / F.col("source_size")).alias("passes"))
    quota = quota.withColumn("expected", F.col("passes") * F.col("blocks"))
    total = quota.agg(F.coalesce(F.sum("expected"), F.lit(0.0))).first()[0]
    shards = max(1, round(total / SHARD_BLOCKS))
    across = Window.partitionBy("shard").orderBy("number")
    whole = Window.partitionBy("shard")
    along = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    draws = (quota.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .withColumn("share", F.col("expected") / shards)
             .withColumn("sure", F.floor("share"))
             .withColumn("rest", F.col("share") - F.col("sure"))
             .withColumn("high", F.sum("rest").over(across)).withColumn("rests", F.sum("rest").over(whole)))
    # Whole blocks of the expected counts are certain; only the remainder is drawn, which keeps the noise small.
    random = F.expr("transform(sequence(1, greatest(1, cast(round(rests) as int))), "
                    "i -> (xxhash64(shard, i) & 1099511627775) / 1099511627776D * rests)")
    drawn = F.size(F.filter(random, lambda u: (u >= F.col("high") - F.col("rest")) & (u < F.col("high"))))
    draws = draws.withColumn("taken", F.col("sure") + F.when(F.round("rests") >= 1, drawn).otherwise(0))
    first = F.coalesce(F.sum("taken").over(along), F.lit(0))
    places = (draws.withColumn("first", first).where("taken > 0")
              .repartition(max(1, int(total / PLACES_A_TASK)), "number", "shard")
              .select("number", "blocks", F.explode(F.expr("sequence(first, first + taken - 1)")).alias("place"))
              .where(F.col("place") < F.col("blocks") * MAX_REPEATS))  # no block more often than the limit
    return (places.withColumn("pass", F.expr("place div blocks"))
            .select("number", _permuted("place % blocks", "blocks").alias("block"))
            .groupBy("number", "block").agg(F.count("*").alias("times")))


def mix(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mix documents (doc_id, source, size in words) to their sources' targets.

    Returns (sources, pieces): ``source_targets``, and for each piece of a document
    inside one block: doc_id, number, first_word (from 0), words, and times, how
    often the mix takes the piece. Documents of no words have no pieces. A source is
    packed in buckets of documents, so no task holds all documents of a source.
    """
    sizes = sizes.select("doc_id", "source", "size")
    sources = materialize(source_targets(sizes), "mix-sources")
    numbered = (sizes.where("size > 0")
                .join(sources.select("number", F.col("source").alias("_source")), F.col("source").eqNullSafe(F.col("_source")))
                .select("doc_id", "number", "size"))
    buckets = max(1, numbered.count() // ROWS_A_BUCKET)
    numbered = numbered.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (numbered.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
              .select("number", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")))
    inside = (Window.partitionBy("number", "bucket").orderBy("doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    packed = (numbered.withColumn("offset", F.sum("size").over(inside) - F.col("size"))
              .join(starts, ["number", "bucket"]).withColumn("offset", F.col("offset") + F.col("start")))
    block_start = F.col("block") * BLOCK_WORDS
    pieces = (packed.withColumn("block", F.explode(F.expr(
                  f"sequence(offset div {BLOCK_WORDS}, (offset + size - 1) div {BLOCK_WORDS})")))
              .withColumn("first_word", F.greatest(block_start - F.col("offset"), F.lit(0)))
              .withColumn("words", F.least(block_start + BLOCK_WORDS - F.col("offset"), "size") - F.col("first_word")))
    return sources, (pieces.join(_block_uses(sources), ["number", "block"], "left")
                     .select("doc_id", "number", "first_word", "words", F.coalesce("times", F.lit(0)).alias("times")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents: each row's text becomes the words that the mix takes of it.

    A document that is taken more than once gives one row per time. Blocks that the
    mix does not take are cut out, and documents without a taken word, empty and
    null ones too, have no row. All columns stay; n_chars, if there is one, is
    counted anew.
    """
    sizes = materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    _, pieces = mix(sizes)
    taken = (pieces.where("times > 0").groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("first_word", "words", "times"))).alias("_pieces"),
                  F.max("times").alias("_most")))
    words = F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"), F.lit(1))
    text = F.expr("""rtrim(array_join(transform(filter(_pieces, p -> p.times >= _time),
        p -> array_join(slice(_words, cast(p.first_word + 1 as int), cast(p.words as int)), '')), ''))""")
    mixed = (documents.join(taken, "doc_id").withColumn("_words", words)
             .withColumn("_time", F.explode(F.sequence(F.lit(1).cast("long"), "_most"))).withColumn("text", text))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(*documents.columns)
