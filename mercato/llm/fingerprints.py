"""Document fingerprints from spot signatures.

A spot signature is an anchor, one or more common words, with the next two
content words. Content words out of reach of an anchor, as in tables, code and
other languages, begin signatures of their own, so that every content word counts.
A fingerprint is the set of a text's hashed signatures.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.linking import linked_groups
from mercato.session import materialize

#: Anchors: common words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be been but by for from had has have he her his in is it its not of on or she that the their
they this to was were which will with you
aber auch auf aus bei das dem den der des die ein eine einer er es für ich im ist mit nicht oder sich sie sind
und von war wie wird zu
au aux avec ce cette dans de des du elle en est et il la le les leur mais ne ou par pas plus pour que qui se son
sur un une
al como con del el ella esta los las lo más no o para pero por se ser sin su sus una y
""".split()
ANCHOR = "\u0001"
ROWS_A_RANGE, MAX_RANGES = 4_000, 2_000


def fingerprint(text: Column) -> Column:
    """Sorted distinct hashes of a text's spot signatures, as array<int>.

    The beginning of a text counts as an anchor too. After an anchor's first word,
    each word that another one follows directly begins a signature as well. A text without any content
    word has one signature, its own hash; null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    common = "|".join(sorted(set(COMMON_WORDS)))
    word = f"[^ {ANCHOR}]++"
    # The possessive ++ keeps the stack flat however many common words follow each other.
    spots = F.regexp_extract_all(
        F.concat(F.lit(f" {ANCHOR}"), F.regexp_replace(words, f"(?: (?:{common})(?= ))++", f" {ANCHOR}")),
        F.lit(f" (?=((?<={ANCHOR} ){word}(?: {ANCHOR})?(?: {word})?|{word} {word}(?: {word})?))"), F.lit(1))
    hashes = F.array_sort(F.array_distinct(F.transform(spots, lambda s: F.hash(s))))
    return F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.hash(text)))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints, or 0 where their sizes alone keep it under ``least``."""
    both = F.size(F.array_intersect(a, b))
    possible = F.least(F.size(a), F.size(b)) >= F.greatest(F.size(a), F.size(b)) * F.lit(least)
    return F.when(possible, both / (F.size(a) + F.size(b) - both)).otherwise(0.0)


def similar_fingerprints(fingerprints: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents (doc_id, fingerprint) alike by at least ``percent``: node and component.

    Fingerprints are dealt out by size, and within a size by their first hashes:
    similar ones must share one of these, so no pair is missed. Documents without
    a partner have no row.
    """
    first = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    size = F.size("fingerprint")
    step = max(math.log(100 / percent), 1e-6) * (1 + 1e-9)
    sizes = F.sequence(F.floor(F.log(size) / step), F.floor(F.log(size) / step) + 1)
    beginning = F.slice("fingerprint", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
    members = (first.select("id", F.explode(beginning).alias("value"), sizes.alias("sizes"))
               .select("id", "value", F.explode("sizes").alias("class"))
               .select(F.xxhash64("value", "class").alias("bucket"), "id"))
    groups = linked_groups(members, materialize(first.select("id", F.col("fingerprint").alias("values")), "spots"), percent)
    named = first.join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("fingerprint", F.coalesce("component", "id").alias("component"))
    all_rows = fingerprints.join(named, "fingerprint").select(F.col("doc_id").alias("node"), "component")
    shared = all_rows.groupBy("component").count().where("count > 1").select("component")
    return all_rows.join(shared, "component").select("node", "component")


def _range_of(value: Column, bounds: list[int], first: int = 0) -> Column:
    """Number of the range that holds a value: how many of the descending bounds are above it."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(value < bounds[middle], _range_of(value, bounds[middle + 1:], first + middle + 1)).otherwise(
        _range_of(value, bounds[:middle], first))


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column>: its value in the next row by descending doc_id; after the last comes the first.

    Rows are dealt out by ranges of doc_id, each sorted by itself. The first row of
    a range also goes to the range before it, as the end of that one.
    """
    ids = rows.select("doc_id")
    ranges = min(MAX_RANGES, ids.count() // ROWS_A_RANGE + 1)
    cuts = ids.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    part = _range_of(F.col("doc_id"), sorted({int(c) for c in cuts}, reverse=True))
    firsts = sorted(tuple(r) for r in ids.groupBy(part.alias("part")).agg(F.max("doc_id")).collect())
    before = {str(first): firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    guest = F.try_element_at(F.from_json(F.lit(json.dumps(before)), "map<string,int>"), F.col("doc_id").cast("string"))
    dealt = (rows.withColumn("_parts", F.array(part, guest)).select("*", F.posexplode("_parts").alias("_guest", "_part"))
             .where("_part is not null").drop("_parts"))
    order = Window.partitionBy("_part").orderBy("_guest", F.desc("doc_id"))
    return (dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
            .where("_guest = 0").drop("_guest", "_part"))
