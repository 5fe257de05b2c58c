"""Search for test items inside documents: containment by minwise hashing sized to each item.

A document that holds the required share of an item's shingles lacks only a few
of them.  So of any choice of one more than those few, it holds at least one.
Each item is looked up by so many of its shingles, those that the fewest items
have and among them the smallest hashes.  No document is missed that way, no
matter how far apart it holds the parts of an item.  A fixed-size filter keeps
all shingles that no item has from leaving their task; candidates are then
verified by counting the item's shingles in the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bronzeline.llm.bit_filter import bit_filter
from bronzeline.llm.minhash_dedup import distinct_shingles
from bronzeline.llm.tables import saved
from bronzeline.llm.word_hashes import sequences, words_of
from bronzeline.session import ship_package

#: ASCII bytes that are neither letters nor digits stand between words, so case and punctuation don't matter.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class ContainmentRule:
    words: int = 5  # words in a shingle
    containment: float = 0.8  # least share of the item's shingles in the document


def _shingles(rule: ContainmentRule, known=None):
    """(row, id, shingle): the distinct shingles of each text, or those of them that ``known`` may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(pc.utf8_lower(batch.column(2)), _BREAKS):
                hashes, at = sequences(words, rule.words)
                if known is not None:
                    held = known.value.may_hold(hashes)
                    hashes, at = hashes[held], np.append(0, np.cumsum(held))[at]
                hashes, at = distinct_shingles(hashes, at)
                rows = pa.array(words.first + np.repeat(np.arange(len(at) - 1), np.diff(at)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(hashes.view(np.int64))],
                                                 names=["row", "id", "shingle"])
    return run


def contained_items(docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()) -> DataFrame:
    """(doc_id, item_id, containment) for each item of ``items`` (item_id, text) found in ``docs`` (doc_id, text).

    ``containment`` is the share of the item's distinct shingles that the
    document holds anywhere; pairs below the rule's are left out.  Case and
    ASCII punctuation don't matter.  Items and texts with fewer words than a
    shingle, null and empty ones included, match nothing.  Where several rows
    share an id, each is searched by itself and the largest share is given.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def shingles(texts: DataFrame, name: str, known=None) -> DataFrame:
        numbered = texts.select(F.monotonically_increasing_id().alias("row"), F.col(name).cast("bigint"), "text")
        return numbered.mapInArrow(_shingles(rule, known), "row bigint, id bigint, shingle bigint").withColumnsRenamed({"id": name})

    sought = saved(shingles(items.where("item_id is not null"), "item_id").withColumnRenamed("row", "item"), "item-shingles")
    bits = spark.sparkContext.broadcast(bit_filter(sought.select("shingle")))
    held = saved(shingles(docs, "doc_id", bits), "held-shingles")
    sizes = sought.groupBy("item", "item_id").agg(F.count("*").alias("size"))
    common = sought.groupBy("shingle").agg(F.count("*").alias("items"))
    place = F.row_number().over(Window.partitionBy("item").orderBy("items", "shingle"))
    # The item's size less the place is what a document without any earlier shingle can still hold, this one included.
    keys = saved(sought.join(common, "shingle").select("item", "shingle", place.alias("place")).join(sizes, "item")
                 .where((F.col("size") - F.col("place") + 1) / F.col("size") >= rule.containment).select("item", "shingle"), "item-keys")
    candidates = held.join(keys, "shingle").select("row", "item").distinct()
    shared = candidates.join(sought, "item").join(held, ["row", "shingle"]).groupBy("row", "doc_id", "item").agg(F.count("*").alias("shared"))
    return (shared.join(sizes, "item").select("doc_id", "item_id", (F.col("shared") / F.col("size")).alias("containment"))
            .where(F.col("containment") >= rule.containment)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
