"""Near-duplicate detection with SimHash. Texts are read once and only hashes are shuffled."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sensorweir.functions.columns import ColumnOrName
from sensorweir.llm.columns import slice_udf, text_bytes
from sensorweir.llm.components import connected_components
from sensorweir.llm.dataflow import salted_join_groups, materialize
from sensorweir.llm.pigeonring import find_hamming_edges
from sensorweir.operators.joins import lookup_join

_SEED = 42
# The largest batch that cannot overflow the uint16 bit counters.
_SHINGLE_BATCH_SIZE = 65_535

# Composite key that distinguishes documents even when ids are null or duplicated.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle
    counts. A text with fewer than `shingle_words` words forms a single shingle, and a text with
    no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.lower().split(), shingle_words)
            for text in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return slice_udf(compute_fingerprints, "bigint")(text_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) with its near-duplicate group.

    Groups are the connected components formed by linking documents whose `simhash` values are
    within Hamming distance `max_distance`. The output columns are `doc_id`, `text_hash`,
    `fingerprint`, `component_id` (the group's minimum id), `group_size` and `is_first` (true for
    the document with that id). Fingerprints are deduplicated before the search. `bucket_limit`
    bounds the work per bucket and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows are preserved.
    Rows with the same id but different text are separate documents, and the lowest `text_hash`
    comes first. Null ids sort last. Other columns are ignored regardless of their names, and
    empty input produces no rows.
    """
    fingerprints = materialize(
        docs.select(
            *_document_key_columns(),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *_DOCUMENT_KEY)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("size"), F.min(sort_key).alias("first")
        )
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance, bucket_limit)
    )

    root = coalesce("root", "fingerprint")
    matched_fingerprints = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter((col("size") > 1) | isnotnull("root"))
        .withColumn("root", root)
    )
    groups = materialize(
        matched_fingerprints.groupBy("root").agg(
            F.sum("size").alias("size"), F.min("first").alias("first")
        )
    )
    docs_with_root = salted_join_groups(
        fingerprints, matched_fingerprints, "fingerprint", "left"
    ).select(*fingerprints.columns, root.alias("root"))
    first_key = coalesce("first", sort_key)
    return salted_join_groups(docs_with_root, groups, "root", "left").select(
        *fingerprints.columns,
        first_key["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with columns unchanged.

    The group's first document is kept, and appears once even if its row is duplicated.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    member_counts = (
        groups.filter(col("group_size") > 1).groupBy(*_DOCUMENT_KEY, "is_first").count()
    )
    duplicates = materialize(
        member_counts.filter(~col("is_first") | (col("count") > 1))
    )

    keyed_docs = docs.select(*_document_key_columns(), struct("*").alias("document"))
    deduplicated = lookup_join(
        keyed_docs, duplicates.select(_DOCUMENT_KEY), _DOCUMENT_KEY, "left_anti"
    )
    duplicate_first_keys = duplicates.filter("is_first").select(_DOCUMENT_KEY)
    if not duplicate_first_keys.isEmpty():
        tied_rows = lookup_join(
            keyed_docs, duplicate_first_keys, _DOCUMENT_KEY, "left_semi"
        )
        canonical = min_by("document", xxhash64(to_json("document")))
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy(_DOCUMENT_KEY).agg(canonical.alias("document"))
        )
    return deduplicated.select("document.*")


def _document_key_columns() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
