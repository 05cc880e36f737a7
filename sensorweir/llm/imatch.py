"""I-Match document fingerprints with randomised lexicons (Kolcz, Chowdhury and Alspector, 2004).

Only terms with mid-range inverse document frequency (IDF) characterise a document. Their sorted set
is hashed once in full and once for each of several random lexicon subsets, so an edit that changes
some hashes leaves the others intact. Implemented entirely with built-in Spark functions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    log,
    lower,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sensorweir.functions.columns import ColumnOrName, evaluate_once
from sensorweir.llm.columns import constant_array, let, sha256, text_or_empty
from sensorweir.llm.dataflow import salted_join_groups, materialize

_SEPARATOR = "."


@dataclass(frozen=True)
class SubsetConfig:
    """Configuration for random lexicon subsets.

    For each N in `rarities`, one in N terms is sampled and the sample is split into `parts`
    subsets. A subset's hash is most likely to survive an edit if it covers one or two of a
    document's terms, so short documents are compared on dense subsets and long ones on sparse ones.
    """

    rarities: tuple[int, ...] = (1, 4, 16, 64)
    parts: int = 8
    seed: int = 0

    def hashes(self, sorted_terms: Column) -> Column:
        """Return a short hash of the terms in each subset, or an empty string if it has none."""
        return concat(
            *[self._hashes_at(rarity, sorted_terms) for rarity in self.rarities]
        )

    def _hashes_at(self, rarity: int, sorted_terms: Column) -> Column:
        def hash_subset(members: Column) -> Column:
            short_hash = shiftrightunsigned(xxhash64(members), 32)
            return when(size(members) > 0, _to_hex(short_hash)).otherwise("")

        def hash_all_subsets(sampled: Column) -> Column:
            return transform(
                sequence(lit(0), lit(self.parts - 1)),
                lambda bucket: let(
                    F.filter(
                        sampled, lambda term_hash: get_bucket(term_hash) == bucket
                    ),
                    hash_subset,
                ),
            )

        def get_bucket(term_hash: Column) -> Column:
            return pmod(term_hash, lit(rarity * self.parts))

        term_hashes = transform(
            sorted_terms, lambda term: xxhash64(lit(f"{self.seed} {rarity}"), term)
        )
        return let(
            F.filter(term_hashes, lambda term_hash: get_bucket(term_hash) < self.parts),
            hash_all_subsets,
        )


DEFAULT_SUBSET_CONFIG = SubsetConfig()


def distinct_terms(text: ColumnOrName) -> Column:
    """Return the distinct lowercase alphanumeric tokens in `text`."""
    tokens = split(lower(text_or_empty(text)), r"[^\p{L}\p{M}\p{N}]+")
    return array_remove(array_distinct(tokens), "")


def build_idf_lexicon(
    docs: DataFrame, min_idf: float = 1.5, max_idf: float = 7.0
) -> DataFrame:
    """Materialize a lexicon of each `term` with an IDF between `min_idf` and `max_idf`.

    IDF is ln(document count / document frequency). All rows count, including null texts and
    duplicates. The lexicon is bounded regardless of corpus size: it has at most e ** `max_idf`
    times as many terms as the average document.
    """
    doc_terms = docs.select(explode(distinct_terms("text")).alias("term"))
    doc_frequencies = doc_terms.groupBy("term").count()
    idf = log(docs.count() / col("count"))
    return materialize(
        doc_frequencies.filter(idf.between(min_idf, max_idf)).select("term")
    )


def add_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str] | None = None,
    subsets: SubsetConfig = DEFAULT_SUBSET_CONFIG,
    min_terms: int = 8,
    inline_bytes: int = 8 << 20,
) -> DataFrame:
    """Add an I-Match fingerprint for each text column.

    `columns` maps output columns to text columns and defaults to `{"fingerprint": "text"}`.

    A fingerprint is the hash of the text's lexicon terms followed by the `subsets` hashes, joined
    by dots. A text with fewer than `min_terms` lexicon terms falls back to all its terms, so
    unrelated short texts do not match. A lexicon of up to `inline_bytes` is inlined as a hash table
    to avoid a shuffle. A larger one is joined, with the same result.

    Identical texts have identical fingerprints. Texts that are null, empty or have no terms share
    one fingerprint. Long texts are not truncated. All rows are kept, including duplicates, existing
    output columns are replaced, and empty input returns no rows.
    """
    lexicon_bytes = lexicon.agg(F.sum(octet_length("term"))).first()[0] or 0
    lexicon_filter = (
        _build_lexicon_filter(lexicon) if lexicon_bytes <= inline_bytes else None
    )

    def compute_fingerprint(terms: Column, lexicon_terms: Column) -> Column:
        selected_terms = let(
            lexicon_terms,
            lambda matched: when(size(matched) >= min_terms, matched).otherwise(terms),
        )
        return let(
            sort_array(selected_terms),
            lambda sorted_terms: concat_ws(
                _SEPARATOR,
                _to_hex(xxhash64(sorted_terms)),
                subsets.hashes(sorted_terms),
            ),
        )

    def compute_inline_fingerprint(terms: Column) -> Column:
        return compute_fingerprint(terms, lexicon_filter(terms))

    for output_col, text_col in (columns or {"fingerprint": "text"}).items():
        if lexicon_filter:
            docs = docs.withColumn(
                output_col, let(distinct_terms(text_col), compute_inline_fingerprint)
            )
        else:
            docs = _add_fingerprint_via_join(
                docs, lexicon, text_col, output_col, compute_fingerprint
            )
    return docs


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching hashes, ignoring subsets empty in both fingerprints."""
    matches = zip_with(
        split(left, f"[{_SEPARATOR}]"),
        split(right, f"[{_SEPARATOR}]"),
        lambda x, y: when((x != "") | (y != ""), x == y),
    )
    return let(
        array_compact(matches),
        lambda comparisons: size(array_remove(comparisons, False)) / size(comparisons),
    )


def _build_lexicon_filter(lexicon: DataFrame) -> Callable[[Column], Column]:
    """Return a function that filters a term array to the terms in `lexicon`.

    The lexicon is collected to the driver, so the caller must check its size first.
    """
    terms, hashes = lexicon.select("term", F.hash("term")).toArrow().columns
    buckets = [[] for _ in range(len(terms) // 2 + 1)]
    for term, term_hash in zip(terms.to_pylist(), hashes.to_pylist()):
        buckets[term_hash % len(buckets)].append(term)

    def is_in(table: Column) -> Callable[[Column], Column]:
        return lambda term: array_contains(
            table[pmod(F.hash(term), lit(len(buckets)))], term
        )

    # Bind the table outside the per-term loop, since Spark skips constant folding for local tables.
    hash_table = constant_array(buckets, "array<string>")
    return lambda doc_terms: let(
        hash_table, lambda table: F.filter(doc_terms, is_in(table))
    )


def _add_fingerprint_via_join(
    docs: DataFrame,
    lexicon: DataFrame,
    text_col: str,
    output_col: str,
    compute_fingerprint: Callable[[Column, Column], Column],
) -> DataFrame:
    """Fingerprint each distinct text through a join with the lexicon."""
    join_key = sha256(text_or_empty(text_col)).alias("key")
    # Select the key before the explode; in the same select it would be recomputed for every term.
    keyed = docs.select(join_key, distinct_terms(text_col).alias("terms"))
    doc_terms = keyed.select("key", explode("terms").alias("term")).distinct()
    doc_frequencies = doc_terms.groupBy("term").agg(count("*").alias("size"))
    matched_terms = salted_join_groups(
        doc_terms,
        materialize(doc_frequencies.join(lexicon, "term", "left_semi")),
        "term",
    )
    lexicon_terms = matched_terms.groupBy("key").agg(
        collect_list("term").alias("in_band")
    )
    key_counts = docs.groupBy(join_key).agg(count("*").alias("size"))

    packed = docs.select(join_key, struct("*").alias("row"))
    joined = salted_join_groups(
        packed, materialize(key_counts.join(lexicon_terms, "key", "left")), "key"
    )
    fingerprint = compute_fingerprint(
        distinct_terms(col("row")[text_col]), coalesce("in_band", array())
    )
    updated_row = evaluate_once(col("row").withField(output_col, fingerprint))
    return joined.select(updated_row.alias("row")).select("row.*")


def _to_hex(value: Column) -> Column:
    return lower(F.hex(value))
