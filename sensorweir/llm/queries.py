"""Queries that run the corpus operators on the stored tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    first,
    flatten,
    isnull,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sensorweir.llm.chat import (
    DEFAULT_TEMPLATE,
    TURNS_PER_PART,
    format_conversations,
    extract_loss_mask_texts,
)
from sensorweir.llm.columns import sha256, text_bytes, text_or_empty
from sensorweir.llm.dataflow import materialize, with_next_value
from sensorweir.llm.decontamination import find_contamination
from sensorweir.llm.imatch import add_fingerprints, fingerprint_similarity
from sensorweir.llm.language_id import fit_language_model, identify_languages
from sensorweir.llm.mixing import mix_sources
from sensorweir.llm.quality import score_quality
from sensorweir.llm.secret_scan import GENERIC_RULES, find_secrets
from sensorweir.llm.simhash import find_near_duplicate_groups
from sensorweir.llm.substring_dedup import remove_duplicate_substrings
from sensorweir.llm.tables import read_corpus_table
from sensorweir.llm.token_counts import count_tokens, tokenizer_path
from sensorweir.operators.joins import lookup_join
from sensorweir.session import checkpointed


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        tokenizer_file or tokenizer_path("word_bpe_49k.json"),
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a hash for the generic kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha256(format_spans(filter_by_kind(*generic_kinds))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def build_chat_report(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and the loss text parsed back from the output.

    Single-part conversations are hashed in the task that formats them. The hash cannot be combined
    from partial results, so the parts of a longer conversation are parsed separately and grouped
    only for hashing.
    """

    def compute_digests(lines: Column, loss_texts: Column) -> Column:
        loss_text = array_join(loss_texts, "")
        return struct(
            sha256(array_join(lines, "")).alias("turns_sha256"),
            length(loss_text).cast("bigint").alias("loss_chars"),
            sha256(loss_text).alias("loss_sha256"),
        )

    def serialize_turn(turn: Column) -> Column:
        return concat_ws("\n", turn["role"], turn["text"], lit(""))

    parts_df = format_conversations(conversations).select(
        "conv_id",
        "part",
        length("formatted").alias("chars"),
        transform(DEFAULT_TEMPLATE.parse(col("formatted")), serialize_turn).alias(
            "lines"
        ),
        extract_loss_mask_texts(col("formatted"), col("loss_mask")).alias("trained"),
    )
    multipart_df = (
        conversations.filter(col("turn") >= TURNS_PER_PART).groupBy("conv_id").count()
    )
    is_single_part = isnull("count")
    part_content = when(~is_single_part, struct("part", "lines", "trained"))
    grouped_df = (
        lookup_join(parts_df, checkpointed(multipart_df), ["conv_id"], "left")
        .groupBy("conv_id")
        .agg(
            F.sum(size("lines")).alias("n_turns"),
            F.sum("chars").alias("formatted_chars"),
            first(
                when(is_single_part, compute_digests(col("lines"), col("trained")))
            ).alias("digests"),
            sort_array(collect_list(part_content)).alias("parts"),
        )
    )
    multipart_digests = compute_digests(
        flatten("parts.lines"), flatten("parts.trained")
    )
    return grouped_df.withColumn(
        "digests", coalesce("digests", multipart_digests)
    ).select("conv_id", "n_turns", "digests.*", "formatted_chars")


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, max_distance
    ).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "group_size",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score the quality of each document, holding out the labels for a fifth of the ids."""
    is_held_out = _in_fold(0, of=5)
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_quality(_read_documents(spark, data_dir), train_labels_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a quarter of the ids from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").cast("bigint").alias("n_spans"),
    )


def contamination_report(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
        col("longest_match.words").alias("longest_match_words"),
        col("longest_match.start").alias("longest_match_start"),
    )


def compute_revision_similarity(revisions: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the fingerprint similarity of each `text` to its `edited_text` and the next document.

    Rows are ordered by `doc_id`, with ties broken by text hash. The last row wraps to the first.
    """
    fingerprint_cols = {"fingerprint": "text", "edited_fingerprint": "edited_text"}
    fingerprints_df = add_fingerprints(revisions, lexicon, fingerprint_cols).select(
        "doc_id",
        length(text_or_empty("text")).cast("bigint").alias("n_chars"),
        sha256(text_bytes("edited_text")).alias("edited_sha256"),
        *fingerprint_cols,
        xxhash64("text").alias("text_hash"),
    )
    return with_next_value(
        materialize(fingerprints_df), "doc_id", "text_hash", "fingerprint", "next"
    ).select(
        *fingerprints_df.drop("text_hash").columns,
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprint_similarity("fingerprint", "next").alias("near_next"),
    )


def source_mixture(
    spark: SparkSession, data_dir: str, size_exponent: float = 0.5
) -> DataFrame:
    """Return every document with its positions in a mixture that rebalances the source sizes."""
    return mix_sources(_read_documents(spark, data_dir), size_exponent=size_exponent)


def repeated_substrings(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove long duplicate substrings and summarize what remains of each document."""
    n_bytes = length(text_bytes("text")).cast("bigint")
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_bytes
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha256("kept").alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `of` is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
