"""Queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm import bpe, language, quality, secret_scan, settings
from callboard.llm.columns import total
from callboard.llm.line_dedup import remove_common_blocks
from callboard.llm.mixing import assign_round_robin_weights, plan_mix
from callboard.llm.simhash import near_duplicate_groups
from callboard.llm.substring_dedup import remove_repeated_substrings
from callboard.llm.tables import read_table
from callboard.llm.top_k import quantize, top_inner_products
from callboard.llm.vocabulary import read_vocabulary


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a weighted mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    weights = assign_round_robin_weights(docs, settings.SOURCE_WEIGHTS)
    return plan_mix(docs, weights, max_epochs=settings.MAX_EPOCHS).allocation()


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality filter outcome and failed rules."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    predictions = language.identify_language(
        docs, language.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, returning each cleaned text and its removed spans."""
    docs = read_table(spark, data_dir, "documents")
    return _removal_report(
        remove_repeated_substrings(docs, window_words=settings.REPEAT_WORDS)
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    vocabulary = read_vocabulary(settings.VOCABULARY_FILE, tokenizer_dir)
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", *bpe.checksum_columns())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by quantized inner product for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        shingle_words=settings.SHINGLE_WORDS,
        max_distance=settings.MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_common_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks seen in earlier documents, returning each text and its removed spans."""
    return _removal_report(
        remove_common_blocks(read_table(spark, data_dir, "documents"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of known-pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    models = secret_scan.train_models(secret_scan.generate_labelled_samples(docs))
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    return secret_scan.scan_secrets(docs, models).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(
            _format_spans(filter_by_kind(*kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def _removal_report(cleaned_docs: DataFrame) -> DataFrame:
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return cleaned_docs.select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed"),
        total(lengths).alias("removed_chars"),
        _format_spans(F.col("removed"), "start", "end").alias("removed_spans"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields with colons and structs with commas."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
    )
    return F.array_join(formatted, ",")
