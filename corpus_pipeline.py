"""From raw documents to the tokens of a filtered, deduplicated and mixed training corpus.

Each stage takes the Spark session, the previous stage's output, and the data folder.
All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm import bpe, settings
from callboard.llm.line_dedup import remove_common_blocks
from callboard.llm.mixing import assign_round_robin_weights, plan_mix
from callboard.llm.quality import apply_quality_rules
from callboard.llm.simhash import drop_near_duplicates
from callboard.llm.tables import read_table
from callboard.llm.vocabulary import read_vocabulary
from callboard.session import build_session
from callboard.workspace import materialize, save


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    evaluated_df = apply_quality_rules(
        docs.select("text", F.struct("*").alias("given"))
    )
    return evaluated_df.filter("kept").select("given.*")


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks found in earlier documents, dropping any document this leaves empty.

    ``n_chars`` is recomputed for modified texts. All other rows pass through unchanged, including
    null, empty and duplicate ones.
    """
    without_text = F.struct("*").withField("text", F.lit("")).alias("given")
    deduped_df = remove_common_blocks(docs.select("doc_id", "text", without_text))
    is_modified = F.size("removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("given.n_chars"))
    updated_row = (
        F.col("given").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped_df.filter(~is_modified | (F.col("text") != ""))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, from each group of exact or near duplicates.

    Null and empty texts count as duplicates of each other, and null IDs sort last.
    """
    return drop_near_duplicates(
        docs,
        shingle_words=settings.SHINGLE_WORDS,
        max_distance=settings.MAX_BIT_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    A document sampled twice yields two identical rows. Null and empty texts have zero weight.
    """
    weights = assign_round_robin_weights(docs, settings.SOURCE_WEIGHTS)
    mix = plan_mix(docs, weights, max_epochs=settings.MAX_EPOCHS)
    packed_df = docs.select("doc_id", "text", "source", F.struct("*").alias("given"))
    return mix.apply(packed_df).select("given.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed ``tokens``, token count, and token and decoded-text checksums.

    Null and empty texts produce no tokens, and duplicate rows are preserved.
    """
    encoded_df = bpe.encode_and_decode(docs, read_vocabulary(settings.VOCABULARY_FILE))
    return encoded_df.select(
        "doc_id", *bpe.checksum_columns(), "lang", "source", "tokens"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input yields empty output throughout.

    Each stage's result is written as Parquet and read back. It is stored in ``output/NAME`` if
    ``output`` is set, otherwise in the shared folder for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        docs = save(result_df, f"{output}/{name}") if output else materialize(result_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for one new Parquet table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, output=arguments.output)
