"""Jobs that run the corpus operators on a folder of tables with production parameters.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding) as ``<table>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    struct,
)

from pricepanel.llm.collocations import mine_collocations
from pricepanel.llm.columns import literal_table
from pricepanel.llm.exact_dedup import find_exact_duplicates
from pricepanel.llm.jaccard_join import jaccard_join
from pricepanel.llm.language import fit_language_model, identify_languages
from pricepanel.llm.mixing import mix_sources, compute_source_rates
from pricepanel.llm.neighbours import build_index, find_nearest_neighbours
from pricepanel.llm.piece_codec import sample_and_verify_pieces
from pricepanel.llm.quality import classify_quality, fit_quality_model
from pricepanel.llm.repeated_passages import remove_repeated_passages
from pricepanel.llm.spelling_variants import (
    ascii_lower,
    extract_letter_runs,
    find_spelling_variants,
    count_words,
)
from pricepanel.llm.token_counts import token_count
from pricepanel.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from pricepanel.llm.vocabulary import Vocabulary

# URL filter rules for the crawl, as (host, path prefix, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus folder, which may be any URI that Spark supports."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL; URLs that match no rule are allowed."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, compute_source_rates(docs))


def sampled_encodings(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Encode each document with a sampled segmentation and check that it round-trips."""
    return encode_and_verify(
        read_table(spark, folder, "documents"), Vocabulary.load(model)
    )


def encode_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's key, ``piece_ids``, ``n_pieces`` and whether decoding was ``lossless``.

    The key seeds the sampling. A null text has null ids and 0 pieces. Other columns are ignored.
    """
    result = sample_and_verify_pieces(col("text"), struct(*key_cols), vocabulary).alias(
        "result"
    )
    n_pieces = coalesce(array_size("result.piece_ids"), lit(0)).alias("n_pieces")
    encoded = docs.select(*key_cols, result)
    return encoded.select(*key_cols, "result.piece_ids", n_pieces, "result.lossless")


def token_counts(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    n_tokens = token_count(col("text"), Vocabulary.load(model))
    return read_table(spark, folder, "documents").select(
        "doc_id", n_tokens.alias("n_tokens")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = classify_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation.

    Low-confidence predictions keep their nearest language here and are flagged as ``rejected``.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose word 5-gram sets have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen lines and passages from each document's text."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.withColumn("removed_chars", n_removed)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map words with 7+ letters and 2+ occurrences to their much more frequent spelling."""
    return find_spelling_variants(
        count_words(extract_long_words(read_table(spark, folder, "documents")))
    )


def extract_long_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and lower-cased ``word`` for each run of seven or more Latin letters."""
    words = docs.select(
        "doc_id", explode(extract_letter_runs(col("text"), min_length=7)).alias("word")
    )
    return words.withColumn("word", ascii_lower(col("word")))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations among those occurring at least 100 times."""
    return mine_collocations(read_table(spark, folder, "documents"))


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so that any tool can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
