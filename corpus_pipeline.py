"""Build a shuffled, tokenised training mix from raw documents.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is
checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by the next stage, so losing
an executor only recomputes part of one stage. All stages but the last return the ``documents``
schema and drop any extra columns; an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, length, size, when

from pricepanel.llm.jaccard_join import drop_near_duplicates, jaccard_join
from pricepanel.llm.jobs import encode_and_verify, read_table
from pricepanel.llm.mixing import (
    mix_sources,
    restore_copy_columns,
    compute_source_rates,
)
from pricepanel.llm.quality import classify_quality, fit_quality_model
from pricepanel.llm.repeated_passages import remove_repeated_passages
from pricepanel.llm.vocabulary import Vocabulary
from pricepanel.session import build_session
from pricepanel.sources.staging import stage_result, stage_with_cleanup

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's ``labels`` table.

    All documents are kept if there are no labels. Null text is scored as an empty string.
    Duplicate rows get the same score, so they are kept or dropped together.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        classify_quality(docs, model).filter("predicted = 1").select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping all rows of the smallest id in each cluster.

    Null and blank texts are not treated as duplicates of each other.
    """
    clusters = jaccard_join(docs, count_links=False)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), clusters)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines and passages, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    cleaned = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    is_modified = size("removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    # A plain filter would be pushed down below the passage removal, which would then run twice.
    retained_text = F.filter(
        array("text"), lambda text: ~is_modified | text.rlike(r"(?U)\S")
    )
    filtered = cleaned.withColumn("text", explode(retained_text))
    return filtered.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies keep their id. Null text does not count towards its source's size but is
    sampled like any other. Rows with the same id share one sampled repeat count.
    """
    return mix_sources(
        docs.select(DOCUMENT_COLUMNS), compute_source_rates(docs)
    ).select(DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into piece ids, sampled independently per ``copy``; null text gives null.

    Sort the result by ``shuffle_key`` to get the training order.
    """
    copies = restore_copy_columns(docs.select("doc_id", "text"))
    return encode_and_verify(
        copies, Vocabulary.load(), ["doc_id", "copy", "shuffle_key"]
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; only the last stage's files are kept."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = stage_result(stage(spark, docs, sf_dir), name)
        _, last_stage = STAGES[-1]
        return last_stage(spark, docs, sf_dir)

    return stage_with_cleanup(spark, "training_mix", run_stages)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder with the documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the training mix"
    )
    args = parser.parse_args()
    run(build_session(), args.input).orderBy("shuffle_key").write.parquet(args.output)


if __name__ == "__main__":
    main()
