"""Test each corpus pipeline stage on documents with one injected defect each."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, length, lit

import corpus_pipeline
from pricepanel.llm.jobs import read_table
from pricepanel.llm.piece_codec import decode_piece_ids
from pricepanel.sources.staging import stage_result
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    table,
)


def write_corpus(spark, data_dir, texts, labels) -> str:
    extra_columns = {
        "lang": lit(None).cast("string"),
        "source": expr("string(nullif(doc_id % 3, 0))"),
    }
    docs_df = make_documents_df(spark, texts).withColumns(
        {**extra_columns, "n_chars": length("text").cast("long")}
    )
    docs_df.withColumn("score", lit("mine")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, vocabulary):
    clean_texts = [
        f"{random_text(60, seed)}\n{random_text(60, seed + 100)}" for seed in range(40)
    ]
    # The uppercase texts are synthetic low-quality examples.
    low_quality_texts = [
        random_text(60, seed + 200).upper().replace(" ", "!! ") for seed in range(10)
    ]
    unique_text = random_text(200, seed=300)
    passage = random_text(60, seed=2)
    duplicate_texts = [
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{unique_text}\n{passage}",
        passage,
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 50, 2)]
    data_dir = write_corpus(
        spark, tmp_path, clean_texts + low_quality_texts + duplicate_texts, labels
    )

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stage_result(stage(spark, results[-1], data_dir), name))
    _, filtered_df, deduplicated_df, cleaned_df, mixed_df, encoded_df = results
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in results[1:-1])
    assert collect_by_id(filtered_df, "text").keys() == {*range(40), 50, 51, 52, 53}
    assert collect_by_id(deduplicated_df, "text").keys() == {*range(40), 52, 53}
    expected_texts = {**dict(enumerate(clean_texts)), 52: f"{unique_text}\n"}
    assert (
        collect_by_id(cleaned_df, "text") == expected_texts
        and cleaned_df.filter("n_chars != length(text)").isEmpty()
    )
    sampled_texts = collect_by_id(mixed_df, "text")
    assert (
        sampled_texts.items() < expected_texts.items()
        and mixed_df.count() == encoded_df.count() > len(sampled_texts)
    )
    decoded_df = encoded_df.withColumn(
        "text", decode_piece_ids(col("piece_ids"), vocabulary)
    )
    assert collect_by_id(decoded_df, "text") == sampled_texts


def test_copies_get_distinct_segmentations_and_shuffle_key_restores_order(
    spark, tmp_path
):
    data_dir = write_corpus(
        spark, tmp_path, [random_text(80, seed) for seed in range(60)], []
    )
    mixed_df = corpus_pipeline.mix_to_weights(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    corpus_pipeline.encode_pieces(
        spark, stage_result(mixed_df, "mix"), data_dir
    ).write.parquet(f"{data_dir}/encoded.parquet")
    written_rows = (
        read_table(spark, data_dir, "encoded").orderBy("shuffle_key").collect()
    )
    assert [row.doc_id for row in written_rows] == [
        row.doc_id for row in mixed_df.collect()
    ]
    assert (
        len({tuple(row.piece_ids) for row in written_rows})
        == len(written_rows)
        > len(collect_by_id(mixed_df, "text"))
    )
    reencoded_df = corpus_pipeline.encode_pieces(
        spark, mixed_df.repartition(3), data_dir
    )
    assert reencoded_df.orderBy("shuffle_key").collect() == written_rows


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_long_texts_duplicate_ids_and_column_collisions(
    spark, tmp_path, name, stage
):
    texts = [*(random_text(20_000, seed) for seed in range(4)), *EDGE_CASE_TEXTS]
    data_dir = write_corpus(spark, tmp_path, texts, [])
    colliding_columns = [
        "predicted",
        "class_id",
        "removed",
        "copy",
        "copies",
        "shuffle_key",
        "piece_ids",
    ]
    docs_df = read_table(spark, data_dir, "documents").withColumns(
        dict.fromkeys(colliding_columns, lit("x"))
    )
    rows = stage(spark, docs_df.union(docs_df), data_dir).collect()
    counts_by_id = Counter(row.doc_id for row in rows)
    if name == "source_mixing":
        assert counts_by_id and all(count % 2 == 0 for count in counts_by_id.values())
    else:
        assert counts_by_id == dict.fromkeys(range(len(texts)), 2)
    assert all(
        r.lossless if name == "sentencepiece" else r.text == texts[r.doc_id]
        for r in rows
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 3], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_corpora(spark, tmp_path, texts):
    rows = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, [])
    ).collect()
    assert bool(rows) == bool(texts) and all(row.lossless for row in rows)
