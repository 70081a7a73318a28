"""End-to-end and held-out accuracy tests for the corpus jobs on generated tables."""

import subprocess
import sys
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from pricepanel.jobs import get_equivalent_sql
from pricepanel.llm import jobs
from pricepanel.llm.count_vectors import CountVector
from pricepanel.llm.routing import Router
from tests.llm.corpus import collect_by_id, get_physical_plan
from tests.support import assert_same_rows, get_sample_tables_path


@pytest.fixture(scope="module")
def folder() -> str:
    return get_sample_tables_path("sf0.01")


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {row["doc_id"]: row[column_name] for row in rows}


def test_url_verdicts_match_equivalent_sql(standard_spark, folder):
    connection = duckdb.connect()
    connection.register("pages", pq.read_table(f"{folder}/pages.parquet"))
    expected = connection.sql(get_equivalent_sql(jobs.url_verdicts)).fetchall()
    assert sorted(jobs.url_verdicts(standard_spark, folder).collect()) == sorted(
        expected
    )
    assert len({rule for *_, rule, _ in expected}) == 5


@pytest.mark.parametrize(
    ("job", "scale"),
    [(jobs.exact_duplicate_groups, "sf0.01"), (jobs.top_collocations, "sf0.1")],
)
def test_document_jobs_match_equivalent_sql(standard_spark, job, scale):
    connection = duckdb.connect()
    connection.register(
        "documents", pq.read_table(f"{get_sample_tables_path(scale)}/documents.parquet")
    )
    expected = pa.table(connection.sql(get_equivalent_sql(job)))
    assert_same_rows(job(standard_spark, get_sample_tables_path(scale)), expected)
    assert expected.num_rows >= 1000


@pytest.mark.parametrize(
    ("job", "table", "label", "folds", "remainder"),
    [
        (jobs.quality_scores, "labels", "quality", 3, 1),
        (jobs.language_predictions, "documents", "lang", 5, 0),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tmp_path, job, table, label, folds, remainder
):
    sample_dir = get_sample_tables_path("sf0.001")
    for name in ("documents", "labels"):
        source_table = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = source_table.to_pylist()
        for row in rows:
            if name == table and zlib.crc32(b"%d" % row["doc_id"]) % folds == remainder:
                row[label] = "xx" if label == "lang" else 1 - row[label]
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            tmp_path / f"{name}.parquet",
        )
    assert_same_rows(job(spark, str(tmp_path)), job(spark, sample_dir))


def test_embedding_neighbours_recall_against_brute_force(standard_spark, folder):
    embeddings = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    ids = embeddings["vec_id"].to_numpy()
    points = np.stack(embeddings["embedding"].to_numpy())
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    true_neighbours = dict(zip(ids, ids[np.argsort(-scores)[:, :20]]))
    neighbours = jobs.embedding_neighbours(standard_spark, folder).collect()
    assert len(neighbours) == 20 * np.count_nonzero(ids % 20 == 0)
    assert sum(
        row.vec_id in true_neighbours[row.query_id] for row in neighbours
    ) >= 0.95 * len(neighbours)


def test_remaining_jobs_are_consistent_with_input_documents(standard_spark, folder):
    texts = column(folder, "documents", "text")
    first_ids = {text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)}
    duplicates = {
        doc_id: first_ids[text]
        for doc_id, text in texts.items()
        if first_ids[text] < doc_id and len(text) > 400
    }
    class_ids = collect_by_id(
        jobs.near_duplicate_classes(standard_spark, folder), "class_id"
    )
    removed_chars = collect_by_id(
        jobs.texts_without_repeats(standard_spark, folder), "removed_chars"
    )
    token_counts = collect_by_id(jobs.token_counts(standard_spark, folder), "n_tokens")
    assert (
        class_ids.keys() == removed_chars.keys() == token_counts.keys() == texts.keys()
    )
    assert duplicates and all(
        class_ids[doc_id] == class_ids[first_id]
        for doc_id, first_id in duplicates.items()
    )
    assert all(
        removed_chars[doc_id] > 0.9 * len(texts[doc_id]) for doc_id in duplicates
    )
    assert all(
        token_counts[doc_id] >= len(text.split()) for doc_id, text in texts.items()
    )
    assert (
        collect_by_id(jobs.source_mix(standard_spark, folder), "text").items()
        < texts.items()
    )
    variants = jobs.word_variants(standard_spark, folder).collect()
    assert {row.root for row in variants} <= {row.word for row in variants} != set()


def test_quality_prediction_accuracy_on_held_out_rows(standard_spark, folder):
    labels = column(folder, "labels", "quality")
    rows = jobs.quality_scores(standard_spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) >= 0.94 * len(is_correct) > 0


def test_language_prediction_accuracy_on_held_out_rows(standard_spark, folder):
    languages = column(folder, "documents", "lang")
    rows = jobs.language_predictions(standard_spark, folder).collect()
    assert {row.doc_id for row in rows} == languages.keys()
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.94 * len(is_correct) > 0


def test_every_document_is_encoded_once_and_round_trips(standard_spark, folder):
    encoded_df = jobs.sampled_encodings(standard_spark, folder)
    assert get_physical_plan(encoded_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded_df)
    lossless_ids = {row.doc_id for row in encoded_df.collect() if row.lossless}
    assert lossless_ids == column(folder, "documents", "text").keys()


def test_classes_sent_to_executors_unpickle_without_library_installed():
    script = "import pickle, sys; sys.modules['pricepanel'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps([CountVector, Router])
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)
