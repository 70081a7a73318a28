"""Test closed syncmers against a reference implementation, including copied-passage detection."""

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from pricepanel.llm.fingerprints import (
    fingerprint_documents,
    anchor_similarity,
    matching_positions,
    syncmer_anchors,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_physical_plan,
    random_text,
    table,
    random_words,
)


def spark_hash(words: list[str]) -> int:
    hash_value = 42
    for word in words:
        hash_value = xxhash.xxh64_intdigest(word.encode(), hash_value)
    return hash_value - (hash_value >> 63 << 64)


def syncmer_positions(text: str, k: int, s: int) -> list[int]:
    words = text.lower().split()
    smer_hashes = [spark_hash(words[i : i + s]) for i in range(len(words) - s + 1)]
    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(words) - k + 1)]
    positions = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]
    return positions or list(range(len(words)))


def compare_fingerprints(spark, left: str | None, right: str | None):
    pair_df = table(spark, [(left, right)], "a string, b string")
    anchors = syncmer_anchors(col("a")), syncmer_anchors(col("b"))
    return pair_df.select(
        anchor_similarity(*anchors), matching_positions(*anchors)
    ).collect()[0]


@pytest.mark.parametrize("k, s", [(8, 2), (5, 1), (4, 3)])
def test_anchors_match_closed_syncmer_definition(spark, k, s):
    texts = [
        random_text(count, seed=count) for count in (1, 4, 7, 8, 9, 13, 400, 30_000)
    ]
    texts.append("tie " * 20)
    anchors_by_id = collect_by_id(
        fingerprint_documents(make_documents_df(spark, texts), k=k, s=s), "anchors"
    )
    for doc_id, text in enumerate(texts):
        assert [
            anchor.position for anchor in anchors_by_id[doc_id]
        ] == syncmer_positions(text, k, s)


def test_copied_passage_anchors_match_at_shifted_positions(spark):
    passage = random_words(60, seed=1)
    left = random_words(10, seed=2) + passage
    right = random_words(35, seed=3) + passage + passage
    _, matches = compare_fingerprints(spark, " ".join(left), " ".join(right))
    passage_positions = syncmer_positions(" ".join(passage), 8, 2)
    assert [tuple(match) for match in matches] == [
        (10 + pos, 35 + pos) for pos in passage_positions
    ]


def test_similarity_reflects_text_overlap(spark):
    words = random_words(800, seed=4)
    edited = words[:600] + random_words(200, seed=5)
    assert (
        compare_fingerprints(spark, " ".join(words), "\n".join(words).upper())[0] == 1
    )
    assert compare_fingerprints(spark, " ".join(words), " ".join(edited))[
        0
    ] == pytest.approx(0.6, abs=0.08)
    assert tuple(
        compare_fingerprints(spark, " ".join(words), random_text(800, seed=6))
    ) == (0, [])
    assert tuple(compare_fingerprints(spark, None, "")) == (1, [])
    assert tuple(compare_fingerprints(spark, None, "word")) == (0, [])


def test_handles_edge_cases_duplicate_rows_and_column_conflicts(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"anchors": lit(1), "fingerprint": lit(2)}
    )
    result_df = fingerprint_documents(docs_df.union(docs_df))
    rows = result_df.collect()
    assert result_df.columns == docs_df.columns
    assert len(rows) == 2 * len({(row.doc_id, row.fingerprint) for row in rows}) == 20
    assert {row.doc_id for row in rows if not row.fingerprint} == {0, 1, 2}
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(fingerprint_documents(make_documents_df(spark, ["text"])))
    assert "Python" not in plan and "Exchange" not in plan
