"""Test line and passage deduplication against a sequential reference implementation."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, lit, when

from pricepanel.llm.repeated_passages import PassageConfig, remove_repeated_passages
from pricepanel.llm.text import code_points, word_bounds, word_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    table,
    random_chinese_text,
    random_words,
)

LINE_UNITS = PassageConfig(min_words=1, passage_words=None)


def reference_line_spans(texts: list[str]) -> list[list[tuple]]:
    seen, spans = set(), []
    for text in texts:
        spans.append([])
        for line in re.finditer(r"\S(?:[^\n]*\S)?", text):
            dedup_key = tuple(line[0].lower().split())
            if dedup_key in seen:
                spans[-1].append(line.span())
            seen.add(dedup_key)
    return spans


def reference_passage_spans(texts: list[str], window_size: int) -> list[list[tuple]]:
    seen, spans = set(), []
    for text in texts:
        word_matches, doc_spans = list(re.finditer(r"\S+", text)), []
        for i in range(len(word_matches) - window_size + 1):
            window = tuple(
                word[0].lower() for word in word_matches[i : i + window_size]
            )
            if window in seen:
                start = word_matches[i].start()
                if doc_spans and start < doc_spans[-1][1]:
                    start, _ = doc_spans.pop()
                doc_spans.append((start, word_matches[i + window_size - 1].end()))
            seen.add(window)
        spans.append(doc_spans)
    return spans


def test_line_removal_matches_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "B", "b", "É", "\N{GRINNING FACE}", " ", " ", "\t", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150)]
    rows = sorted(
        remove_repeated_passages(make_documents_df(spark, texts), LINE_UNITS).collect()
    )
    assert [row.removed for row in rows] == reference_line_spans(texts)
    for row, text in zip(rows, texts):
        removed_offsets = {i for start, end in row.removed for i in range(start, end)}
        assert row.text == "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        )


def test_keeps_only_first_occurrence_of_lines_meeting_min_words(spark):
    lines = [random_text(count, seed=count) for count in (4, 5, 9, 24)]
    texts = [f"{random_text(30, 100 + i)}\n{line}" for i, line in enumerate(lines * 2)]
    expected = texts[:4] + [f"{random_text(30, 100 + i)}\n" for i in range(4, 8)]
    assert collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts)), "text"
    ) == dict(enumerate(expected))


def test_removes_short_boilerplate_and_keeps_infrequent_repeats(spark):
    # The footers are synthetic test data.
    footers = (
        ["All rights reserved."] * 10 + ["Advertisement"] * 12 + ["See you soon"] * 9
    )
    texts = [f"{random_text(30, i)}\n{footer}" for i, footer in enumerate(footers)]
    expected = dict(enumerate(texts))
    expected |= {i: f"{random_text(30, i)}\n" for i in [*range(1, 10), *range(11, 22)]}
    docs_df = make_documents_df(spark, texts)
    # Duplicate rows count as a single occurrence.
    assert (
        collect_by_id(remove_repeated_passages(docs_df.union(docs_df)), "text")
        == expected
    )


def test_boilerplate_threshold_scales_with_corpus_size(spark):
    line_col = (
        when(col("id") < 15, "And.").when(col("id") < 40, "Advertisement").otherwise("")
    )
    text_col = format_string("page %d\n%s", "id", line_col).alias("text")
    cleaned_df = remove_repeated_passages(
        spark.range(10_000).select(col("id").alias("doc_id"), text_col)
    )
    assert collect_by_id(cleaned_df.filter("size(removed) > 0"), "text").keys() == set(
        range(16, 40)
    )


def test_keeps_braces_and_deduplicates_long_lines_without_spaces(spark):
    code_snippets = [f"int f{n}(void)\n{{\n    return {n};\n}}" for n in range(30)]
    line = random_chinese_text(2000, seed=1)
    passage = random_chinese_text(60, seed=2)
    url_path = "/path" * 30
    text_with_passage = f"{random_chinese_text(9, seed=3)}{passage}end"
    texts = [*code_snippets, line, url_path, passage, line, url_path, text_with_passage]
    expected = [*texts[:-3], "", "", f"{random_chinese_text(9, seed=3)}end"]
    assert collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts)), "text"
    ) == dict(enumerate(expected))


@given(
    st.text(
        st.sampled_from("aİ \n\u3000。字Ａก\U00020000\u212a")
        | st.characters(codec="utf-8")
    )
)
def test_word_hashes_and_bounds_use_same_tokenization(text):
    words = [text[start:end] for start, end in zip(*word_bounds(code_points(text)))]
    assert "".join(words) == "".join(text.split())
    assert len(word_hashes(text)) == len(words)


def test_combined_default_rules_match_reference(spark):
    rng = random.Random(1)
    source_words = random_words(400, seed=1)
    lines = [
        "}",
        "* * *",
        "Menu",
        "rare one",
        *(random_text(count, seed=count) for count in (3, 4, 12)),
    ]

    def generate_line() -> str:
        if rng.random() < 0.6:
            return rng.choices(lines, weights=[9, 9, 9, 1, 1, 1, 1])[0]
        return " ".join(
            [random_text(3, rng.random()), *source_words[rng.randrange(350) :][:70]]
        )

    texts = ["\n".join(generate_line() for _ in range(5)) for _ in range(40)]
    line_counts = Counter(line for text in texts for line in text.split("\n"))

    def is_removable(line: str) -> bool:
        return (
            len(line.split()) >= 4
            or line_counts[line] >= 10
            and any(map(str.isalpha, line))
        )

    rows = sorted(remove_repeated_passages(make_documents_df(spark, texts)).collect())
    cases = zip(
        rows, texts, reference_line_spans(texts), reference_passage_spans(texts, 50)
    )
    for row, text, line_spans, passage_spans in cases:
        removable_spans = [
            (start, end) for start, end in line_spans if is_removable(text[start:end])
        ]
        removed_offsets = {
            i
            for start, end in removable_spans + passage_spans
            for i in range(start, end)
        }
        assert row.text == "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        )


def test_detects_duplicate_passage_at_any_position_and_keeps_clean_texts(spark):
    passage = random_words(70, seed=0)
    single_line = " ".join(passage)
    rewrapped = "\n".join(" ".join(passage[i : i + 7]) for i in range(0, 70, 7))
    texts = [
        f"Home\n{single_line}\n{random_text(40, seed=1)}",
        f"Home\n{random_text(90, seed=2)}",
        f"{random_text(40, seed=3)}\n{single_line.upper()}\nHome",
        f"{random_text(33, seed=4)} {single_line} {random_text(20, seed=5)}",
        f"{random_text(10, seed=6)}\n{rewrapped}",
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts)), "text"
    )
    assert [actual[0], actual[1], actual[2]] == [
        *texts[:2],
        f"{random_text(40, seed=3)}\n\nHome",
    ]
    assert actual[3].startswith(random_text(33, seed=4)) and actual[3].endswith(
        random_text(20, seed=5)
    )
    assert len(actual[3].split()) < 53 + 30 and len(actual[4].split()) < 10 + 30


def test_removes_entire_duplicate_passage(spark):
    source_words = random_words(300, seed=0)
    texts = [" ".join(source_words)]
    expected = [" ".join(source_words)]
    for seed, length in enumerate([49, 50, 51, 75, 76, 130, 280], start=1):
        prefix = random_text(7 * seed, 100 + seed)
        suffix = random_text(30, 200 + seed)
        passage = (" " if seed % 2 else "\n").join(source_words[seed : seed + length])
        texts.append(f"{prefix} {passage} {suffix}")
        expected.append(f"{prefix}  {suffix}" if length >= 50 else texts[-1])
    assert collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts)), "text"
    ) == dict(enumerate(expected))


@pytest.mark.parametrize("length", [2, 9, 50])
def test_passage_removal_matches_sliding_window_reference(spark, length):
    rng = random.Random(length)
    sources = [
        random_words(200, seed=1),
        rng.choices("aAbé", k=200),
        random_words(3, seed=2) * 70,
        ["x"] * 200,
    ]
    texts = []
    for doc_id in range(60):
        parts = [
            rng.choice(sources)[rng.randrange(150) :][: rng.randrange(120)]
            for _ in "abc"
        ]
        texts.append(" ".join([*parts[0], str(doc_id), *parts[1], *parts[2]]))
    rows = sorted(
        remove_repeated_passages(
            make_documents_df(spark, texts), PassageConfig(passage_words=length)
        ).collect()
    )
    assert [row.removed for row in rows] == reference_passage_spans(texts, length)


@given(st.integers(0, 10**6), st.integers(0, 40), st.integers(0, 40))
def test_duplicate_fifty_word_passages_share_a_fingerprint(
    seed, prefix_length, suffix_length
):
    passage = random_words(50, seed)
    padded_passage = (
        random_words(prefix_length, seed + 1)
        + passage
        + random_words(suffix_length, seed + 2)
    )
    assert set(PassageConfig().of("\n".join(passage))[0]) & set(
        PassageConfig().of(" ".join(padded_passage))[0]
    )


def test_deduplicates_paragraphs_by_rank_column(spark):
    rows = [(1, "one\ntwo\n\nthree", 9), (2, "three\none\n \none two", 1)]
    docs_df = table(spark, rows, "doc_id bigint, text string, crawled int")
    config = PassageConfig(paragraphs=True, min_words=1, passage_words=None)
    actual = collect_by_id(
        remove_repeated_passages(docs_df, config, rank_col="crawled"), "text"
    )
    assert actual == {1: "\n\nthree", 2: rows[1][1]}


def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark):
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS), (20, "line\n" * 20_000)]
    rows = [
        *edge_case_rows,
        (None, "new"),
        (21, "new\nown"),
        (21, "new\nown"),
        (21, "other"),
    ]
    extra_columns = dict.fromkeys(
        ["removed", "owner", "spans", "start", "listed_key"], lit("mine")
    )
    docs_df = table(spark, rows, "doc_id bigint, text string").withColumns(
        extra_columns
    )
    result_df = remove_repeated_passages(docs_df, LINE_UNITS)
    assert result_df.columns == docs_df.columns
    expected = [
        *edge_case_rows[:-1],
        (20, "line" + "\n" * 20_000),
        (None, "new"),
        (21, "other"),
    ]
    expected += [(21, "\nown")] * 2
    assert sorted((row[:2] for row in result_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_removal_preserves_multibyte_characters_and_byte_order_marks(spark):
    line = random_text(30, seed=1)
    before = "\ufeff\U0001f600 é"
    after = "\ufeff終 \U0001d11e"
    docs_df = make_documents_df(
        spark, [line, f"{before}\n{line}\n{after}\n{line}", line]
    )
    assert collect_by_id(remove_repeated_passages(docs_df), "text") == {
        0: line,
        1: f"{before}\n\n{after}\n",
        2: "",
    }
