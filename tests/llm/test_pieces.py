"""Test sampled encoding and token counts against enumeration, round trips and SentencePiece."""

import math
import random
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, ltrim, repeat
from sentencepiece import SentencePieceProcessor

from pricepanel.llm.lattice import PieceMatcher, TrieMatcher
from pricepanel.llm.piece_codec import decode_piece_ids, sample_piece_ids
from pricepanel.llm.token_counts import token_count
from pricepanel.llm.vocabulary import SPACE_MARKER, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    table,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_text(count, seed=count) for count in (1, 30, 500, 60_000)),
]


def build_unigram_model(scores: dict[str, float], byte_fallback: bool = True) -> bytes:
    """Serialize a unigram model with the given pieces, no normalization and a dummy prefix."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        encode_piece(text.replace(" ", SPACE_MARKER), score, 1)
        for text, score in scores.items()
    ]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    return b"".join(
        [
            *pieces,
            trainer_spec,
            encode_field(3, encode_field(1, b"identity") + b"\x18\x01\x20\x00"),
        ]
    )


@pytest.fixture
def load(tmp_path):
    def load_from_bytes(model: bytes) -> Vocabulary:
        (tmp_path / "test.model").write_bytes(model)
        return Vocabulary.load(tmp_path / "test.model")

    return load_from_bytes


def encode(docs_df, vocabulary, **options) -> dict:
    ids = sample_piece_ids(col("text"), col("doc_id"), vocabulary, **options)
    return collect_by_id(docs_df.withColumn("ids", ids), "ids")


def count(spark, texts, vocabulary) -> list[int]:
    counts_df = make_documents_df(spark, texts).withColumn(
        "n", token_count(col("text"), vocabulary)
    )
    return [n for _, n in sorted(collect_by_id(counts_df, "n").items())]


def enumerate_segmentations(text: str, pieces) -> list[tuple]:
    if not text:
        return [()]
    prefixes = [piece for piece in pieces if text.startswith(piece)]
    return [
        (prefix, *rest)
        for prefix in prefixes
        for rest in enumerate_segmentations(text[len(prefix) :], pieces)
    ]


@pytest.mark.parametrize("alpha", [0, 0.5])
def test_sampled_encoding_round_trips(spark, vocabulary, alpha):
    encoded = encode(make_documents_df(spark, TEXTS), vocabulary, alpha=alpha)
    encoded_df = table(spark, list(encoded.items()), "doc_id bigint, ids array<int>")
    decoded = collect_by_id(
        encoded_df.withColumn("text", decode_piece_ids(col("ids"), vocabulary)), "text"
    )
    assert decoded == dict(enumerate(TEXTS))
    assert (encoded[0], encoded[1]) == (None, [])
    processor = SentencePieceProcessor(model_proto=vocabulary.model)
    assert [
        processor.decode(encoded[doc_id]) for doc_id in range(2, len(TEXTS))
    ] == TEXTS[2:]


def test_segmentation_frequencies_match_probabilities(spark, load):
    scores = {
        " ": -1.0,
        "a": -2.0,
        "b": -1.5,
        "ab": -2.5,
        "ba": -4.0,
        " a": -3.5,
        "aba": -3.0,
    }
    small_vocabulary = load(build_unigram_model(scores))
    num_samples = 20_000
    text = "abab ab"
    docs_df = spark.range(num_samples).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )
    observed_counts = Counter(
        map(tuple, encode(docs_df, small_vocabulary, alpha=0.7).values())
    )
    weights = {
        tuple(small_vocabulary.pieces[piece] for piece in path): math.exp(
            0.7 * sum(map(scores.get, path))
        )
        for path in enumerate_segmentations(f" {text}", scores)
    }
    assert observed_counts.keys() == weights.keys()
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed_counts[path] - expected) < 4 * math.sqrt(expected)


def test_sampling_depends_only_on_text_key_and_seed(spark, vocabulary):
    docs_df = make_documents_df(
        spark,
        [random_text(300, seed=1), random_text(300, seed=1), random_text(200, seed=2)],
    )
    batch_ids = encode(docs_df.union(docs_df).coalesce(1), vocabulary)
    assert encode(docs_df.filter("doc_id = 1"), vocabulary) == {1: batch_ids[1]}
    assert batch_ids[0] != batch_ids[1] != encode(docs_df, vocabulary, seed=1)[1]


def test_decode_skips_control_and_invalid_ids(spark, vocabulary):
    ids = [1, vocabulary.pieces[" a"], None, -5, 10**6, int(vocabulary.byte_ids[0xFF])]
    encoded_df = table(spark, [(ids,)], "ids array<int>")
    (row,) = encoded_df.select(decode_piece_ids(col("ids"), vocabulary)).collect()
    assert row[0] == "a\N{REPLACEMENT CHARACTER}"


@pytest.mark.parametrize("scoring", ["as loaded", "all tied", "near ties", "huge"])
def test_token_counts_match_sentencepiece_unigram_encoder(
    spark, vocabulary, load, scoring
):
    rng = random.Random(1)
    rescore = {
        "as loaded": lambda text, piece_id: float(vocabulary.scores[piece_id]),
        "all tied": lambda text, piece_id: -len(text),
        "near ties": lambda text, piece_id: -3.3 * len(text) + rng.uniform(-0.01, 0.01),
        "huge": lambda text, piece_id: -1e9 if text.isspace() else -piece_id,
    }[scoring]
    model = build_unigram_model(
        {text: rescore(text, piece_id) for text, piece_id in vocabulary.pieces.items()}
    )
    processor = SentencePieceProcessor(model_proto=model)
    scored_vocabulary = vocabulary if scoring == "as loaded" else load(model)
    assert count(spark, TEXTS, scored_vocabulary) == [
        len(processor.encode(text or "")) for text in TEXTS
    ]


def test_handles_empty_input_and_duplicates_and_requires_byte_fallback(
    spark, vocabulary, load
):
    assert encode(make_documents_df(spark, []), vocabulary) == {}
    assert count(spark, [], vocabulary) == []
    assert count(spark, [None, "the", "the"], vocabulary) == [0, 1, 1]
    with pytest.raises(ValueError, match="byte fallback"):
        load(build_unigram_model({"a": -1.0}, byte_fallback=False))


def test_preserves_columns_with_colliding_names(spark, vocabulary):
    extra_columns = dict.fromkeys(["_0", "_1", "result", "piece_ids"], lit("mine"))
    docs_df = make_documents_df(spark, ["the"]).withColumns(extra_columns)
    text_col = col("text")
    ids = sample_piece_ids(text_col, col("doc_id"), vocabulary, alpha=50)
    (row,) = docs_df.select("*", ids, token_count(text_col, vocabulary)).collect()
    assert row == (0, "the", *["mine"] * 4, [vocabulary.pieces[" the"]], 1)


@pytest.mark.parametrize("remembered", [0, 1000])
def test_token_counts_stay_aligned_with_rows_across_chunks(
    spark, vocabulary, monkeypatch, remembered
):
    monkeypatch.setattr("pricepanel.llm.token_counts._REMEMBERED_PIECES", remembered)
    repeats = lit([700_000, 1, 0, 1_200_000, 2])[col("id").cast("int")]
    docs_df = spark.range(5, numPartitions=1).select(
        repeat(lit(" the"), repeats).alias("text")
    )
    count_rows = docs_df.select(token_count(ltrim("text"), vocabulary)).collect()
    assert [n for (n,) in count_rows] == [700_000, 1, 0, 1_200_000, 2]


def test_trie_and_automaton_return_same_matches_in_order(load):
    overlapping_pieces = dict.fromkeys(
        ["a", "aa", "aaa", " é", "é", "éa", "語", "語語", "😀a"], -1.0
    )
    for vocabulary in (
        load(build_unigram_model(overlapping_pieces)),
        Vocabulary.load(),
    ):
        automaton = PieceMatcher(vocabulary)
        trie = TrieMatcher(vocabulary)
        for text in ["", "aaaa éa語語語😀aa\0a", *filter(None, TEXTS)]:
            for expected, actual in zip(automaton.matches(text), trie.matches(text)):
                assert actual.tolist() == expected.tolist()
