"""Near-duplicate detection via a self-join on the Jaccard similarity of word n-grams.

Identical n-gram sets are deduplicated first. Chosen Path search then builds candidate groups, and
each group is verified exactly. Both steps return counts and spanning forests, so the pairs within
a group are never materialised.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit
from xxhash import xxh3_128_digest

from pricepanel.llm.batches import apply_per_text
from pricepanel.llm.chosen_path import (
    SimilaritySearchConfig,
    find_candidate_edges,
    minhash_sketch,
)
from pricepanel.llm.exact_links import VerificationConfig, verify_links
from pricepanel.llm.sieve import add_sparse_lookup_column, might_contain
from pricepanel.llm.text import ngram_hashes, unique_counts, word_hashes
from pricepanel.operators.components import connected_components
from pricepanel.operators.lookups import join_lookup, disable_broadcast
from pricepanel.sources.staging import stage_result, stage_with_cleanup


def jaccard_join(
    docs: DataFrame,
    search_config: SimilaritySearchConfig = SimilaritySearchConfig(),
    ngram: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    checking: VerificationConfig = VerificationConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return one row per integer id with its ``class_id`` and link count, ``n_links``.

    Two documents are linked if the similarity of their lower-cased word n-gram sets is at least
    the threshold. Every counted link is verified exactly; ``search_config`` controls recall. A
    class is a connected component, identified by its smallest id. Disabling ``count_links`` omits
    ``n_links``; the classes are the same, and large ones need far fewer comparisons.

    In scripts without spaces, each character is a word. A text with fewer than ``ngram`` words is
    a single n-gram. Null and blank texts have no links. Rows with a null id are dropped. Rows that
    share an id count as one document; if their texts differ, the one with the smallest n-gram
    digest is used. Other columns are ignored, and empty input returns no rows.
    """
    if ngram < 1:
        raise ValueError("ngram must be at least 1")
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    texts = texts.filter(col("id").isNotNull())
    ngram_fn = partial(ngram_set, ngram=ngram)

    def compute_classes() -> DataFrame:
        doc_digests, ngram_sets = _deduplicate_sets(texts, ngram)
        groups = connected_components(
            find_candidate_edges(ngram_sets, search_config), "id", "other"
        )
        members = _get_group_members(texts, ngram_sets, groups)
        verified = verify_links(
            members, ngram_fn, search_config.threshold, checking, count_links
        )
        return _expand_to_documents(
            doc_digests, ngram_sets, stage_result(verified, "checked")
        )

    classes = stage_with_cleanup(docs.sparkSession, "classes", compute_classes)
    result = classes.toDF(id_col, "class_id", "n_links")
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, classes: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Keep only the document with the smallest id in each ``jaccard_join`` class.

    Rows with a null id are retained, as are all rows that share a retained id.
    """
    duplicates = classes.filter(col(id_col) != col("class_id")).select(
        id_col, lit(True)
    )
    flagged, is_duplicate_col = add_sparse_lookup_column(
        docs, col(id_col).cast("long"), duplicates
    )
    return flagged.filter(col(is_duplicate_col).isNull()).drop(is_duplicate_col)


def ngram_set(text: str, ngram: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word n-grams."""
    words = word_hashes(text)
    return unique_counts(ngram_hashes(words, min(ngram, max(len(words), 1))))[0]


def _deduplicate_sets(texts: DataFrame, ngram: int) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``digest`` and the distinct non-empty sets, keyed by smallest id."""

    def fingerprint(text: str) -> tuple[bytes, int, bytes]:
        ngrams = ngram_set(text, ngram)
        return xxh3_128_digest(ngrams), len(ngrams), minhash_sketch(ngrams)

    signature = apply_per_text(
        fingerprint, "struct<digest: binary, size: int, sketch: binary>", texts.text
    )
    sketches = texts.select("id", signature.alias("set")).select("id", "set.*")
    staged = stage_result(sketches, "sketches")
    doc_digests = stage_result(
        staged.groupBy("id").agg(F.min("digest").alias("digest")), "documents"
    )
    counts = doc_digests.groupBy("digest").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    ngram_sets = (
        staged.filter("size > 0")
        .drop("id")
        .distinct()
        .join(disable_broadcast(counts), "digest")
    )
    return doc_digests, stage_result(ngram_sets, "sets")


def _get_group_members(
    texts: DataFrame, ngram_sets: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the n-gram sets that belong to a candidate group, with their ``group`` and text."""
    membership = groups.select(explode(array("node", "root")), "root").toDF(
        "id", "group"
    )
    members = membership.distinct().join(
        disable_broadcast(ngram_sets.drop("sketch")), "id"
    )
    members = stage_result(members, "candidates")
    candidate_texts = texts.dropna().filter(might_contain(members.select("id"), "id"))
    with_texts = join_lookup(
        candidate_texts, disable_broadcast(members), ["id"], "inner"
    )
    return stage_result(with_texts.distinct(), "texts")


def _expand_to_documents(
    doc_digests: DataFrame, ngram_sets: DataFrame, verified: DataFrame
) -> DataFrame:
    """Join each set's class and link count to its documents, adding the links between them."""
    roots = connected_components(verified, "id", "root").toDF("id", "root")
    link_counts = verified.groupBy("id").agg(F.sum("links").alias("links"))
    set_classes = ngram_sets.join(disable_broadcast(link_counts), "id", "left")
    set_classes = set_classes.join(disable_broadcast(roots), "id", "left").select(
        "digest",
        coalesce("root", "id").alias("root"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("links"),
    )
    return join_lookup(doc_digests, disable_broadcast(set_classes), ["digest"]).select(
        "id",
        coalesce("root", "id").alias("root"),
        coalesce("links", lit(0)).alias("links"),
    )
