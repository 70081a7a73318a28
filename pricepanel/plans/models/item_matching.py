"""Fuzzy matching of the partner's free-text items to catalogue products.

A match requires one word of the product name, with at most one typo, and scores higher for each
matching attribute: strength, form, pack size and manufacturer. To avoid pairwise comparison, both
sides pair each word with a signature (blocking key) for every subset of their attributes. The
catalogue keeps the best product per word and signature, and an equi-join finds each item's best
score. A name shared by a million products therefore costs no more than a unique one.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    left,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from pricepanel.functions.labels import lower_and_strip_accents
from pricepanel.operators.lookups import all_not_null, join_lookup, disable_broadcast
from pricepanel.plans.models.holdout import is_holdout
from pricepanel.sources.inputs import Source, scan_tables
from pricepanel.sources.staging import stage_result

NAME_SCORE = 0.5
MISSPELLED_NAME_SCORE = 0.42
DETAIL_SCORES = {"strength": 0.2, "form": 0.1, "pack": 0.1, "maker": 0.1}
# A name-only match meets the threshold only if the spelling is exact.
MIN_MATCH_SCORE = 0.5

DOSAGE_FORM_ABBREVIATIONS = {
    "cap": "capsula",
    "crm": "crema",
    "iny": "inyectable",
    "jbe": "jarabe",
    "ovu": "ovulo",
    "tab": "tableta",
}

_WORD_PATTERN = r"\p{L}{3,}"
_STRENGTH_PATTERN = r"\d+([.,]\d+)?\s*(mg|mcg|ml|ui|g|%)(\s*/\s*\d*\s*(ml|g))?"
_PACK_SIZE_PATTERN = r"\bx\s*0*(\d+)"


def partner_item_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a catalogue product for each partner item, to extend the manually maintained links.

    ``match_score`` ranges from 0.5 for a name-only match to 1 when all attributes match, divided by
    the number of tied products. Existing links are only counted, never used for matching.
    """
    tables = scan_tables(spark, source, "partner_items", "partner_codes", "products")
    valid_items = tables["partner_items"].filter(
        all_not_null("partner_code", "partner_desc")
    )
    items = valid_items.groupBy("partner_code").agg(
        F.min("partner_desc").alias("partner_desc")
    )
    catalogue = stage_result(_tokenize_catalogue(tables["products"]), "catalogue_words")

    product_signatures = disable_broadcast(
        _explode_signatures(catalogue)
        .groupBy("word", "signature")
        .agg(
            F.min(struct("place", "product_id")).alias("best"),
            count("*").alias("rivals"),
        )
    )
    item_signatures = _explode_signatures(_match_item_words(items, catalogue))
    score = col("name_score") / (col("best.place") + 1) + col("detail_score")
    candidates = join_lookup(
        item_signatures, product_signatures, ["word", "signature"], "inner"
    ).select(
        "partner_code",
        "best.product_id",
        "rivals",
        score.cast("decimal(5,4)").alias("score"),
    )
    best_match = F.min(struct(-col("score"), "rivals", "product_id"))
    matches = (
        candidates.filter(col("score") >= MIN_MATCH_SCORE)
        .groupBy("partner_code")
        .agg(
            best_match["product_id"].alias("matched_product_id"),
            (F.max("score").cast("double") / best_match["rivals"]).alias("match_score"),
        )
    )

    product_ids = tables["products"].select("product_id")
    links = join_lookup(
        tables["partner_codes"].distinct(), product_ids, ["product_id"], "left_semi"
    )
    items_with_counts = items.join(
        links.groupBy("partner_code").count(), "partner_code", "left"
    )
    return items_with_counts.join(
        disable_broadcast(matches), "partner_code", "left"
    ).select(
        "partner_code",
        "partner_desc",
        is_holdout("partner_code").alias("held_out"),
        zeroifnull("count").alias("known_links"),
        "matched_product_id",
        "match_score",
    )


def _extract_words(text_col: Column | str) -> Column:
    return regexp_extract_all(lower_and_strip_accents(text_col), lit(_WORD_PATTERN), 0)


def _extract_strength(text_col: str) -> Column:
    raw_strength = regexp_extract(
        lower_and_strip_accents(text_col), _STRENGTH_PATTERN, 0
    )
    return nullif(translate(regexp_replace(raw_strength, r"\s", ""), ",", "."), lit(""))


def _tokenize_catalogue(products: DataFrame) -> DataFrame:
    """Return one row per product name ``word``, with its position and the product's attributes."""
    name = coalesce("product_name", "active_ingredient")
    return products.select(
        "product_id",
        _extract_strength("strength").alias("strength"),
        get(_extract_words("dosage_form"), 0).alias("form"),
        col("units_per_pack").cast("string").alias("pack"),
        try_element_at(_extract_words("laboratory"), lit(-1)).alias("maker"),
        posexplode(_extract_words(name)).alias("place", "word"),
    )


def _match_item_words(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per item and fuzzy-matched catalogue ``word``, with the item's attributes."""
    exploded_words = posexplode(_extract_words("partner_desc")).alias("at", "written")
    item_words = stage_result(
        items.select("partner_code", exploded_words), "item_words"
    )

    attribute_terms = catalogue.unpivot(
        [], ["form", "maker"], "detail", "written"
    ).distinct()
    normalized_words = item_words.replace(DOSAGE_FORM_ABBREVIATIONS, subset=["written"])
    first_mention_aggs = [
        min_by("written", when(col("detail") == name, col("at"))).alias(name)
        for name in ("form", "maker")
    ]
    grouped_mentions = join_lookup(
        normalized_words, attribute_terms, ["written"], "inner"
    ).groupBy("partner_code")
    first_mentions = disable_broadcast(grouped_mentions.agg(*first_mention_aggs))
    item_attributes = items.join(first_mentions, "partner_code", "left").select(
        "partner_code",
        _extract_strength("partner_desc").alias("strength"),
        "form",
        nullif(
            regexp_extract(lower("partner_desc"), _PACK_SIZE_PATTERN, 1), lit("")
        ).alias("pack"),
        "maker",
    )
    similar_words = disable_broadcast(_find_similar_words(item_words, catalogue))
    matched_words = join_lookup(item_words, similar_words, ["written"], "inner")
    return join_lookup(
        matched_words, disable_broadcast(item_attributes), ["partner_code"], "inner"
    )


def _find_similar_words(item_words: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Pair item words (``written``) with catalogue words that differ by at most one typo.

    Uses symmetric delete matching: words match if equal after deleting up to one letter from each.
    """

    def generate_delete_variants(rows: DataFrame, column: str) -> DataFrame:
        word, length = col(column), F.length(column)
        variant_hashes = transform(
            sequence(lit(1), length + 1),
            lambda pos: xxhash64(
                concat(left(word, pos - 1), right(word, length - pos))
            ),
        )
        vocabulary = rows.select(column).distinct()
        return vocabulary.select(
            column, explode(array_distinct(variant_hashes)).alias("variant")
        )

    catalogue_variants = disable_broadcast(generate_delete_variants(catalogue, "word"))
    pairs = generate_delete_variants(item_words, "written").join(
        catalogue_variants, "variant"
    )
    is_exact_match = col("written") == col("word")
    name_score = when(is_exact_match, NAME_SCORE).otherwise(MISSPELLED_NAME_SCORE)
    return pairs.select("written", "word", name_score.alias("name_score")).distinct()


def _explode_signatures(rows: DataFrame) -> DataFrame:
    """Explode each row into one ``signature`` and score per subset of its non-null attributes."""
    subsets = [
        subset
        for size in range(len(DETAIL_SCORES) + 1)
        for subset in combinations(DETAIL_SCORES, size)
    ]
    signatures = [
        struct(
            concat(lit("|"), *[concat(lit(f" {name}="), name) for name in subset]),
            lit(float(sum(DETAIL_SCORES[name] for name in subset))),
        )
        for subset in subsets
    ]
    exploded = rows.select(
        "*", inline(array(*signatures)).alias("signature", "detail_score")
    )
    return exploded.filter(all_not_null("signature"))
