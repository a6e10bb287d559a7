"""Group duplicate listings of the same article by fuzzy matching on product names.

Two listings in a category match if their names have the same words after normalising case, accents, punctuation and
repeated segments, or if they differ only by a typo in one word. A typo is one edit away from a word that is much
more frequent in the catalogue; this treats "lmap" as a typo of "lamp" but keeps "back" and "black" distinct. The
required frequency ratio is lower for more likely edit types and longer words. A word containing a digit, + or # is
never treated as a typo.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    log2,
    min_by,
    overlay,
    posexplode,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from marketlake.functions.money import decimals_as_doubles
from marketlake.functions.text import lower_case
from marketlake.operators.components import connected_components
from marketlake.operators.joins import lookup
from marketlake.workspace import materialize

PLAIN_WORD = r"^[\p{L}\p{M}]+\z"

# Minimum frequency ratio of the correct word to a typo that occurs once, by edit type.
# Short words need a higher ratio because they are often similar by chance.
TYPO_ODDS_AGAINST = {"swapped": 2, "dropped or added": 3, "replaced": 4}
SHORT_WORD_LETTERS = 4
ODDS_PER_MISSING_LETTER = 4

# Map accented Latin letters to their base letters using Unicode (NFD) decomposition.
_DECOMPOSED = {
    letter: unicodedata.normalize("NFD", letter)
    for letter in map(chr, range(0xE0, 0x250))
}
UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter, parts in _DECOMPOSED.items()
    if len(parts) > 1 and letter.islower()
}


def tokenize_name(name: Column) -> Column:
    """Normalise a name and split it into words, dropping duplicate pipe-delimited segments."""
    normalized = translate(
        lower_case(name),
        "".join(UNACCENTED_LETTERS),
        "".join(UNACCENTED_LETTERS.values()),
    )
    unaccented = regexp_replace(normalized, r"\p{InCombiningDiacriticalMarks}", "")
    cleaned = regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}+#|]+", " ")
    parts = array_distinct(transform(split(cleaned, r"\|"), lambda part: trim(part)))
    return array_remove(split(array_join(parts, " "), " "), "")


def group_into_articles(products: DataFrame) -> DataFrame:
    """Return each product with its article: the group's minimum product id, that product's name and the group size.

    Pairwise comparison is avoided by blocking: names one edit apart share a key once the differing letter is deleted.
    """
    listings = materialize(
        products.withColumn("words", tokenize_name(col("product_name"))), "listings"
    )
    by_name = listings.filter(size("words") > 0).groupBy("category", "words")
    names = materialize(
        by_name.agg(F.min("product_id").alias("node"), count("*").alias("listings")),
        "names",
    )
    components = names.join(connected_components(_typo_edges(names)), "node", "left")

    article_id = coalesce("root", "node", "product_id").alias("article_id")
    with_component = lookup(
        listings, components, ["category", "words"], "left", match_nulls=True
    )
    assignments = materialize(
        with_component.select("product_id", "product_name", article_id), "groups"
    )
    articles = assignments.groupBy("article_id").agg(
        min_by("product_name", "product_id").alias("article_name"),
        count("*").alias("listing_count"),
    )
    return lookup(assignments, articles, "article_id")


def commission_by_article(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the commission per article across all of its listings, including items of any status."""
    per_product = items.groupBy("product_id").agg(
        F.sum("commission_amount").alias("commission")
    )
    with_article = per_product.join(group_into_articles(products), "product_id")
    per_article = with_article.groupBy("article_id", "article_name", "listing_count")
    return decimals_as_doubles(
        per_article.agg(F.sum("commission").alias("total_commission"))
    )


def _typo_edges(names: DataFrame) -> DataFrame:
    """Link each name with a typo to its most likely correction: a name in its category matching on all other words."""
    word = col("word")
    letter_pos = col("letter")
    frequency = col("uses")
    correction = col("meant")
    word_hashes = transform("words", lambda token, position: xxhash64(position, token))
    name_hash = aggregate(
        word_hashes, xxhash64("category"), lambda acc, x: acc.bitwiseXOR(x)
    )
    context_hash = col("all_words").bitwiseXOR(xxhash64("position", word))
    tokens = (
        names.withColumn("all_words", name_hash)
        .select(
            "node",
            "listings",
            "all_words",
            posexplode("words").alias("position", "word"),
        )
        .filter(word.rlike(PLAIN_WORD))
    )
    vocabulary = materialize(
        tokens.groupBy("word").agg(F.sum("listings").alias("uses")), "vocabulary"
    )

    # Deleting at position length + 1 is a no-op, so the original word is also a variant.
    delete_positions = explode(sequence(lit(1), length(word) + 1))
    variants = lookup(tokens, vocabulary, "word").withColumn("letter", delete_positions)
    blocking_key = xxhash64(
        context_hash, overlay(word, lit(""), letter_pos, lit(1))
    ).alias("meeting")
    variants = materialize(
        variants.select(blocking_key, "node", "word", "uses"), "spellings"
    )
    block_aggs = F.max(struct(frequency, "node", word)).alias("meant"), F.min(
        frequency
    ).alias("fewest_uses")
    candidate_blocks = (
        variants.groupBy("meeting")
        .agg(*block_aggs)
        .filter(col("fewest_uses") < correction["uses"])
    )

    score = correction["uses"] / (
        frequency * (1 + log2(frequency)) * _typo_odds_against(word, correction["word"])
    )
    typos = lookup(variants, candidate_blocks, "meeting").filter(score >= 1)
    return typos.groupBy("node").agg(
        F.max(struct(score, correction["node"].alias("other")))["other"].alias("other")
    )


def _typo_odds_against(typo: Column, word: Column) -> Column:
    """Return the odds against ``typo`` being a misspelling of ``word``, or null unless they are one edit apart.

    Assumes the two are equal after deleting at most one letter from each.
    """

    def is_transposed_at(position: Column) -> Column:
        return overlay(word, reverse(substring(word, position, 2)), position) == typo

    odds = (
        when(length(typo) != length(word), TYPO_ODDS_AGAINST["dropped or added"])
        .when(levenshtein(typo, word, 1) == 1, TYPO_ODDS_AGAINST["replaced"])
        .when(
            exists(sequence(lit(1), length(word)), is_transposed_at),
            TYPO_ODDS_AGAINST["swapped"],
        )
    )
    return odds * F.pow(
        ODDS_PER_MISSING_LETTER, greatest(SHORT_WORD_LETTERS - length(word), lit(0))
    )
