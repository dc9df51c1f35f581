"""Text analyses: normalized place names and review vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.text import folded_text_udf, place_key_udf
from martlet.operators.ranking import top_k_with_ties

# A term is a maximal run of letters and combining marks.
TERM_PATTERN = r"[\p{L}\p{M}]+"


def city_name_normalization(customers: DataFrame) -> DataFrame:
    """Group city spellings that differ only in case, accents, Unicode form or spacing.

    The key is computed once per distinct spelling and joined back.
    """
    spellings = customers.select("customer_city").where(F.col("customer_city").isNotNull()).distinct()
    keys = spellings.select("customer_city", place_key_udf("customer_city").alias("city_key"))
    keyed = customers.join(keys, "customer_city", "left")
    return keyed.groupBy("customer_state", "city_key").agg(
        F.count_distinct("customer_city").cast("bigint").alias("spellings"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count_distinct("customer_unique_id").cast("bigint").alias("persons"),
    )


def review_text_terms(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Per star score, the ``k`` most frequent terms with the reviews that use them.

    Whole messages are folded (NFKC, lower case) once per distinct message and
    split into terms on the JVM.  ``occurrences`` counts every term position;
    ``reviews`` counts each review once per distinct term it contains.
    """
    msgs = reviews.distinct().where(
        F.col("review_comment_message").isNotNull() & (F.trim("review_comment_message") != "")
    ).select("review_score", "review_comment_message")
    texts = msgs.select("review_comment_message").distinct()
    folded = texts.select(
        "review_comment_message",
        F.regexp_extract_all(folded_text_udf("review_comment_message"), F.lit(TERM_PATTERN), 0).alias("_terms"),
    )
    # In sorted order a term's first place in a message is where it differs from the one before.
    tokens = msgs.join(folded, "review_comment_message").select("review_score", F.array_sort("_terms").alias("_terms"))
    marked = F.transform("_terms", lambda term, i: F.struct(
        term.alias("term"), (~term.eqNullSafe(F.get("_terms", i - 1))).cast("int").alias("is_first")))
    counts = tokens.select("review_score", F.inline(marked)).groupBy("review_score", "term").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"), F.sum("is_first").cast("bigint").alias("reviews"))
    ranked = top_k_with_ties(counts, ["review_score"], [F.col("occurrences").desc(), F.col("term").asc()],
                             k, dense=True)
    return ranked.select("review_score", "rank", "term", "occurrences", "reviews")
