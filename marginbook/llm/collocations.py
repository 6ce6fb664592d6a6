"""Find the top collocations per language using best-first branch and bound.

A phrase with count ``a`` is scored by the minimum Dice coefficient ``2a / (l + r)`` over its splits,
where ``l`` and ``r`` are the prefix and suffix counts. Any extension of the phrase occurs at most
``a`` times, has the same prefix, and has a suffix at least as frequent as the extension itself. So
``2a / (l + a)`` is an upper bound on the score of the phrase and of any phrase that starts with it.

Unigrams and bigrams cannot be pruned, so all of them are counted. Each later pass over the corpus
expands only the most promising part of the frontier. A language is finished when every bound on its
frontier is below its k-th best finalized score, so all ties for that rank are also known.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from marginbook.llm.phrases import (
    AFTER,
    BEFORE,
    count_extensions,
    count_words_and_pairs,
    screen,
)
from marginbook.llm.rows import column
from marginbook.operators.joins import lookup_join
from marginbook.operators.ranking import top_rows_per_group
from marginbook.sources.scratch import interim_tables, materialize, releasing_shuffles

logger = logging.getLogger(__name__)

UNDETERMINED_LANG = "und"
MAX_SCORE = 1_000_000
SCORE_BANDS = 1_000
# The beam starts at this many stems per requested phrase and widens by this factor on each pass.
BEAM_GROWTH_FACTOR = 8
PHRASE_KEYS = ["lang", "phrase"]
EXACT_DECIMAL_TYPE = "decimal(28,0)"


def mine_collocations(
    documents: DataFrame,
    limit: int = 2_000,
    min_count: int = 30,
    max_words: int = 4,
    absorbing_percent: int = 80,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Return the top ``limit`` phrases per language with 2 to ``max_words`` words and at least ``min_count`` occurrences.

    The output columns are ``lang``, the 1-based ``rank``, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` at its lowest-scoring split (the earliest on a tie), the language's word count
    ``n``, and ``score``: the Dice coefficient in millionths, floored using exact arithmetic. Ties
    are broken by descending count, then by byte order. A phrase is excluded if a longer qualifying
    phrase covers at least ``absorbing_percent`` of its occurrences. Overlapping occurrences all count.

    A null language maps to ``UNDETERMINED_LANG``, and a null or empty text has no words. Long texts
    are not truncated, rows are not deduplicated, and other columns are not read. A language with no
    frequent phrase produces no rows, and an empty input returns an empty DataFrame.
    """
    if limit < 1 or min_count < 1 or max_words < 2:
        raise ValueError(
            "limit and min_count must be at least 1, and max_words at least 2"
        )
    spark = documents.sparkSession
    lang = coalesce(column(lang_column).cast("string"), lit(UNDETERMINED_LANG))
    texts = documents.select(
        lang.alias("lang"), column(text_column).cast("string").alias("text")
    )

    with interim_tables(spark) as store, releasing_shuffles(spark):
        counts = store(count_words_and_pairs(texts, min_count))
        bigrams = counts.filter("length = 2").select(
            *PHRASE_KEYS, lit(AFTER).alias("side")
        )
        expanded_stems, beam_width = bigrams.limit(0), limit * BEAM_GROWTH_FACTOR
        with screen(bigrams) as bigram_filter:
            while True:
                phrases = store(
                    _evaluate_candidates(
                        counts, expanded_stems, max_words, absorbing_percent
                    )
                )
                top_phrases = store(_select_top_phrases(phrases, limit))
                stems = store(
                    _select_beam(
                        _build_frontier(phrases, top_phrases, limit), beam_width
                    )
                )
                if not (stem_count := stems.count()):
                    break
                logger.info("growing %d stems", stem_count)
                with screen(stems) as stem_filter:
                    extensions = count_extensions(
                        texts, stem_filter, bigram_filter, max_words, min_count
                    )
                    counts = counts.union(
                        store(
                            extensions.join(
                                counts.filter("length > 2"), PHRASE_KEYS, "left_anti"
                            )
                        )
                    )
                expanded_stems, beam_width = (
                    expanded_stems.union(stems),
                    min(beam_width, stem_count) * BEAM_GROWTH_FACTOR,
                )

        ranked = lookup_join(
            top_phrases,
            counts.filter("length = 0").selectExpr("lang", "count AS n"),
            ["lang"],
        )
        rank = col("position").cast("long").alias("rank")
        return materialize(
            ranked.select("lang", rank, "phrase", "a", "l", "r", "n", "score")
        )


def _dice_score(count_column: str, left_count: Column, right_count: Column) -> Column:
    return call_function(
        "div",
        col(count_column).cast(EXACT_DECIMAL_TYPE) * (2 * MAX_SCORE),
        left_count.cast(EXACT_DECIMAL_TYPE) + right_count,
    )


def _slice_words(phrase_column: str, count: Column | int) -> Column:
    """Return the first ``count`` words of a phrase, or the last ``-count`` if it is negative."""
    return call_function("substring_index", col(phrase_column), lit(" "), lit(count))


def _score_phrases(counts: DataFrame) -> DataFrame:
    """Compute the ``score`` and upper ``bound`` of every counted phrase of two or more words.

    A prefix or suffix that has not been counted yet defaults to its minimum possible count, which
    overestimates the score. ``lacking`` then holds the stem to expand to get the missing count.
    """
    split_index = col("cut")
    length = col("length")
    phrase_count = col("a")
    splits = counts.filter(length >= 2).withColumnRenamed("count", "a")
    splits = splits.withColumn("cut", explode(sequence(lit(1), length - 1)))
    for part_column, count_column, num_words in (
        ("first", "l", split_index),
        ("rest", "r", split_index - length),
    ):
        part_counts = counts.select(
            "lang", col("phrase").alias(part_column), col("count").alias(count_column)
        )
        splits = lookup_join(
            splits.withColumn(part_column, _slice_words("phrase", num_words)),
            part_counts,
            ["lang", part_column],
        )
    left_count = coalesce("l", phrase_count)
    right_count = coalesce("r", phrase_count)
    pending_stem = when(isnull("l"), _slice_words("first", split_index - 1)).when(
        isnull("r"), _slice_words("rest", length - split_index - 1)
    )
    scored = splits.groupBy(*PHRASE_KEYS, "length", "a").agg(
        F.min(
            struct(
                _dice_score("a", left_count, right_count).alias("score"),
                "cut",
                "l",
                "r",
            )
        ).alias("weakest"),
        F.min(_dice_score("a", left_count, phrase_count)).alias("bound"),
        F.max(pending_stem).alias("lacking"),
    )
    return scored.select("*", "weakest.*").drop("weakest", "cut")


def _evaluate_candidates(
    counts: DataFrame, expanded_stems: DataFrame, max_words: int, absorbing_percent: int
) -> DataFrame:
    """Score each phrase, flagging whether a longer one subsumes it (``absorbed``) and which sides can still expand.

    Any longer phrase containing it also contains one of its one-word extensions, so only those are compared.
    """
    length = col("length")
    subphrase = explode(
        array(_slice_words("phrase", length - 1), _slice_words("phrase", 1 - length))
    )
    extension_counts = counts.filter(length > 2).select(
        "lang", subphrase.alias("phrase"), "count"
    )
    extension_stats = (
        extension_counts.unionByName(expanded_stems, allowMissingColumns=True)
        .groupBy(PHRASE_KEYS)
        .agg(
            F.max("count").alias("held"),
            bool_or(col("side") == AFTER).alias("grown_after"),
            bool_or(col("side") == BEFORE).alias("grown_before"),
        )
    )
    phrases = (
        _score_phrases(counts).join(extension_stats, PHRASE_KEYS, "left").fillna(False)
    )
    is_subsumed = (
        col("held").cast(EXACT_DECIMAL_TYPE) * 100
        >= col("a").cast(EXACT_DECIMAL_TYPE) * absorbing_percent
    )
    flags = {
        "absorbed": coalesce(is_subsumed, lit(False)),
        "open_after": (length < max_words) & ~col("grown_after"),
        "open_before": (length < max_words) & ~col("grown_before"),
    }
    return phrases.withColumns(flags).drop("held", "grown_after", "grown_before")


def _select_top_phrases(phrases: DataFrame, limit: int) -> DataFrame:
    """Return the top phrases per language among those that have an exact score and cannot be subsumed."""
    finalized = phrases.filter(
        "lacking IS NULL AND NOT (absorbed OR open_after OR open_before)"
    )
    return top_rows_per_group(
        finalized, ["lang"], [desc("score"), desc("a"), "phrase"], limit
    )


def _build_frontier(
    phrases: DataFrame, top_phrases: DataFrame, limit: int
) -> DataFrame:
    """Return the stems whose expansion could change the top phrases, with their best possible score as ``stake``.

    Prefixes are expanded to the right to find longer phrases. Candidates for the top ranks are also
    expanded to the left to check whether they are subsumed, and have their missing parts counted.
    """

    def build_stem(
        phrase_column: str, side: int, priority_column: str, condition: Column
    ) -> Column:
        fields = col(phrase_column).alias("phrase"), lit(side).alias("side")
        return struct(*fields, when(condition, col(priority_column)).alias("stake"))

    is_candidate = ~col("absorbed")
    stems = array(
        build_stem("phrase", AFTER, "bound", col("open_after")),
        build_stem("phrase", BEFORE, "score", is_candidate & col("open_before")),
        build_stem(
            "lacking", AFTER, "score", is_candidate & col("lacking").isNotNull()
        ),
    )
    thresholds = top_phrases.filter(col("position") == limit).selectExpr(
        "lang", "score AS bar"
    )
    scored_stems = lookup_join(phrases, thresholds, ["lang"]).select(
        "lang", "bar", inline(stems)
    )
    return (
        scored_stems.filter("stake >= coalesce(bar, 0)")
        .groupBy(*PHRASE_KEYS, "side")
        .agg(F.max("stake").alias("stake"))
    )


def _select_beam(frontier: DataFrame, beam_width: int) -> DataFrame:
    """Select at least ``beam_width`` stems per language, where available, by descending ``stake``.

    Whole score bands are selected to avoid sorting a language's entire frontier in a single task.
    """
    banded = frontier.withColumn("band", floor(col("stake") * SCORE_BANDS / MAX_SCORE))
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    ) - col("count")
    top_bands = (
        banded.groupBy("lang", "band")
        .count()
        .withColumn("ahead", preceding_count)
        .filter(col("ahead") < beam_width)
    )
    return lookup_join(banded, top_bands, ["lang", "band"], "left_semi").select(
        *PHRASE_KEYS, "side"
    )
