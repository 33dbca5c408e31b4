"""Collocation mining: find phrases whose words occur together far more often than separately.

A phrase with count ``a`` is split in two at every word boundary. A split whose parts have counts ``l`` and ``r``
scores ``a / l * a / r``, scaled by one million. The phrase's score is the minimum over its splits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import named
from forecourt.llm.ngram_counts import NgramCounts, count_ngrams
from forecourt.llm.tables import eager_shuffle_cleanup, write_to_staging
from forecourt.operators.lookups import join_lookup
from forecourt.operators.ranks import positions
from forecourt.workspace import materialize_and_clean_up

SCORE_SCALE = 1_000_000


def score_phrases(counts: NgramCounts, subsumption_percent: int = 50) -> DataFrame:
    """Return each multi-word phrase with ``lang``, ``a``, ``l``, ``r``, ``score`` and the language's word count ``n``.

    Ties for the lowest score go to the first split. A phrase is dropped if a single longer phrase containing it
    accounts for at least ``subsumption_percent`` of its occurrences. Arithmetic is exact for counts up to 10^16.
    """
    ngrams_df = write_to_staging(counts.entries(), "ngrams")
    splits_df = ngrams_df.filter("size(path) > 2").selectExpr(
        "path AS whole", "count AS a", "explode(sequence(1, size(path) - 2)) AS cut"
    )
    parts_df = splits_df.selectExpr(
        "*",
        "posexplode(array(slice(whole, 1, cut + 1), concat(slice(whole, 1, 1), slice(whole, cut + 2, size(whole)))))"
        " AS (side, path)",
    )
    part_counts_df = write_to_staging(
        counts.look_up(parts_df, ["whole", "side"]), "parts"
    )

    split_counts_df = part_counts_df.groupBy("whole", "a", "cut").agg(
        *named(l="min_by(count, side)", r="max_by(count, side)")
    )
    a, l, r = (f"CAST({name} AS decimal(19, 0))" for name in "alr")
    min_split_sql = f"min(struct(({a} * {a} * {SCORE_SCALE}) DIV ({l} * {r}) AS score, cut, l, r)) AS weakest"
    # Counts never increase as a phrase grows, so checking prefixes and suffixes finds every subsumed phrase.
    subsumed_df = part_counts_df.filter(
        f"size(path) > 2 AND 100 * a >= {subsumption_percent} * count"
    ).selectExpr("path AS whole")
    phrases_df = (
        split_counts_df.groupBy("whole", "a")
        .agg(F.expr(min_split_sql))
        .join(subsumed_df.distinct(), "whole", "left_anti")
    )
    phrases_df = phrases_df.selectExpr(
        "substring(whole[0], 2) AS lang",
        "array_join(slice(whole, 2, size(whole)), ' ') AS phrase",
        *("a", "weakest.l", "weakest.r", "weakest.score"),
    )
    totals_df = ngrams_df.filter("size(path) = 1").selectExpr(
        "substring(path[0], 2) AS lang", "count AS n"
    )
    return join_lookup(
        write_to_staging(phrases_df, "phrases"),
        write_to_staging(totals_df, "word-totals"),
        ["lang"],
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
    top: int | None = None,
) -> DataFrame:
    """Rank each language's phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    ``rank`` is 1-based, ordered by ``score`` descending, ``a`` descending, then phrase in byte order. ``top`` limits
    the number of phrases per language. Text is never truncated, and duplicate rows are all counted. Null and empty
    texts are skipped, a null language becomes ``und``, other columns are ignored, and empty input produces no rows.
    """

    def rank_phrases() -> DataFrame:
        phrases_df = score_phrases(
            count_ngrams(docs, max_words, min_count), subsumption_percent
        )
        phrases_df = positions(
            phrases_df, [F.desc("score"), F.desc("a"), "phrase"], ["lang"]
        )
        phrases_df = (
            phrases_df if top is None else phrases_df.filter(F.col("position") < top)
        )
        return phrases_df.selectExpr(
            "lang", "position + 1 AS rank", "phrase", "a", "l", "r", "n", "score"
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        return materialize_and_clean_up(docs.sparkSession, rank_phrases, "collocations")
