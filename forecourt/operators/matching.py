"""Text matching operators: dictionary lookup, substring joins and fuzzy matching."""

from collections.abc import Sequence
from difflib import SequenceMatcher

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import ColumnOrName, quoted
from forecourt.functions.text import WORD_BOUNDARY, find_leftmost_term
from forecourt.operators.batches import map_values
from forecourt.operators.lookups import KEY_COUNT_COL, demand, join_lookup
from forecourt.validation import require_choice
from forecourt.workspace import materialize

# Dictionaries with up to this many terms are compiled into a single regex; larger ones are matched with a join.
MAX_PATTERN_TERMS = 5_000
SCORERS = ("matching_blocks", "levenshtein")


def find_terms(
    df: DataFrame,
    text: str,
    dictionary_df: DataFrame,
    output_column: str,
    max_pattern_terms: int = MAX_PATTERN_TERMS,
) -> DataFrame:
    """Add ``output_column`` with the leftmost dictionary ``term`` found in ``text`` between word boundaries.

    Ties at the same position are broken by the lowest ``priority`` value.
    """
    dictionary_df = dictionary_df.filter("term != ''")
    terms = dictionary_df.orderBy("priority").limit(max_pattern_terms + 1).collect()
    if len(terms) <= max_pattern_terms:
        return df.withColumn(
            output_column,
            find_leftmost_term(text, list(dict.fromkeys(row.term for row in terms))),
        )

    max_term_tokens = dictionary_df.agg(
        F.max(F.size(F.split("term", WORD_BOUNDARY)))
    ).first()[0]
    tokens = F.regexp_extract_all(
        text, F.lit(f"(?s){WORD_BOUNDARY}.+?{WORD_BOUNDARY}"), 0
    )
    ngrams_df = (
        df.groupBy(text)
        .agg(demand())
        .withColumn("pieces", tokens)
        .selectExpr("*", "posexplode(pieces) AS (start, piece)")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_term_tokens}, size(pieces) - start))) AS taken",
        )
        .withColumn("term", F.expr("array_join(slice(pieces, start + 1, taken), '')"))
    )
    leftmost_term = F.expr("min_by(term, struct(start, priority))").alias(output_column)
    matches_df = (
        ngrams_df.join(dictionary_df, "term")
        .groupBy(text, KEY_COUNT_COL)
        .agg(leftmost_term)
    )
    return join_lookup(df, materialize(matches_df, "terms"), [text])


def join_on_substring(
    terms_df: DataFrame,
    term_column: str,
    names_df: DataFrame,
    name_column: str,
    key: str,
) -> DataFrame:
    """Join each row of ``names_df`` to the distinct terms that share its ``key`` and occur in ``name_column``.

    Comparing every term with every name for a key would be quadratic in the size of the largest group. Instead,
    each name is exploded into substrings of the same lengths as that key's terms, which allows an equi-join.
    """
    terms_df = terms_df.select(key, term_column).dropna().distinct()
    term_lengths_df = terms_df.groupBy(key).agg(
        F.collect_set(F.length(term_column)).alias("_lengths")
    )
    text = quoted(name_column)
    substrings_expr = f"transform(sequence(1, length({text}) - _length + 1), start -> substring({text}, start, _length))"
    return (
        join_lookup(names_df, term_lengths_df, [key])
        .selectExpr(*map(quoted, names_df.columns), "explode(_lengths) AS _length")
        .filter(f"_length <= length({text})")
        .selectExpr(
            *map(quoted, names_df.columns),
            f"explode(array_distinct({substrings_expr})) AS {quoted(term_column)}",
        )
        .join(terms_df, [key, term_column], "left_semi")
    )


def _best_match_by_blocks(
    text: str | None, candidates: Sequence[str] | None
) -> tuple[float, str] | None:
    if text is None or not candidates:
        return None
    matcher = SequenceMatcher(b=text, autojunk=False)
    upper_bounds = []
    for candidate in candidates:
        matcher.set_seq1(candidate)
        upper_bounds.append((matcher.quick_ratio(), candidate))
    best_match = (-1.0, "")
    for upper_bound, candidate in sorted(upper_bounds, reverse=True):
        if upper_bound < best_match[0]:
            break
        matcher.set_seq1(candidate)
        best_match = max(best_match, (matcher.ratio(), candidate))
    return best_match


def find_best_match(
    text: ColumnOrName, candidates: ColumnOrName, scorer: str = "matching_blocks"
) -> Column:
    """Return a (``score``, ``candidate``) struct for the best match to ``text`` in the ``candidates`` array.

    Ties go to the candidate that sorts last. ``matching_blocks`` uses Ratcliff-Obershelp similarity, the
    fraction of characters in common substrings. ``levenshtein`` uses 1 minus the edit distance divided by the
    length of the longer string; it avoids a Python UDF but ranks candidates differently.
    """
    require_choice("scorer", scorer, SCORERS)
    if scorer == "matching_blocks":
        return map_values(
            _best_match_by_blocks,
            "struct<score: double, candidate: string>",
            text,
            candidates,
        )

    def score_candidate(candidate: Column) -> Column:
        max_length = F.greatest(F.length(text), F.length(candidate), F.lit(1))
        score = 1 - F.levenshtein(text, candidate) / max_length
        return F.struct(score.alias("score"), candidate.alias("candidate"))

    return F.when(
        F.isnotnull(text), F.array_max(F.transform(candidates, score_candidate))
    )
