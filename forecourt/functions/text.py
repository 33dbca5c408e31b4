"""Column functions for cleaning and parsing free text."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.sql import ColumnOrName, as_column

SPACE = r"\p{IsWhite_Space}"
# Java lookbehind only steps by whole code points if the pattern itself contains a supplementary character.
WORD = r"[\p{L}\p{N}_" + "\N{DESERET CAPITAL LETTER LONG I}]"
WORD_BOUNDARY = rf"(?:(?<!{WORD})(?={WORD})|(?<={WORD})(?!{WORD}))"
# Matches printable ASCII with no leading, trailing or repeated spaces and no space before a comma.
_NORMALIZED_SPACING_PATTERN = r"\A[!-~]++(?: (?!,)[!-~]++)*+\z"


def _escape_regex(text: str) -> str:
    return "".join(
        f"\\x{{{ord(char):x}}}" if not char.isalnum() else char for char in text
    )


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def blank_to_null(text: ColumnOrName, *placeholders: str) -> Column:
    """Replace empty strings and case-insensitive matches of ``placeholders`` (given in lowercase) with null."""
    return F.when(~F.lower(text).isin("", *placeholders), as_column(text))


def clean_name(text: ColumnOrName) -> Column:
    """Lowercase and strip, then replace all but a-z, digits and spaces with ``_``. Null becomes an empty string."""
    return F.regexp_replace(
        strip(F.lower(F.coalesce(text, F.lit("")))), "[^a-z0-9 ]", "_"
    )


def remove(text: ColumnOrName, substring: str) -> Column:
    return F.replace(text, F.lit(substring), F.lit(""))


def composite_key(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Concatenate two columns with ``_``, returning null if either is null."""
    return F.concat(first, F.lit("_"), second)


def parse_digits(text: ColumnOrName, max_digits: int = 18) -> Column:
    """Parse ``text`` as an integer if it consists only of 1 to ``max_digits`` digits, else return null."""
    digits = F.regexp_extract(text, rf"\A[0-9]{{1,{max_digits}}}\z", 0)
    return F.nullif(digits, F.lit("")).cast("int" if max_digits <= 9 else "bigint")


def extract_leading_number(text: ColumnOrName) -> Column:
    """Extract the leading decimal number, ignoring commas, from text such as ``1,598 cc``."""
    return F.regexp_substr(remove(text, ","), F.lit(r"\A[0-9]++(?:\.[0-9]++)?")).cast(
        "double"
    )


def split_tags(text: ColumnOrName) -> Column:
    """Split comma-separated text into distinct, stripped, lowercase tags. Null becomes an empty array."""
    lowercased = F.lower(text)
    # Spark recompiles a split pattern for every row unless it is a single character.
    fast_split = F.split(F.replace(lowercased, F.lit(", "), F.lit(",")), ",")
    regex_split = F.split(strip(lowercased), f"{SPACE}*+,{SPACE}*+")
    tags = F.when(
        F.rlike(text, F.lit(_NORMALIZED_SPACING_PATTERN)), fast_split
    ).otherwise(regex_split)
    return F.coalesce(F.array_distinct(tags), F.array().cast("array<string>"))


def extract_first_word(text: ColumnOrName) -> Column:
    return F.regexp_substr(text, F.lit(rf"[^{SPACE}]+"))


def find_leftmost_term(text: ColumnOrName, terms: Sequence[str]) -> Column:
    """Return the leftmost whole-word match among ``terms``. Ties go to the term listed first."""
    # Group terms by first character so the regex engine can skip most alternatives at each position.
    suffixes_by_prefix = defaultdict(list)
    for term in filter(None, terms):
        suffixes_by_prefix[_escape_regex(term[0])].append(_escape_regex(term[1:]))
    alternatives = "|".join(
        f"{prefix}(?:{'|'.join(suffixes)})"
        for prefix, suffixes in suffixes_by_prefix.items()
    )
    return F.regexp_substr(
        text, F.lit(f"{WORD_BOUNDARY}(?:{alternatives}){WORD_BOUNDARY}")
    )


def map_keyword_to_value(
    text: ColumnOrName, mapping: Mapping[str, str | int]
) -> Column:
    """Return the value of the first keyword in ``mapping`` that is a substring of ``text``."""
    return F.coalesce(
        *(
            F.when(F.contains(text, F.lit(keyword)), value)
            for keyword, value in mapping.items()
        )
    )


def extract_quantity(text: ColumnOrName, unit: str) -> Column:
    """Extract the first digit sequence followed by optional whitespace and ``unit``."""
    pattern = rf"(?<![0-9])[0-9]++(?={SPACE}*+{_escape_regex(unit)})"
    return F.regexp_substr(text, F.lit(pattern)).cast("double")


def extract_number_from_phrase(text: ColumnOrName, phrase_pattern: str) -> Column:
    """Extract the number from the leftmost match of ``phrase_pattern`` with no adjacent word characters."""
    match = F.regexp_extract(text, rf"(?<!{WORD})(?:{phrase_pattern})(?!{WORD})", 0)
    return F.get(F.regexp_extract_all(match, F.lit("[0-9]+"), 0), 0).cast("double")


def filter_html_tags(html: ColumnOrName, tag_names: Sequence[str]) -> Column:
    """Keep only the start and end tags for ``tag_names``, ignoring those inside comments, scripts and styles."""
    comment = r"<!--.*?(?:-->|\z)"
    script = r"<(?<raw>script|style)(?=[\s/>]).*?(?:</\k<raw>|\z)"
    rest_of_tag = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
    target_tag = rf"</?(?:{'|'.join(tag_names)})(?=[\s/>]){rest_of_tag}"
    pattern = f"(?is)(?=<)(?:({target_tag})|{comment}|{script}|<[a-z]{rest_of_tag})"
    return F.array_join(F.regexp_extract_all(html, F.lit(pattern), 1), "")


def coalesce_map_values(map_col: ColumnOrName, keys: Sequence[str]) -> Column:
    """Return the first non-empty map value among ``keys``, falling back to the last key's value even if empty."""
    *preferred, fallback = (F.try_element_at(map_col, F.lit(key)) for key in keys)
    return F.coalesce(*(F.nullif(value, F.lit("")) for value in preferred), fallback)
