"""Parse stored web pages into DataFrames.

Each fetch is parsed in the scan stage, so only the extracted fields are shuffled. The latest successful fetch
is then selected with an aggregation that combines on the map side, which prevents frequently fetched pages
from causing data skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import named
from forecourt.functions.text import filter_html_tags
from forecourt.operators.batches import map_values
from forecourt.operators.lookups import latest_per_key
from forecourt.sources.markup import (
    CAR_CODE_LINK,
    car_code,
    price_entries,
    spec_entries,
    variant_links,
)

# Columns that order the fetches of a page from oldest to newest.
FETCH_ORDER = ("fetched_at", "page_id")

_PRICE_ENTRIES_SCHEMA = "array<struct<reg_year: int, reg_month: int, make: string, model: string, omv: string>>"

# Well-formed ("tidy") markup closes every link and row, has no other nesting, and uses plain, quoted attribute values.
_ATTRIBUTE_VALUE_PATTERN = r"""(?:[ -~&&[^"'<>&]]++|&amp;)*+(?<!=)"""
_ATTRIBUTES_PATTERN = rf"""(?: ++[a-z-]++=(?:"{_ATTRIBUTE_VALUE_PATTERN}"|'{_ATTRIBUTE_VALUE_PATTERN}'))*+ *+>"""
_LINK_PATTERN = f"<a{_ATTRIBUTES_PATTERN}</a>"
_WELL_FORMED_PATTERN = rf"(?i)\A(?:<tr{_ATTRIBUTES_PATTERN}(?:{_LINK_PATTERN})*+</tr>|{_LINK_PATTERN}|<table{_ATTRIBUTES_PATTERN}|</table>)*+\z"
_DUPLICATE_ATTRIBUTE_PATTERN = r"(?i) (class|href)=[^>]* \1="
# In well-formed markup, match the first highlighted row whose first link has a car code, is missing or has no href.
_HREF_PREFIX_PATTERN = """(?i:<a[^>]* href=)["']"""
_CAR_CODE_ROW_PATTERN = (
    """(?i:<tr[^>]* class=)["'](?:[^"']* )?row_bg1[ "'][^>]*+>"""
    f"""(?:{_HREF_PREFIX_PATTERN}[^"']*?{CAR_CODE_LINK.pattern}|(?!{_HREF_PREFIX_PATTERN}))"""
)


def _parse_latest_pages(
    pages_df: DataFrame, key: str, parse_fn: Callable, output_col: str, return_type: str
) -> DataFrame:
    fetched_df = pages_df.filter("html IS NOT NULL")
    parsed_df = fetched_df.select(
        key, *FETCH_ORDER, map_values(parse_fn, return_type, "html").alias(output_col)
    )
    return latest_per_key(parsed_df, [key], FETCH_ORDER).select(key, output_col)


def _parse_optional_car_code(html: str | None) -> str | None:
    return None if html is None else car_code(html)


def extract_car_codes(advert_pages_df: DataFrame) -> DataFrame:
    """Return the ``succeeded`` flag and linked ``car_code`` for every fetch of an advert page.

    This is by far the largest page table, so irrelevant markup is stripped and the code is extracted with regexes
    in the JVM. Only pages that are not well-formed have their tags sent to the Python HTML parser.
    """
    tags = F.col("tags")
    fallback_code = map_values(
        _parse_optional_car_code, "string", F.when(~F.col("tidy"), tags)
    )
    code = F.when(
        F.col("tidy"),
        F.nullif(F.regexp_extract(tags, _CAR_CODE_ROW_PATTERN, 1), F.lit("")),
    ).otherwise(fallback_code)
    return (
        advert_pages_df.select(
            "listing_id",
            *FETCH_ORDER,
            filter_html_tags("html", ("table", "tr", "a")).alias("tags"),
        )
        .withColumn(
            "tidy",
            tags.rlike(_WELL_FORMED_PATTERN)
            & ~tags.rlike(_DUPLICATE_ATTRIBUTE_PATTERN),
        )
        .select(
            "listing_id",
            *FETCH_ORDER,
            tags.isNotNull().alias("succeeded"),
            code.alias("car_code"),
        )
    )


def car_codes(advert_pages_df: DataFrame) -> DataFrame:
    """Return the latest successfully fetched page and its car code for each advert.

    ``outcome`` is found, unknown (the page has no code) or failed (no fetch succeeded).
    """
    fetches_df = extract_car_codes(advert_pages_df)
    latest_df = latest_per_key(fetches_df, ["listing_id"], ["succeeded", *FETCH_ORDER])
    outcome_expr = "CASE WHEN NOT succeeded THEN 'failed' WHEN car_code IS NULL THEN 'unknown' ELSE 'found' END"
    return latest_df.select(
        "listing_id",
        *named(page_id="IF(succeeded, page_id, NULL)", outcome=outcome_expr),
        "car_code",
    )


def catalogue(overview_pages_df: DataFrame) -> DataFrame:
    """Parse the latest page per ``car_code`` into ``variants``, a map from variant name to spec-sheet link."""
    return _parse_latest_pages(
        overview_pages_df, "car_code", variant_links, "variants", "map<string, string>"
    )


def spec_sheets(spec_pages_df: DataFrame) -> DataFrame:
    """Parse the latest page per ``spec_link`` into ``entries``, a map from specification name to its text."""
    return _parse_latest_pages(
        spec_pages_df, "spec_link", spec_entries, "entries", "map<string, string>"
    )


def parse_price_lists(price_pages_df: DataFrame) -> DataFrame:
    """Explode the latest fetch of each price-list page into raw entries, with a 1-based ``entry_no``."""
    parsed_df = _parse_latest_pages(
        price_pages_df, "url", price_entries, "entries", _PRICE_ENTRIES_SCHEMA
    )
    entries_df = parsed_df.selectExpr("url", "posexplode(entries) AS (position, entry)")
    return entries_df.selectExpr("url", "position + 1 AS entry_no", "entry.*")
