"""Tests for parsing stored pages. The sample pages are regular enough to cross-check with regexes."""

import random
import re
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
import pytest

from forecourt.operators.matching import find_best_match
from forecourt.plans import collection
from forecourt.sources import markup, pages
from forecourt.sources.stored import UpsertTable
from forecourt.streaming.jobs import stream_advert_car_codes
from tests import brute_force
from tests.odd_rows import advert_html, day, overview_html, page, spec_sheet_html
from tests.support import (
    load,
    get_query_plan,
    collect_sorted_tuples,
    watching_actions,
    write_table,
)

LINK_PREFIX = "/new_cars/newcars_overview.php?CarCode="


@pytest.mark.parametrize(
    "html, expected",
    [
        (f"<TR class='x row_bg1'><td><A HREF={LINK_PREFIX}12&amp;y=3>", "12"),
        (
            f'<!-- {advert_html(1)} --><script>"{advert_html(2)}"</script>{advert_html(3)}',
            "3",
        ),
        (
            f'<tr class="row_bg1"><a href="/other">x</a><a href="{LINK_PREFIX}1">y</a></tr>{advert_html(2)}',
            "2",
        ),
        (
            f'<table><tr class="row_bg1"><td>no link<tr class="row_bg1"><td><a href="{LINK_PREFIX}1">',
            None,
        ),
        (f'<tr class="row_bg1"><a name="top"></a></tr>{advert_html(2)}', None),
        (advert_html(1).replace("row_bg1", "row_bg10"), None),
        (advert_html(4).replace("=4", "&#61;4") + "<![broken", "4"),
        (advert_html(5) + "<![ ]>", "5"),
        ("", None),
    ],
)
def test_car_code(html, expected):
    assert markup.car_code(html) == expected


def test_regex_and_parser_extract_same_car_codes(table):
    # Generate a mix of well-formed and malformed HTML.
    rng = random.Random(3)
    row_attrs = [
        'class="row_bg1"',
        "CLASS='a row_bg1 b'",
        'class="row_bg10"',
        'data-class="row_bg1"',
        'id="x"',
    ] * 6
    row_attrs += [
        "class=row_bg1",
        'class="row_bg1" class="b"',
        'class="row&#95;bg1"',
        'class="a\trow_bg1"',
    ]
    link_attrs = [
        f'href="{LINK_PREFIX}{{}}&amp;x=1"',
        f"id='a' HREF='{LINK_PREFIX}x{LINK_PREFIX}{{}}'",
        'href="/other"',
        'name="top"',
    ] * 6
    link_attrs += [
        f'data-href="{LINK_PREFIX}{{}}"',
        'href=""',
        "href",
        f"href={LINK_PREFIX}{{}}",
        'title=" href=" id="b"',
    ]

    def make_row() -> str:
        links = (
            f"<a {rng.choice(link_attrs).format(rng.randrange(99))}>x</a>"
            for _ in range(rng.randrange(3))
        )
        return f"<tr {rng.choice(row_attrs)}><td>{''.join(links)}{rng.choice(['</tr>'] * 9 + ['', '<table>'])}"

    htmls = [
        "<table>" + "".join(make_row() for _ in range(rng.randrange(5)))
        for _ in range(3000)
    ]
    fetches = table("listing_id long, html string", *enumerate(htmls)).selectExpr(
        "*", "0 fetched_at", "0 page_id"
    )
    assert [
        row[-1] for row in collect_sorted_tuples(pages.extract_car_codes(fetches))
    ] == list(map(markup.car_code, htmls))


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_large_page_tables_are_scanned_once_and_never_shuffled(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr("forecourt.workspace.SMALL_INPUT_BYTES", 0)
    plans = []
    with watching_actions(spark, lambda df: plans.append(get_query_plan(df))):
        collection.resume_emission_collection(spark, data_dir)
        assert "".join(plans).count("advert_pages.parquet") == 1
        stream_advert_car_codes(spark, data_dir)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and not re.search("html|tags", "".join(shuffle_inputs))


def test_adverts_are_enriched_from_pages_then_from_saved_lookups(spark, tmp_path):
    advert = {
        "title": "BMW X1 Sport",
        "model": "x1",
        "reg_date": "1-mar-2020",
        "fuel_type": "",
    }
    write_table(
        tmp_path,
        "listings",
        [{**advert, "listing_id": 1, "power": 0, "curb_weight": 1500}],
    )
    write_table(
        tmp_path,
        "unpriced_listings",
        [{**advert, "listing_id": 2, "model": "x9", "omv": 5}],
    )
    write_table(tmp_path, "make_names", [{"make_no": 1, "make_name": "BMW"}])
    specs = {
        "Power": "100.5kW",
        "Kerb Weight": "9 kg",
        "Engine Capacity": "1,598 cc",
        "Fuel Type": "Petrol",
    }
    price_html = (
        '<div class="yearList" id="year_2020"><div class="monthList" id="month_2"><div class="brandList">'
        '<input value="B.M.W."><input id="modelValue0" value="X1--1499"><input id="averageOmv0" value="S$31,200">'
    )
    fetch_by_table = {
        "advert_pages": page(1, day(1), advert_html(5), listing_id=1),
        "overview_pages": page(1, day(1), overview_html(Sport="s"), car_code="5"),
        "spec_pages": page(
            1,
            day(1),
            spec_sheet_html({**specs, "CO2 Emission": "152 g/km"}),
            spec_link="s",
        ),
        "price_pages": page(1, day(1), price_html),
    }
    for with_pages in (True, False):
        for name, fetch in fetch_by_table.items():
            write_table(tmp_path, name, [fetch] * 2 * with_pages)
        assert collect_sorted_tuples(
            collection.enrich_adverts_from_pages(
                spark, str(tmp_path), output_dir=f"{tmp_path}/out"
            )
        ) == [
            ("test", 2, None, None, None, None, 5, None, 0),
            ("train", 1, 1500, 100.5, 1598, "petrol", 31200, 152, 5),
        ]


def test_spec_entries_without_end_tags():
    html = (
        "<table id=submodel_spec><tr><td>Power<td><b>90</b> kW&nbsp;"
        "<tr><td>alone<tr><td>A<td>1<tr><td>A<td></table>"
    )
    assert markup.spec_entries(html) == {"Power": "90kW", "A": ""}


def _to_record_set(pdf: pd.DataFrame) -> set[tuple]:
    assert not pdf.duplicated().any()
    return set(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


def _get_latest_pages(data_dir: str, table_name: str, key: str) -> dict:
    """Return the latest HTML for each key, with comments removed and tag case and quotes normalised."""
    pages = (
        load(data_dir, table_name)
        .dropna(subset="html")
        .sort_values(["fetched_at", "page_id"])
    )
    html = pages.html.str.replace(r"(?s)<!--.*?-->", "", regex=True).str.replace(
        r"='([^']*)'", r'="\1"', regex=True
    )
    return dict(
        zip(
            pages[key],
            html.str.replace(r"</?[A-Z]+", lambda tag: tag[0].lower(), regex=True),
        )
    )


def _find_tag_contents(tag: str, html: str) -> list[str]:
    return re.findall(rf"(?s)<{tag}\b[^>]*>(.*?)</{tag}>", html)


def _parse_car_code(html: str) -> str | None:
    for row in re.findall(r'(?s)<tr class="[^"]*\brow_bg1\b[^"]*">(.*?)</tr>', html):
        anchor = re.search(r"<a [^>]*>", row)
        if not anchor or "href" not in anchor[0]:
            return None
        if match := re.search(re.escape(LINK_PREFIX) + r"(\d+)", anchor[0]):
            return match[1]
    return None


def _parse_variants(html: str) -> dict[str, str]:
    rows = [row for row in _find_tag_contents("tr", html) if "alternateName" in row]
    links = [
        re.search(r'<a href="([^"]+)">Specs</a>', _find_tag_contents("td", row)[-1])
        for row in rows
    ]
    return {
        unescape(_find_tag_contents("span", row)[0]).strip(): unescape(link[1])
        for row, link in zip(rows, links)
        if link
    }


def _parse_spec_entries(html: str) -> dict[str, str]:
    table_html = "".join(re.findall(r'(?s)id="submodel_spec">(.*?)</table>', html)[:1])
    rows = [
        cells
        for cells in (
            _find_tag_contents("td", row)
            for row in _find_tag_contents("tr", table_html)
        )
        if len(cells) == 2
    ]
    return dict(
        [
            "".join(
                unescape(fragment).strip() for fragment in re.split("<[^>]*>", cell)
            )
            for cell in row
        ]
        for row in rows
    )


def _resolve_page_chains(data_dir: str):
    """Yield each advert's key, outcome, car code, variants, best (score, variant) and spec entries."""
    advert_pages, overview_pages, spec_pages = (
        _get_latest_pages(data_dir, *source)
        for source in (
            ("advert_pages", "listing_id"),
            ("overview_pages", "car_code"),
            ("spec_pages", "spec_link"),
        )
    )
    for advert in brute_force.load_adverts(data_dir).itertuples():
        code = _parse_car_code(advert_pages.get(advert.listing_id, ""))
        variants = _parse_variants(overview_pages.get(code, ""))
        scored_variants = [
            (SequenceMatcher(None, name, advert.title, autojunk=False).ratio(), name)
            for name in (variants if advert.title is not None else ())
        ]
        best_match = max(scored_variants, default=(None, None))
        link = variants.get(best_match[1])
        page_missing = (
            advert.listing_id not in advert_pages
            or (code and code not in overview_pages)
            or (link and link not in spec_pages)
        )
        outcome = "failed" if page_missing else "found" if link else "unknown"
        entries = _parse_spec_entries(spec_pages[link]) if outcome == "found" else None
        yield (
            advert.split,
            advert.listing_id,
        ), outcome, code, variants, best_match, entries


def test_advert_car_codes(run, data_dir):
    fetches = load(data_dir, "advert_pages").sort_values(["fetched_at", "page_id"])
    page_ids = fetches.dropna(subset="html").groupby("listing_id").page_id.last()
    codes = {
        key: _parse_car_code(html)
        for key, html in _get_latest_pages(
            data_dir, "advert_pages", "listing_id"
        ).items()
    }
    expected = {
        (key, page_ids[key], "found" if code else "unknown", code)
        for key, code in codes.items()
    }
    expected |= {
        (key, None, "failed", None) for key in fetches.listing_id if key not in codes
    }
    assert _to_record_set(run(collection.advert_car_codes)) == expected


def test_overview_variant_links(run, data_dir):
    pages = _get_latest_pages(data_dir, "overview_pages", "car_code")
    expected = {
        (code, *variant)
        for code, html in pages.items()
        for variant in _parse_variants(html).items()
    }
    assert _to_record_set(run(collection.overview_variant_links)) == expected


def test_spec_sheet_entries(run, data_dir):
    pages = _get_latest_pages(data_dir, "spec_pages", "spec_link")
    expected = {
        (link, *entry)
        for link, html in pages.items()
        for entry in _parse_spec_entries(html).items()
    }
    assert _to_record_set(run(collection.spec_sheet_entries)) == expected


def test_match_title_to_variant(run, data_dir):
    expected = {
        (*key, len(variants), name, variants.get(name), score)
        for key, _, _, variants, (score, name), _ in _resolve_page_chains(data_dir)
    }
    assert _to_record_set(run(collection.match_title_to_variant)) == expected


def test_collect_listing_specs(run, data_dir, tmp_path):
    expected, entries_by_key = set(), {}
    for key, outcome, code, _, (_, name), entries in _resolve_page_chains(data_dir):
        values = [
            (entries or {}).get(entry, "") for entry in collection.KEY_SPECS.values()
        ]
        values = [
            None if value.lower() in ("", "unknown") else value for value in values
        ]
        expected.add(
            (
                *key,
                outcome,
                code,
                name,
                None if entries is None else len(entries),
                *values,
            )
        )
        entries_by_key[key] = entries
    assert (
        _to_record_set(run(collection.collect_listing_specs, output_dir=str(tmp_path)))
        == expected
    )
    saved = pd.read_parquet(tmp_path / "specs" / "split=test").dropna(subset="entries")
    assert len(saved) and all(
        dict(row.entries) == entries_by_key["test", row.listing_id]
        for row in saved.itertuples()
    )


def test_resume_emission_collection(run, data_dir):
    saved = (
        load(data_dir, "listing_emissions")
        .dropna()
        .sort_values("row_no")
        .groupby("listing_id")
        .emission_text.first()
    )
    expected = set()
    for key, outcome, _, _, _, entries in _resolve_page_chains(data_dir):
        emission_text = (entries or {}).get("CO2 Emission") or (entries or {}).get(
            "CO2 Emission (LTA)"
        )
        new_result = (outcome, "UNKNOWN" if outcome == "unknown" else emission_text)
        expected.add(
            (*key, *(("kept", saved[key[1]]) if key[1] in saved else new_result))
        )
    assert _to_record_set(run(collection.resume_emission_collection)) == expected


def test_interrupted_emission_collection_preserves_committed_batches(
    spark, tmp_path, monkeypatch
):
    write_table(
        tmp_path,
        "listings",
        [{"listing_id": listing_id, "title": "Alto"} for listing_id in range(30)],
    )
    write_table(tmp_path, "unpriced_listings", [])
    write_table(
        tmp_path,
        "listing_emissions",
        [{"row_no": 1, "listing_id": 0, "emission_text": "UNKNOWN"}],
    )
    write_table(
        tmp_path,
        "advert_pages",
        [
            page(listing_id, day(1), advert_html(5), listing_id=listing_id)
            for listing_id in range(29)
        ],
    )
    write_table(
        tmp_path,
        "overview_pages",
        [page(1, day(1), overview_html(Alto="s"), car_code="5")],
    )
    input_dir = write_table(
        tmp_path,
        "spec_pages",
        [page(1, day(1), spec_sheet_html({"CO2 Emission": "old"}), spec_link="s")],
    )
    original_upsert, commits = UpsertTable.upsert, []

    def crash_on_second_batch(table, df):
        if len(commits) == 2:
            raise ConnectionError("made up for the test")
        commits.append(original_upsert(table, df))

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(UpsertTable, "upsert", crash_on_second_batch)
        collection.resume_emission_collection(
            spark, input_dir, output_dir=f"{input_dir}/out"
        )

    write_table(
        tmp_path,
        "spec_pages",
        [
            page(
                2, day(2), spec_sheet_html({"CO2 Emission (LTA)": "new"}), spec_link="s"
            )
        ],
        "later",
    )
    first, *others, last = collect_sorted_tuples(
        collection.resume_emission_collection(
            spark, input_dir, output_dir=f"{input_dir}/out"
        )
    )
    assert (first, last) == (
        ("train", 0, "kept", "UNKNOWN"),
        ("train", 29, "failed", None),
    )
    assert len(others) == 28 and {row[2:] for row in others} == {
        ("kept", "old"),
        ("found", "new"),
    }


def _parse_price_entries(html: str):
    for year in html.split('id="year_')[1:]:
        for month in year.split('id="month_')[1:]:
            for brand in month.split('class="brandList"')[1:]:
                make = re.search(r'value="([^"]*)"', brand)[1]
                models = re.findall(r'id="modelValue\d*" value="([^"]*)"', brand)
                for pair in zip(
                    models, re.findall(r'value="([^"]*)" id="averageOmv', brand)
                ):
                    yield *(
                        int(block.partition('"')[0]) for block in (year, month)
                    ), *map(unescape, (make, *pair))


def test_build_market_value_table(run, data_dir):
    pages = _get_latest_pages(data_dir, "price_pages", "url")
    expected = {
        (url, entry_no, *entry)
        for url, html in pages.items()
        for entry_no, entry in enumerate(_parse_price_entries(html), 1)
    }
    assert (
        _to_record_set(run(collection.build_market_value_table).loc[:, "url":"omv"])
        == expected
    )


def test_saved_market_value_table_is_reused_when_pages_are_missing(spark, tmp_path):
    input_tags = (
        '<input value="B.M.W."><input id="modelValue0" value="X1--1499--A">'
        '<input id="averageOmv0" value="S$31,200">'
    )
    html = (
        '<div class="yearList" id="year_x"><div class="monthList" id="month_2">'
        f'<div class="brandList">{input_tags}'
    )
    input_dir = write_table(
        tmp_path,
        "price_pages",
        [page(1, day(1), html + '<input id="modelValue1" value="surplus">')],
    )
    initial_rows = collect_sorted_tuples(
        collection.build_market_value_table(
            spark, input_dir, output_dir=f"{input_dir}/out"
        )
    )
    assert [row[1:4] + row[7:] for row in initial_rows] == [
        (1, None, 2, "bmw", "x1", "1499--A", 31200)
    ]
    assert (
        collect_sorted_tuples(
            collection.build_market_value_table(
                spark, f"{input_dir}/absent", output_dir=f"{input_dir}/out"
            )
        )
        == initial_rows
    )


@pytest.mark.parametrize("scorer", ["matching_blocks", "levenshtein"])
def test_find_best_match_breaks_ties_by_greatest_candidate(table, scorer):
    df = table(
        "text string, names array<string>",
        ("abcd", ["abcx", "abcy", "z"]),
        ("", [""]),
        (None, ["a"]),
        ("a", []),
    )
    actual = [
        row[0] and tuple(row[0])
        for row in df.select(find_best_match("text", "names", scorer)).collect()
    ]
    assert actual == [(0.75, "abcy"), (1.0, ""), None, None]
