"""Odd rows that are added to the sample tables. All are made up for the tests, the broken ones on purpose."""

import math
from datetime import UTC, datetime

from forecourt.sources.tables import LISTING_COLUMNS, NUMERIC_FEATURES

DEFAULT_ADVERT = {
    "title": "Kestrano Avelune 1.6A",
    "make": "kestrano",
    "model": "avelune",
    "manufactured": 2018.0,
    "reg_date": "08-mar-2018",
    "type_of_vehicle": "suv",
    "category": "parf car",
    "transmission": "auto",
    "curb_weight": 1400.0,
    "power": 90.0,
    "engine_cap": 1598.0,
    "no_of_owners": 2.0,
    "depreciation": 11000.0,
    "coe": 40000.0,
    "road_tax": 740.0,
    "dereg_value": 30000.0,
    "mileage": 80000.0,
    "omv": 21000.0,
    "arf": 21400.0,
    "price": 55000.0,
}


def day(day_of_month: int, hour: int = 12) -> datetime:
    return datetime(2024, 10, day_of_month, hour, tzinfo=UTC)


def record(record_id: int, exported_at: datetime, **fields) -> dict:
    """Build a raw listing record from ``DEFAULT_ADVERT``, with ``fields`` as raw CSV text overrides."""
    csv_text = ",".join(
        str({**DEFAULT_ADVERT, **fields}.get(name, "")) for name in LISTING_COLUMNS
    )
    return {
        "record_id": record_id,
        "file_name": "odd.csv",
        "exported_at": exported_at,
        "csv_text": csv_text,
    }


def page(page_id: int, fetched_at: datetime, html: str | None, **fields) -> dict:
    return {
        "page_id": page_id,
        "url": "https://odd.example.test/",
        "fetched_at": fetched_at,
        "html": html,
        **fields,
    }


def advert_html(car_code: int) -> str:
    link = f'<a href="/new_cars/newcars_overview.php?CarCode={car_code}">x</a>'
    return f'<table><tr class="row_bg1"><td>{link}</td></tr></table>'


def overview_html(**links: str) -> str:
    name_template = '<td><a itemprop="additionalType"><span itemprop="alternateName">{}</span></a></td>'
    return "".join(
        f'<tr>{name_template.format(variant)}<td><a href="{link}">Specs</a></td></tr>'
        for variant, link in links.items()
    )


def spec_sheet_html(entries: dict[str, str]) -> str:
    rows = "".join(
        f"<tr><td>{name}</td><td>{value}</td></tr>" for name, value in entries.items()
    )
    return f'<table id="submodel_spec">{rows}</table>'


_ADVERTS = [
    {},
    {"price": 20000.0, **dict.fromkeys(NUMERIC_FEATURES, math.nan)},
    {"price": 9000.0, "no_of_owners": 3.0},
    {
        **DEFAULT_ADVERT,
        "title": "\u00a0IXO+Z Kestrano",
        "model": "",
        "omv": None,
        "category": " ,Parf Car\t,parf car",
    },
    {
        **DEFAULT_ADVERT,
        "title": " \t",
        "model": "a(v.+",
        "omv": None,
        "type_of_vehicle": "",
        "reg_date": "29-FEB-2016",
    },
    {
        **DEFAULT_ADVERT,
        "model": None,
        "omv": None,
        "arf": None,
        "reg_date": "31-feb-2020",
        "manufactured": None,
    },
    {
        **DEFAULT_ADVERT,
        "description": ' "a",\\"b\r\nc\\',
        "features": "v16 and 4 cylinders",
        "reg_date": "1-dec-2025",
    },
    {
        **DEFAULT_ADVERT,
        "curb_weight": 440.0,
        "power": 1.0,
        "engine_cap": -0.0,
        "coe": 160000.0,
        "price": 0.0,
    },
    *[{**DEFAULT_ADVERT, "mileage": None}] * 7,
    *[DEFAULT_ADVERT] * 7,
]

EDGE_CASE_ROWS = {
    "listings": [
        {**advert, "listing_id": listing_id}
        for listing_id, advert in enumerate(_ADVERTS, 1)
    ],
    # Reuse the IDs of the labelled adverts above, since listing_id is only unique within a table.
    "unpriced_listings": [
        {**advert, "listing_id": listing_id, "transmission": "cvt"}
        for listing_id, advert in enumerate(_ADVERTS[8::-1], 1)
    ],
    "listing_records": [
        record(-1, day(3), listing_id=1, description='"two\r\nlines, ""quoted"" \\"'),
        *[record(-2, day(3), listing_id="001", price=50000)] * 2,
        record(-3, day(4), listing_id=2, title='"open'),
        record(-4, day(4), listing_id=2, title='"closed"early'),
        record(-5, day(4), listing_id=2, power="1e3"),
        record(-6, day(4), listing_id=" 2"),
        record(-7, day(4), listing_id=2, reg_date=""),
        record(-8, day(4), listing_id='"3"', title='""', model="a(b", mileage='"-0.5"'),
    ],
    "make_names": [{"make_no": -1, "make_name": ""}],
    "market_values": [
        {},
        {
            "reg_year": " 2018",
            "reg_month": "03",
            "make": "KESTRANO",
            "model": "--",
            "omv": "S$S$1,0,0",
        },
        {
            "reg_year": "2018",
            "make": "M.ERCEDES BENZ",
            "model": "X1--1499--A",
            "omv": "1" * 19,
        },
    ],
    "listing_specs": [
        {
            "row_no": -2,
            "listing_id": 1,
            "power": math.nan,
            "fuel_type": "Unknown",
            "kerb_weight": 1.0,
        },
        {"row_no": -1, "listing_id": 1, "power": 70.0, "fuel_type": "petrol"},
    ],
    "listing_emissions": [
        {"row_no": -3, "listing_id": 1},
        {"row_no": -2, "listing_id": 1, "emission_text": "120 g/km"},
        {"row_no": -1, "listing_id": 2, "emission_text": "99.5\u00a0g/km"},
    ],
    "advert_pages": [
        *[page(-1, day(31, 23), None, listing_id=3)] * 2,
        *(
            page(-listing_id, day(5), advert_html(7), listing_id=listing_id)
            for listing_id in (7, 8, 9)
        ),
    ],
    "overview_pages": [
        page(-1, day(5), overview_html(Avelune="odd-1", Avelunf="odd-2"), car_code="7")
    ],
    "spec_pages": [
        page(
            -1,
            day(5),
            spec_sheet_html({"CO2 Emission": "", "Power": "UNKNOWN"}),
            spec_link="odd-1",
        )
    ],
    "price_pages": [page(-1, day(5), "")],
}
