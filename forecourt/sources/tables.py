"""Input table schemas, and readers that validate the required columns.

A data directory stores each table as ``<name>.parquet`` or ``<name>.csv``, either a file or a directory of files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from forecourt.functions.sql import finite_or_default, quoted
from forecourt.operators.reshape import tagged_union
from forecourt.sources.csv_files import read_csv
from forecourt.sources.files import exists
from forecourt.validation import require_columns

# Listing schema, in source column order.
LISTING_COLUMNS = {
    "listing_id": "bigint",
    "title": "string",
    "make": "string",
    "model": "string",
    "description": "string",
    "manufactured": "double",
    "original_reg_date": "string",
    "reg_date": "string",
    "type_of_vehicle": "string",
    "category": "string",
    "transmission": "string",
    "curb_weight": "double",
    "power": "double",
    "fuel_type": "string",
    "engine_cap": "double",
    "no_of_owners": "double",
    "depreciation": "double",
    "coe": "double",
    "road_tax": "double",
    "dereg_value": "double",
    "mileage": "double",
    "omv": "double",
    "arf": "double",
    "opc_scheme": "string",
    "lifespan": "string",
    "eco_category": "string",
    "features": "string",
    "accessories": "string",
    "indicative_price": "double",
    "price": "double",
}
KEY = "listing_id"
LABEL = "price"
# Exclude the site's indicative price from the features because it would leak the label.
NUMERIC_FEATURES = tuple(
    name
    for name, dtype in LISTING_COLUMNS.items()
    if dtype == "double" and name not in (LABEL, "indicative_price")
)


def _page_columns(**extra_columns: str) -> dict[str, str]:
    return {
        "page_id": "bigint",
        **extra_columns,
        "url": "string",
        "fetched_at": "timestamp",
        "html": "string",
    }


TABLE_SCHEMAS = {
    "listings": LISTING_COLUMNS,
    "unpriced_listings": {
        name: dtype for name, dtype in LISTING_COLUMNS.items() if name != LABEL
    },
    "listing_records": {
        "record_id": "bigint",
        "file_name": "string",
        "exported_at": "timestamp",
        "csv_text": "string",
    },
    "make_names": {"make_no": "bigint", "make_name": "string"},
    "market_values": dict.fromkeys(
        ("reg_year", "reg_month", "make", "model", "omv"), "string"
    ),
    "listing_specs": {
        "row_no": "bigint",
        "listing_id": "bigint",
        "power": "double",
        "fuel_type": "string",
        "engine_capacity": "double",
        "kerb_weight": "double",
    },
    "listing_emissions": {
        "row_no": "bigint",
        "listing_id": "bigint",
        "emission_text": "string",
    },
    "advert_pages": _page_columns(listing_id="bigint"),
    "overview_pages": _page_columns(car_code="string"),
    "spec_pages": _page_columns(spec_link="string"),
    "price_pages": _page_columns(),
}


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def nullify_non_finite(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (default: all), replacing NaN and infinities so that missing values are always null."""
    double_columns = {
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    }
    return df.selectExpr(
        *(
            (
                f"{finite_or_default(name, None)} AS {quoted(name)}"
                if name in double_columns
                else quoted(name)
            )
            for name in columns or df.columns
        )
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` of a table (default: all columns in its schema), raising if any are missing."""
    path = f"{data_dir}/{name}"
    if exists(spark, f"{path}.parquet"):
        df = spark.read.parquet(f"{path}.parquet")
    elif exists(spark, f"{path}.csv"):
        df = read_csv(spark, f"{path}.csv", to_schema_ddl(TABLE_SCHEMAS[name]))
    else:
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor {name}.csv"
        )
    columns = columns or tuple(TABLE_SCHEMAS[name])
    require_columns(df, columns, name)
    return nullify_non_finite(df, *columns)


def read_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the labelled listings."""
    return read_table(spark, data_dir, "listings", *columns)


def read_adverts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the key and ``columns`` of the labelled (``train`` split) and unpriced (``test`` split) listings."""
    columns = (KEY, *columns) if columns else tuple(LISTING_COLUMNS)
    unpriced_df = read_table(
        spark,
        data_dir,
        "unpriced_listings",
        *(name for name in columns if name != LABEL),
    )
    return tagged_union(
        {"train": read_listings(spark, data_dir, *columns), "test": unpriced_df},
        "split",
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the existing and newly arriving files of a Parquet table, using its declared schema."""
    reader = spark.readStream.schema(to_schema_ddl(TABLE_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a plain path to a single file, but accepts a glob matching a file or a directory.
    return nullify_non_finite(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))
