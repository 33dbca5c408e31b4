"""Streaming job definitions.

Each job stores its output table and checkpoint in its own subdirectory of ``output_dir`` and returns the table's
current rows. Rerun it with the same directory to ingest the files that have arrived since. Statistics and
models are fitted on the first run only, so all rows are transformed consistently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.adverts.collected import (
    SPEC_AND_SOURCE_COLUMNS,
    fit_spec_fallbacks,
    init_spec_imputation,
    build_spec_lookup,
)
from forecourt.adverts.price_models import build_price_learner
from forecourt.adverts.rules import MODEL_KEYS, SPEC_COLUMNS
from forecourt.functions.dates import to_utc_date
from forecourt.functions.sql import named
from forecourt.operators.impute import Imputer
from forecourt.operators.scale import Scaler
from forecourt.plans.common import resolve_output_dir
from forecourt.plans.pricing import quoted_prices
from forecourt.sources.pages import FETCH_ORDER, extract_car_codes
from forecourt.sources.records import (
    RECORD_ORDER,
    good_adverts,
    parse_records,
    rejected_records,
)
from forecourt.sources.stored import UpsertTable
from forecourt.sources.tables import (
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    read_listings,
    read_table,
    stream_table,
)
from forecourt.steps import Chain, Step, fit_chain, load_or_fit
from forecourt.streaming.sinks import (
    append_stream,
    read_current_rows,
    for_each_batch,
    upsert_stream,
)
from forecourt.workspace import cached, materialize, session_setting

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_listing_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest valid record for each listing. CSV records and corrections may arrive out of order.

    Records that fail validation are quarantined in the ``rejected`` table.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/current_adverts"
    listings_table = UpsertTable(spark, f"{job_dir}/table", [KEY], RECORD_ORDER)
    rejected_table = UpsertTable(spark, f"{job_dir}/rejected", ["record_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_records(batch_df)) as parsed_df:
            listings_table.upsert(good_adverts(parsed_df), batch_id)
            rejected_table.upsert(rejected_records(parsed_df), batch_id)

    stream_df = stream_table(spark, data_dir, "listing_records")
    for_each_batch(stream_df, job_dir, upsert_batch, every)
    current_df = read_current_rows(
        listings_table, good_adverts(parse_records(stream_df))
    )
    return current_df.select(KEY, "record_id", "exported_at", "title", "mileage", LABEL)


def stream_advert_car_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest catalogue code for each listing. A late-arriving page never overwrites a newer one."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/car_codes"
    codes_table = UpsertTable(spark, f"{job_dir}/table", [KEY], FETCH_ORDER)

    def extract_codes(pages_df: DataFrame) -> DataFrame:
        return extract_car_codes(pages_df).select(
            KEY, "page_id", "fetched_at", "car_code"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        codes_table.upsert(extract_codes(batch_df), batch_id)

    stream_df = stream_table(spark, data_dir, "advert_pages").filter("html IS NOT NULL")
    for_each_batch(stream_df, job_dir, upsert_batch, every)
    return read_current_rows(codes_table, extract_codes(stream_df))


def stream_daily_fetch_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count page fetches and failures per UTC day.

    There is no watermark, because a fetch must be counted however late it arrives. The deduplication state holds
    one ID per fetch, so it is stored on disk in RocksDB.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/daily_fetches"
    pages_df = stream_table(spark, data_dir, "advert_pages")
    fetches_df = pages_df.select(
        "page_id",
        to_utc_date("fetched_at").alias("fetch_day"),
        F.isnull("html").alias("failed"),
    )
    agg_exprs = named(
        fetches="count(*)", failures="count_if(failed)", failure_rate="avg(int(failed))"
    )
    daily_df = (
        fetches_df.dropDuplicates(["page_id"]).groupBy("fetch_day").agg(*agg_exprs)
    )
    with session_setting(
        spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER
    ):
        return upsert_stream(
            daily_df,
            job_dir,
            UpsertTable(spark, f"{job_dir}/table", ["fetch_day"]),
            every,
        )


def stream_fill_new_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Impute the specifications of incoming listings from a saved lookup and the labelled listings' medians."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/repaired_adverts"

    def fit_imputer() -> Step:
        lookup = build_spec_lookup(read_table(spark, data_dir, "listing_specs"))
        listings_df = init_spec_imputation(
            read_listings(spark, data_dir, KEY, *MODEL_KEYS, *SPEC_COLUMNS)
        )
        return Chain(
            [
                lookup,
                fit_spec_fallbacks(
                    materialize(lookup.transform(listings_df), "looked-up")
                ),
            ]
        )

    imputer = load_or_fit(spark, f"{job_dir}/repair", fit_imputer)
    stream_df = init_spec_imputation(stream_table(spark, data_dir, "unpriced_listings"))
    return append_stream(
        imputer.transform(stream_df).select(KEY, *SPEC_AND_SOURCE_COLUMNS),
        job_dir,
        every,
    )


def stream_score_new_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Predict prices for incoming listings with a saved pipeline of median imputation, scaling and ridge regression."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/priced_adverts"

    def fit_model() -> Step:
        train_df = read_listings(spark, data_dir, KEY, *NUMERIC_FEATURES, LABEL).dropna(
            subset=[LABEL]
        )
        ridge = build_price_learner("ridge", NUMERIC_FEATURES)
        return fit_chain(
            [Imputer(NUMERIC_FEATURES, default=0.0), Scaler(NUMERIC_FEATURES), ridge],
            train_df,
        )

    model = load_or_fit(spark, f"{job_dir}/model", fit_model)
    scored_df = model.transform(stream_table(spark, data_dir, "unpriced_listings"))
    return append_stream(quoted_prices(scored_df, KEY), job_dir, every)
