"""Tests for vocabulary tables and the sparse vectors built from them."""

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression

from forecourt.operators import encode
from forecourt.operators.vocabulary import VocabularyEncoder
from forecourt.validation import InvalidArgument
from tests.support import counting_calls, get_query_plan, collect_sorted_tuples

TERMS_SCHEMA = "id int, terms array<string>"


def test_indexes_terms_in_code_point_order_and_handles_null_empty_and_unseen_terms(
    table,
):
    train_df = table(
        TERMS_SCHEMA,
        (1, ["b", "😀", "b", None]),
        (2, ["", "B", "￿", "b"]),
        (3, []),
        (4, None),
    )
    vocabulary = VocabularyEncoder("terms", ["id"]).fit(train_df)
    assert collect_sorted_tuples(vocabulary.table.select("position", "term")) == list(
        enumerate(["", "B", "b", "￿", "😀"])
    )
    df = train_df.union(
        table(TERMS_SCHEMA, (5, ["new", "B", "newer", "new"]))
    ).selectExpr("*", "7 AS positions", "8 AS term")
    encoded_df = vocabulary.transform(df)
    assert encoded_df.columns == ["id", "terms", "term", "positions", "unseen_terms"]
    expected = [
        (1, [2, 4], 0),
        (2, [0, 1, 2, 3], 0),
        (3, [], 0),
        (4, [], 0),
        (5, [1], 2),
    ]
    assert collect_sorted_tuples(encoded_df.drop("terms", "term")) == expected
    assert VocabularyEncoder("terms", ["id"], min_rows=2).fit(train_df).size == 1
    empty_vocabulary = VocabularyEncoder("terms", ["id"]).fit(table(TERMS_SCHEMA))
    assert empty_vocabulary.size == 0 and [
        row[2:] for row in collect_sorted_tuples(empty_vocabulary.transform(train_df))
    ][:2] == [([], 2), ([], 4)]


def test_vectors_are_built_without_python_udfs_and_work_with_mllib(table):
    df = table(
        f"{TERMS_SCHEMA}, label double",
        (1, ["a"], 1),
        (2, ["c", "b"], 110),
        (3, ["c"], 100),
        (4, [], 0),
    )
    vocabulary = VocabularyEncoder("terms", ["id"]).fit(df)
    encoded_df = vocabulary.transform(df).withColumn("features", vocabulary.vector())
    assert "Python" not in get_query_plan(encoded_df)
    assert encoded_df.filter("id = 2").first().features == SparseVector(3, {1: 1, 2: 1})
    assert list(
        LinearRegression(fitIntercept=False).fit(encoded_df).coefficients
    ) == pytest.approx([1, 10, 100])


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_encodes_one_million_tags_without_collecting_to_driver(spark):
    tags_expr = "transform(sequence(0, 19), place -> string(1000000 + 20 * id + place))"
    df = spark.range(50_000).selectExpr(
        "id", f"concat(array('everywhere'), {tags_expr}) AS terms"
    )
    with counting_calls(type(df), "collect", fail_after=0), counting_calls(
        type(df), "toArrow", fail_after=0
    ):
        vocabulary = VocabularyEncoder("terms", ["id"]).fit(df)
        encoded_df = vocabulary.transform(df)
    has_expected_positions = (
        "positions = concat(sequence(20 * id, 20 * id + 19), array(1000000L))"
    )
    assert (vocabulary.size, encoded_df.filter(has_expected_positions).count()) == (
        1_000_001,
        50_000,
    )


def test_one_hot_encoder_raises_on_too_many_categories_instead_of_truncating(
    spark, monkeypatch
):
    monkeypatch.setattr(encode, "MAX_NAMED_CATEGORIES", 3)
    with pytest.raises(InvalidArgument, match="use a VocabularyEncoder"):
        encode.OneHotEncoder("id", "is").fit(spark.range(4))
