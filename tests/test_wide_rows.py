"""Tests for the per-row expressions used to encode adverts with many columns."""

from itertools import product

from forecourt.functions.text import split_tags
from forecourt.workspace import limit_codegen_method_size


def test_split_tags_ignores_surrounding_whitespace(spark, table):
    # Synthetic strings: every combination of a letter, commas and whitespace, up to five characters long.
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("A, \N{NO-BREAK SPACE}", repeat=length)
    ]
    original_limit = spark.conf.get(conf_key := "spark.sql.codegen.hugeMethodLimit")
    with limit_codegen_method_size(spark):
        assert spark.conf.get(conf_key) == "8000"
        actual = dict(
            table("text string", *zip(texts))
            .select("text", split_tags("text"))
            .collect()
        )
    assert spark.conf.get(conf_key) == original_limit
    assert actual == {
        text: list(dict.fromkeys(tag.strip() for tag in text.lower().split(",")))
        for text in texts
    }
