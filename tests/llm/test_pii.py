"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from forecourt.llm import jobs
from forecourt.llm.pii import fit_pii_model, build_margin_sql, seed_model
from forecourt.llm.pii_candidates import CANDIDATE_GENERATORS, PII_KINDS, IS_VALID_SQL
from forecourt.llm.pii_examples import generate_synthetic_sentences
from forecourt.validation import InvalidArgument
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, text
from tests.support import to_pandas_df, load, get_query_plan, collect_sorted_tuples


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 13 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(content: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, content or "")
        if is_valid(match[0])
    ]


def test_job_reports_well_formed_spans(spark, samples):
    result = jobs.find_personal_data(spark, samples)
    assert not re.search("Exchange|Python|Arrow", get_query_plan(result))
    texts = load(samples, "documents").sort_values("doc_id").text
    for content, row in zip(
        texts, to_pandas_df(result, "doc_id").itertuples(), strict=True
    ):
        spans = [":".join(map(str, span)) for span in reference_spans(content)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [getattr(row, f"n_{kind}") for kind in RULES] == [
            sum(kind in span for span in spans) for kind in RULES
        ]
        assert [span for span in row.spans.split(",") if span in spans] == spans
        assert bool(row.spans) <= bool(re.search(r"@|\+\d|\d{16}|\d\.\d+\.\d", content))


def test_base_spans_match_reference_on_random_fragments(spark, documents):
    rng = random.Random(6)
    fragments = [
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "a@b.c",
        "010.2.3.255",
        "1.2.3.256",
        "😀é",
        "٣",
    ]
    fragments += [*"@.+-_ ()\n07x", "@d.e"] * 2
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    for row in seed_model(spark).find(documents(*enumerate(texts))).collect():
        base_spans = [
            (span.kind, span.start, span.end) for span in row.spans if span.base
        ]
        assert sorted(base_spans) == sorted(reference_spans(row.text)), row.text


def test_redaction_uses_context_on_unseen_sentences(spark, documents):
    expected = {
        "Please call 3035550187 tonight": "Please call [PHONE] tonight",
        "Its tracking code is 3035550187": None,
        "😀 ring (303) 555-0122.": "😀 ring [PHONE].",
        "mail ann.lee [at] sample [dot] net today": "mail [EMAIL] today",
        "mail jo at example [dot] org today": "mail [EMAIL] today",
        "from 2001:db8::ff00:42:8329 again": "from [IP] again",
        "Her SSN is 457-55-5462": "Her SSN is [NATIONAL_ID]",
        "pay NL91ABNA0417164300 soon": "pay [IBAN] soon",
        "+1 (303) 555-0100 4242424242424242": "[PHONE] [CARD]",
        "﻿x@y.zz﻿ and 10.0.0.1": "﻿[EMAIL]﻿ and [IP]",
        "a.10.0.0.1@y.zz": "[EMAIL]",
        "On 2023-04-05 at 10:11:12, version 2.0 cost 1 250 000.": None,
        "In 2001 2002 2003 2004 and 2005": None,
        "Questions about your order? Call (303) 555-0187": "Questions about your order? Call [PHONE]",
        "part time nanny, phone 303-555-0187": "part time nanny, phone [PHONE]",
        "the call started at 1700000000": None,
    }
    redacted_df = seed_model(spark).redact(documents(*enumerate(expected)))
    assert [row[1] for row in collect_sorted_tuples(redacted_df)] == [
        after or before for before, after in expected.items()
    ]


def test_valid_matches_pass_generator_guard(table):
    at_variants = ("@", " @ ", " at ", "[at]", " (at) ")
    dot_variants = (".", " dot ", "[dot]", " [dot] ", "(dot)", " (dot) ")
    values = [
        "".join(parts)
        for parts in itertools.product(
            ("jo", "dot"), at_variants, ["example"], dot_variants, ["org"]
        )
    ]
    values += [
        "10.0.0.1",
        "2001:db8::42",
        "4111 1111 1111 1111",
        "+1 202 555 0143",
        "01 99 00 12 34",
    ]
    values += ["NL91ABNA0417164300", "457-55-5462", "fdab:cd::ef"]
    for generator in CANDIDATE_GENERATORS:
        pattern = generator.pattern.replace(r"\G", "^")
        matches_df = table(
            "body string",
            *((value,) for value in values if re.fullmatch(pattern, value)),
        )
        candidate_sql = f"struct('{generator.kind}' AS kind, body AS value, regexp_replace(body, '[^0-9]', '') AS digits)"
        valid_df = matches_df.selectExpr("body", f"{candidate_sql} AS c").where(
            IS_VALID_SQL
        )
        guard_results = dict(valid_df.selectExpr("body", generator.guard).collect())
        assert guard_results and all(guard_results.values()), guard_results


def test_redaction_handles_edge_cases_and_long_texts(spark, documents):
    model = seed_model(spark)
    clean_df = documents(
        *EDGE_CASE_DOCUMENTS,
        (1, "7" * 200_000),
        (2, "a" * 200_000 + " @"),
        (3, "1 " * 100_000),
    )
    assert collect_sorted_tuples(model.redact(clean_df)) == collect_sorted_tuples(
        clean_df
    )
    assert model.redact(documents()).count() == 0
    filler = text(1, 10)
    pii_heavy_df = documents(
        (1, f"{filler} jo@example.org " * 5000), (2, "x@y" + ".z" * 50_000)
    )
    assert [row[1] for row in collect_sorted_tuples(model.redact(pii_heavy_df))] == [
        f"{filler} [EMAIL] " * 5000,
        "[EMAIL]",
    ]


def test_training_requires_examples(table):
    with pytest.raises(InvalidArgument):
        fit_pii_model(
            table(
                "text string, spans array<struct<start:int, end:int, kind:string>>",
                (None, None),
            )
        )


def test_detects_all_pii_kinds_in_unseen_templates_and_values(
    spark, documents, record_property
):
    model = seed_model(spark)
    record_property("quality", model.quality)
    assert (
        model.quality.keys() == set(PII_KINDS)
        and min(map(min, model.quality.values())) >= 0.9
    )

    seen_templates = {example["template"] for example in generate_synthetic_sentences()}
    unseen_examples = [
        example
        for example in generate_synthetic_sentences(1_000, seed=1)
        if example["template"] not in seen_templates
    ]
    rows = model.find(
        documents(
            *(
                (doc_id, example["text"])
                for doc_id, example in enumerate(unseen_examples)
            )
        )
    ).collect()
    detected = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    non_base = {
        (row.doc_id, *span[:3]) for row in rows for span in row.spans if not span.base
    }
    expected = {
        (doc_id, *span.values())
        for doc_id, example in enumerate(unseen_examples)
        for span in example["spans"]
    }
    assert (
        len(detected & expected) >= 0.95 * len(expected)
        and len(non_base & expected) >= 0.95 * len(non_base) > 100
    )


def test_sql_margins_match_mllib(spark):
    df = spark.range(0, 300, 1, 1).selectExpr(
        "array(sin(id), id % 5) AS features", "double(id % 3 = 0) AS label"
    )
    df = df.withColumn("vector", array_to_vector("features"))
    model = GBTClassifier(featuresCol="vector", maxIter=3, maxDepth=3).fit(df)
    predictions = (
        model.transform(df)
        .selectExpr("rawPrediction", build_margin_sql(spark, model))
        .collect()
    )
    assert [margin for _, margin in predictions] == pytest.approx(
        [raw[1] for raw, _ in predictions]
    )
