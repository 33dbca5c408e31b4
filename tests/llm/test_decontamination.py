"""Test block-max WAND against exhaustive BM25 scoring, and leak detection on injected benchmark items."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from forecourt.llm import decontamination, jobs
from forecourt.llm.bm25 import Bm25Index
from forecourt.llm.decontamination import LeakRules, drop_contaminated, flag_leaks
from forecourt.llm.words import mix
from forecourt.workspace import session_setting
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_words, text
from tests.support import to_pandas_df, load, get_query_plan, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_postings", [1, 3, 32])
def test_wand_matches_exhaustive_scoring(block_postings):
    rng = random.Random(3)
    zipf_weights = [1 / rank for rank in range(1, 201)]
    entries = [
        Counter(rng.choices(range(200), zipf_weights, k=rng.randint(3, 30)))
        for _ in range(300)
    ]
    doc_freq = Counter(term for entry in entries for term in entry)
    avg_length = np.mean([e.total() for e in entries])

    def bm25(terms, entry: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * entry.total() / avg_length)
        idf = {
            term: math.log(1 + (300 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            for term in terms
        }
        return sum(
            idf[term] * entry[term] * 2.2 / (entry[term] + length_norm)
            for term in terms
        )

    index = Bm25Index(
        [mix(np.array(list(entry.elements()), np.uint64)) for entry in entries],
        block_postings,
    )
    for threshold in [0.1, 0.3, 0.6] * 8:
        query = set(rng.sample(sorted(doc_freq), 10)) | set(rng.choice(entries))
        scores = {
            entry_id: bm25(query, entry) / bm25(entry, entry)
            for entry_id, entry in enumerate(entries)
        }
        hits = index.search(
            index.terms.find(mix(np.array(list(query), np.uint64))), threshold
        )
        assert dict(hits) == pytest.approx(
            {n: score for n, score in scores.items() if score >= threshold}
        )


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, samples):
    def normalize(content: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', content.lower()))} "

    items = {
        row.item_id: normalize(row.text)
        for row in load(samples, "benchmark").itertuples()
    }
    texts = map(normalize, load(samples, "documents").sort_values("doc_id").text)
    expected = [
        ",".join(
            str(item_id) for item_id in sorted(items) if items[item_id] in doc_text
        )
        for doc_text in texts
    ]
    result = to_pandas_df(jobs.flag_benchmark_leaks(spark, samples), "doc_id")
    assert result.item_ids.tolist() == expected
    assert result.contaminated.sum() == sum(map(bool, expected)) > 0


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(index_bytes=2000)])
def test_detects_injected_leaks(documents, table, rules):
    question_words = generate_words(1, 40)
    answer = text(2, 12)
    long_question = text(3, 700)
    question = " ".join(question_words)
    edited = " ".join(
        "other" if position % 12 == 6 else word
        for position, word in enumerate(question_words)
    )
    edge_case_items = [
        (2, long_question, None),
        (None, text(4, 20), "42"),
        (4, None, ""),
        (5, "ba", None),
    ]
    items = table(
        ITEM_SCHEMA, (1, question, answer), (1, question, answer), *edge_case_items
    )
    cases = {
        1: (f"{text(10, 30_000)} {question} {answer}", [1]),
        2: (
            f"{text(11, 100)} {'!! '.join(question_words).title().replace('Ss', 'ß')} {text(12, 100)}",
            [1],
        ),
        3: (f"{edited} so the answer is {answer}", [1]),
        4: (f"{text(13, 61)} {long_question} {question}", [1, 2]),
        5: (f"{text(4, 20)} 42", [None]),
        6: (f"{answer} {text(14, 100)}", []),
        7: (" ".join(reversed(question_words)), []),
        8: (" ".join(question_words[:15]), []),
        9: (" ".join(question_words[15:30]), []),
        **{
            100 + offset: (f"{text(15, offset)} {question}", [1])
            for offset in range(0, 140, 7)
        },
    }
    docs = documents(
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, content) for doc_id, (content, _) in cases.items()),
    )
    leaks_by_doc = {
        row.doc_id: row.leaks
        for row in flag_leaks(docs, items, rules).collect()
        if row.leaks
    }
    assert {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
    } == {doc_id: item_ids for doc_id, (_, item_ids) in cases.items() if item_ids}
    assert (
        leaks_by_doc[1][0][1:] == pytest.approx((1, 1, 1))
        and leaks_by_doc[2][0][2:] == (1, 0)
        and leaks_by_doc[5][0][2:] == (1, 1)
    )


def test_flags_long_excerpts_of_an_item(documents, table):
    long_item = generate_words(1, 700)
    short_item = generate_words(2, 59)
    edited = [
        "other" if position % 22 == 0 else word
        for position, word in enumerate(long_item[:300])
    ]
    leaked_excerpts = [
        long_item[200:500],
        short_item[:29],
        edited,
        *(long_item[start : start + 25] for start in range(70)),
    ]
    excerpts = [*leaked_excerpts, long_item[:24], long_item[24:48]]
    docs = documents(
        *((doc_id, " ".join(excerpt)) for doc_id, excerpt in enumerate(excerpts))
    )
    flagged = flag_leaks(
        docs,
        table(
            ITEM_SCHEMA, (1, " ".join(long_item), None), (2, " ".join(short_item), None)
        ),
    )
    assert sorted(row.doc_id for row in flagged.collect() if row.leaks) == list(
        range(len(leaked_excerpts))
    )


def test_preserves_clean_rows_and_handles_empty_tables(documents, table):
    items = table(ITEM_SCHEMA, (1, text(1, 30), None))
    clean_df = documents(*EDGE_CASE_DOCUMENTS)
    result = drop_contaminated(documents(*EDGE_CASE_DOCUMENTS, (1, text(1, 30))), items)
    assert result.columns == clean_df.columns and collect_sorted_tuples(
        result
    ) == collect_sorted_tuples(clean_df)
    assert drop_contaminated(clean_df, table(ITEM_SCHEMA)).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert drop_contaminated(documents(), items).count() == 0


def test_searches_every_index_shard_of_a_large_benchmark(documents, table):
    items = table(
        ITEM_SCHEMA, *((item_id, text(item_id, 40), None) for item_id in range(3))
    )
    contaminated_rows = [(doc_id, text(doc_id, 40)) for doc_id in range(3)] + [
        (None, f"{text(2, 40)} {text(0, 40)}")
    ] * 2
    docs = documents(*EDGE_CASE_DOCUMENTS, *contaminated_rows)
    one_item_per_index = LeakRules(index_bytes=300)
    flagged = (
        flag_leaks(docs, items, one_item_per_index)
        .where("size(leaks) > 0")
        .select("doc_id", "leaks.item_id")
    )
    actual = Counter((doc_id, *item_ids) for doc_id, item_ids in flagged.collect())
    assert actual == {(0, 0): 1, (1, 1): 1, (2, 2): 1, (None, 0, 2): 2}
    assert collect_sorted_tuples(
        drop_contaminated(docs, items, one_item_per_index)
    ) == collect_sorted_tuples(documents(*EDGE_CASE_DOCUMENTS))


def test_large_benchmark_avoids_driver_collect_and_scans_documents_once(
    spark, table, tmp_path, monkeypatch, caplog
):
    items = table(
        ITEM_SCHEMA,
        *((item_id, text(item_id, 40), None) for item_id in range(12)),
        (12, "Why", "no"),
    )
    rows = [
        (doc_id, f"{text(100 + doc_id, 30)} {text(doc_id % 20, 40)}")
        for doc_id in range(60)
    ]
    table("doc_id long, text string", *rows).coalesce(1).write.parquet(
        docs_path := str(tmp_path / "docs")
    )
    monkeypatch.setattr(decontamination, "WAITING_WORDS", 1500)
    with monkeypatch.context() as patched:
        patched.setattr(type(items), "toArrow", None)
        flagged = flag_leaks(
            spark.read.parquet(docs_path), items, LeakRules(index_bytes=300)
        )
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(flagged)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = dict(flagged.select("doc_id", "leaks.item_id").collect())
    assert actual == {
        doc_id: [doc_id % 20] * (doc_id % 20 < 12) for doc_id in range(60)
    }
    assert "1 items are too short to be looked for, such as [12]" in caplog.text


def test_detects_short_and_unsegmented_items_and_logs_too_short_items(
    documents, table, caplog
):
    chinese = "热力学第二定律的内容是什么"
    thai = "เอนโทรปีคืออะไร"
    items = [
        (1, "Define entropy", "thermal disorder"),
        (2, f"{chinese}？", "熵增"),
        (3, thai, None),
        (4, "Why", "no"),
    ]
    expected = {
        f"{text(1, 500)} Q: Define entropy. A: Thermal disorder. {text(2, 90)}": [1],
        f"请回答：{chinese}答案是熵增加": [2],
        f"ถาม{thai}ครับ": [3],
        "They define entropy otherwise. Why? No idea.": [],
        "thermal disorder": [],
        "第二天的内容是力学": [],
    }
    flagged = flag_leaks(
        documents(*enumerate(expected)), table(ITEM_SCHEMA, *items)
    ).select("text", "leaks.item_id")
    assert (
        dict(flagged.collect()) == expected
        and "1 items are too short to be looked for, such as [4]" in caplog.text
    )
