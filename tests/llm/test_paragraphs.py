"""Test passage deduplication against brute-force comparison of all word windows and paragraph pairs."""

import itertools
from collections import Counter

import pyarrow as pa
import pytest

from forecourt.llm import jobs
from forecourt.llm.paragraphs import (
    PassageRules,
    deduplicate_passages,
    find_shared_passages,
    tune_bands,
)
from forecourt.validation import InvalidArgument
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    connected_components,
    generate_words,
    split_words,
    text,
)
from tests.support import to_pandas_df, load


def runs(content: str | None, shingle_size: int) -> set[int]:
    words = split_words(content)
    return {
        hash(tuple(words[start : start + shingle_size]))
        for start in range(len(words) - shingle_size + 1)
    }


def repeats_earlier_text(texts: list[str], shingle_size: int) -> list[bool]:
    seen, has_repeat = set(), []
    for shingles in (runs(content, shingle_size) for content in texts):
        has_repeat.append(not seen.isdisjoint(shingles))
        seen |= shingles
    return has_repeat


def test_tuned_bands_meet_target_recall():
    bands, rows = tune_bands(0.8, 0.995, 48)
    assert (bands, rows) == (11, 4)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995
    with pytest.raises(InvalidArgument):
        tune_bands(0.1, 0.999, 8)


def test_job_removes_long_duplicates_and_keeps_short_ones(spark, samples):
    docs = load(samples, "documents").sort_values("doc_id", ignore_index=True)
    result = to_pandas_df(jobs.remove_repeated_passages(spark, samples), "doc_id")
    assert result.doc_id.equals(docs.doc_id)
    is_modified = result.n_removed > 0
    assert is_modified[repeats_earlier_text(docs.text, 50)].all()
    assert (
        is_modified[repeats_earlier_text(docs.text, 20)].sum() == is_modified.sum() > 0
    )
    assert sum(repeats_earlier_text(result.text, 50)) == 0
    assert result.text[~is_modified].equals(docs.text[~is_modified])
    assert (result.text.str.len() + result.removed_chars).equals(docs.text.str.len())


def test_clusters_match_connected_components_of_exact_jaccard_graph(documents):
    paragraphs = []
    for seed in range(3):
        words = generate_words(seed, 70)
        for revision in range(25):
            words[(revision * 11) % 70] = f"new{revision}"
            if revision % 9 == 8:
                words[20], words[45] = f"leap{revision}", f"gap{revision}"
            paragraphs.append(" ".join(words))
    shingles = [runs(paragraph, 5) for paragraph in paragraphs]
    pairs = itertools.combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    ]
    components = connected_components({node for edge in edges for node in edge}, edges)

    rules = PassageRules(sure_words=1000, recall=0.99999, chunk_rows=2)
    result = to_pandas_df(
        find_shared_passages(documents(*enumerate(paragraphs)), rules), "doc_id"
    )
    assert (
        dict(zip(result.doc_id, result.groupby("cluster").doc_id.transform("min")))
        == components
    )
    assert set(result.doc_id[result.kept]) == set(components.values())
    assert len(set(components.values())) > 3


def test_removes_copied_passages_and_preserves_edge_case_rows(documents):
    passage = generate_words(10, 120)
    paragraph = text(11, 60)
    intra_doc_duplicate = text(12, 60)

    def make_excerpt(start: int, count: int) -> str:
        return " ".join(passage[start : start + count]).replace("ba", "BA")

    def make_unique_text(doc_index: int) -> str:
        return " ".join(f"own{doc_index}-{position}" for position in range(30))

    wrapped_passage = "\n".join(make_excerpt(start, 8) for start in range(0, 120, 8))
    unchanged_rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"{text(1, 200)} {' '.join(passage)} {text(2, 200)}\n{paragraph}"),
        (5, f"{intra_doc_duplicate}\n{intra_doc_duplicate}"),
        (6, f"{text(7, 40_000)} {' '.join(passage[:30])}"),
        (7, "la " * 500),
    ]
    duplicate_rows = [
        (2, f"😀 {text(3, 200)} {' '.join(passage)} {text(4, 200)}"),
        (3, wrapped_passage),
        (4, f"﻿😀 first\n{paragraph} extra\n﻿last"),
        *(
            (
                20 + n,
                f"é{n} {make_excerpt(n, 50)} {make_unique_text(n)} {make_excerpt(n + 25, 51)} é{n}",
            )
            for n in range(40)
        ),
        *((doc_id, paragraph) for doc_id in range(100, 1300)),
    ]
    result = deduplicate_passages(documents(*unchanged_rows, *duplicate_rows)).select(
        "doc_id", "text", "removed", "shares_passage"
    )
    result = result.collect()
    assert Counter(row[:2] for row in result if not row.removed) == Counter(
        unchanged_rows
    )
    assert [row.doc_id for row in result if row.shares_passage and not row.removed] == [
        1
    ]
    text_by_id = {row.doc_id: row.text for row in result}
    assert text_by_id[2] == f"😀 {text(3, 200)}  {text(4, 200)}" and text_by_id[3] == ""
    assert [text_by_id[20 + n] for n in range(40)] == [
        f"é{n}  {make_unique_text(n)}  é{n}" for n in range(40)
    ]
    assert text_by_id[4] == "﻿😀 first\n\n﻿last"
    assert {text_by_id[doc_id] for doc_id in range(100, 1300)} == {""}


def test_consecutive_short_lines_are_compared_as_one_passage(documents):
    def wrap_lines(words: list[str], width: int) -> str:
        return "\n".join(
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        )

    long_passage = generate_words(1, 88)
    short_passage = generate_words(2, 36)
    edited = wrap_lines([*long_passage[:44], "other", *long_passage[45:]], 7)
    originals = [(1, wrap_lines(long_passage, 8)), (2, wrap_lines(short_passage, 12))]
    result = deduplicate_passages(
        documents(
            *originals,
            (3, f"{text(3, 40)}\n{edited}"),
            (4, wrap_lines(short_passage, 12)),
        )
    )
    assert dict(result.select("doc_id", "text").collect()) == dict(originals) | {
        3: f"{text(3, 40)}\n",
        4: "",
    }


def test_empty_table(documents):
    assert deduplicate_passages(documents()).count() == 0


@pytest.mark.parametrize(
    "rules, words", [(PassageRules(), 30), (PassageRules(min_paragraph_words=5), 5)]
)
def test_removes_short_duplicate_documents_and_lines_between_long_paragraphs(
    documents, rules, words
):
    short_doc = text(1, words + 1)
    line = text(2, words)
    originals = {1: short_doc, 2: f"{text(3, 60)}\n{line}\n{text(4, 60)}"}
    result = deduplicate_passages(
        documents(
            *originals.items(),
            (3, short_doc),
            (4, f"{text(5, 60)}\n{line}\n{text(6, 60)}"),
        ),
        rules,
    )
    assert dict(result.select("doc_id", "text").collect()) == originals | {
        3: "",
        4: f"{text(5, 60)}\n\n{text(6, 60)}",
    }


def test_default_bands_detect_pairs_at_similarity_threshold(record_property):
    def make_paragraph(pair_id: int, middle_word: str) -> str:
        return " ".join(
            middle_word if position == 24 else f"w{pair_id}-{position}"
            for position in range(49)
        )

    texts = [
        make_paragraph(pair_id, middle_word)
        for pair_id in range(4_000)
        for middle_word in ("one", "other")
    ]
    assert len(runs(texts[0], 5) & runs(texts[1], 5)) == 0.8 * len(
        runs(texts[0], 5) | runs(texts[1], 5)
    )
    batch = pa.record_batch(
        {"doc_id": range(8_000), "row": range(8_000), "text": texts}
    )
    bands = pa.Table.from_batches(PassageRules().passages([batch]))["bands"].to_pylist()
    recall = (
        sum(
            not set(left).isdisjoint(right)
            for left, right in zip(bands[::2], bands[1::2], strict=True)
        )
        / 4_000
    )
    record_property("recall", recall)
    assert recall >= 0.99


def test_reports_detection_method_for_each_modified_document(documents):
    line, copied_passage = text(1, 30), text(2, 70)
    rows = [
        (1, f"{line}\n{text(3, 200)} {copied_passage} {text(4, 200)}"),
        (2, f"{text(5, 40)}\n{line}"),
        (3, f"{text(6, 200)} {copied_passage} {text(7, 200)}"),
        (4, f"{line}\n{text(8, 200)} {copied_passage}"),
        (5, text(9, 100)),
        (6, None),
    ]
    actual = dict(
        deduplicate_passages(documents(*rows)).select("doc_id", "found_by").collect()
    )
    assert actual == {1: None, 2: "bands", 3: "excerpts", 4: "bands", 5: None, 6: None}
