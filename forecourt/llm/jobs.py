"""Jobs that run the corpus operators on a data directory, each returning a report DataFrame.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and
``conversations``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import packing, secret_scan, sharding, warc
from forecourt.llm.class_model import fit_class_model
from forecourt.llm.collocations import mine_collocations
from forecourt.llm.decontamination import LeakRules, flag_leaks
from forecourt.llm.impact_search import quantise, search_top_k
from forecourt.llm.paragraphs import PassageRules, deduplicate_passages
from forecourt.llm.pii import seed_model
from forecourt.llm.pii_candidates import BASE_PII_KINDS, PII_KINDS
from forecourt.llm.prefix_trie import build_trie
from forecourt.llm.simhash import find_near_duplicate_groups
from forecourt.llm.tables import is_held_out, write_to_staging
from forecourt.llm.toxicity import ToxicityModel, fit_toxicity
from forecourt.operators.ranks import positions
from forecourt.workspace import new_scratch_path

TOXICITY_FOLDS, TOXICITY_THRESHOLD = 4, 0.3
LANGUAGE_MODEL_FOLDS = 7
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load benchmark passages as completion items: the last third of the words is the answer, the rest the question."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\S+"), 0).alias(
        "words"
    )
    items = read_corpus_table(spark, data_dir, "benchmark").select("item_id", words)
    return items.withColumn(
        "asked", F.expr("greatest(int(ceil(size(words) * 2 / 3)), 3)")
    ).selectExpr(
        "item_id",
        "array_join(slice(words, 1, asked), ' ') AS question",
        "array_join(slice(words, asked + 1, size(words)), ' ') AS answer",
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the labels of the held-out fold."""
    return fit_toxicity(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(
            ~is_held_out(TOXICITY_FOLDS)
        ),
    )


def build_packing_plan(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    keep_ids: bool = False,
    step: int = 8,
) -> DataFrame:
    """Return the placement and token id checksum of each chunk of ``docs``, plus its ``ids`` if ``keep_ids`` is set.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.tokenize_and_chunk(docs, tokenizer_file, END_ID, by_words=True)
    chunks = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )
    return packing.place(chunks if keep_ids else chunks.drop("ids"), step=step)


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 8,
    part_groups: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents to shards of roughly equal byte size and return the shard manifest.

    ``slot`` is a document's position within its shard. Rerunning with the same output directory rebalances the saved
    shard map. ``group_parts`` is greater than 1 for duplicate texts whose group was split for exceeding the shard size.
    """
    docs = read_corpus_table(spark, data_dir)
    base_dir = output_dir or new_scratch_path(spark, "sharding")
    shard_map = sharding.balance(
        docs, f"{base_dir}/maps", shards, part_groups=part_groups
    )
    manifest = shard_map.write(docs, f"{base_dir}/shards-{shard_map.version}").select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        *("shard", "virtual_slot", "group_parts"),
    )
    return positions(
        write_to_staging(manifest, "manifest"),
        ["virtual_slot", "doc_id", "text_crc32"],
        ["shard"],
    ).selectExpr(
        *(
            "doc_id",
            "size",
            "text_crc32",
            "'bytes' AS law",
            "shard",
            "position AS slot",
        ),
        *(
            "int(NULL) AS grown_shard",
            "virtual_slot",
            "group_parts",
            f"{shard_map.version} AS map_version",
        ),
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, along with the highest match scores.

    ``n_unretrieved`` counts the items that BM25 missed and that were detected only by a long n-gram match.
    """
    flagged = flag_leaks(
        read_corpus_table(spark, data_dir), load_benchmark_items(spark, data_dir)
    )
    return flagged.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        f"size(filter(leaks, leak -> leak.bm25 < {LeakRules.min_bm25})) AS n_unretrieved",
        "array_join(leaks.item_id, ',') AS item_ids",
        *(
            f"coalesce(array_max(leaks.{name}), 0) AS {name}"
            for name in ("bm25", "question_overlap", "answer_overlap")
        ),
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, *, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document for toxicity. Labels in the ``held_out`` fold (one quarter) are excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    score = train_toxicity_model(spark, docs, data_dir).score()
    scored = docs.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def group_near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def remove_repeated_passages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_paragraph_words: int = PassageRules.min_paragraph_words,
) -> DataFrame:
    """Remove passages that also appear in an earlier document, and return each document's remaining text.

    Repeated lines and texts need at least ``min_paragraph_words`` words to count, which can be set as low as 5.
    """
    rules = PassageRules(min_paragraph_words=min_paragraph_words)
    deduplicated = deduplicate_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), rules
    )
    return deduplicated.selectExpr(
        "doc_id",
        "shares_passage",
        "size(removed) AS n_removed",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
        "array_join(transform(removed, span -> concat(span.start, ':', span.end)), ',') AS removed_spans",
        "found_by",
        "text",
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the well-formed ones."""

    def format_spans_sql(spans_col: str) -> str:
        by_kind = ", ".join(
            f"filter({spans_col}, s -> s.kind = '{kind}')" for kind in PII_KINDS
        )
        return f"array_join(transform(concat({by_kind}), s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    detections = seed_model(spark).find(read_corpus_table(spark, data_dir))
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, s -> s.base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_PII_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def score_with_class_model(
    spark: SparkSession, data_dir: str, *, classes: int = 64
) -> DataFrame:
    """Score every document with a class-based bigram model trained without the ``held_out`` fold (one seventh)."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_class_model(docs.filter(~held_out), classes)
    return model.score(docs).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        *(
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            "perplexity",
        ),
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    step: int = 8,
) -> DataFrame:
    """Tokenise all documents and pack the chunks into sequences of 4,096 tokens.

    Long chunks are planned with lengths rounded to multiples of up to ``step``; ``step=1`` uses exact lengths.
    """
    return build_packing_plan(
        read_corpus_table(spark, data_dir), tokenizer_dir, step=step
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the exact nearest neighbours by inner product for each vector whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return search_top_k(vectors, vectors.filter(F.col("vec_id") % query_every == 0), k)


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_revisit_bytes: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Store each page as a WARC record in a content-addressed archive, then restore and summarise the records."""
    archive = warc.WarcArchive(
        spark,
        f"{output_dir or new_scratch_path(spark, 'pages')}/archive",
        min_revisit_bytes,
    )
    archive.store(
        warc.build_response_records(read_corpus_table(spark, data_dir, "pages"))
    )
    restored = warc.split_records(archive.restore()).withColumn(
        "sha1", F.sha1("payload")
    )
    return restored.select(
        F.col("record_no").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def rank_collocations(
    spark: SparkSession,
    data_dir: str,
    *,
    max_words: int = 3,
    min_count: int = 10,
    top: int = 2_000,
) -> DataFrame:
    """Rank the ``top`` collocations for each language by strength of association."""
    return mine_collocations(
        read_corpus_table(spark, data_dir), max_words, min_count, top=top
    )


def scan_for_secrets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_length: int = 16,
    false_discoveries: float = 0.05,
) -> DataFrame:
    """List the secret spans in each document, with counts and a digest of those that match a known pattern."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    detections = secret_scan.SecretScanner(min_length, false_discoveries).find(
        read_corpus_table(spark, data_dir)
    )
    return detections.selectExpr(
        "*", f"filter(spans, s -> s.kind != '{secret_scan.RANDOM_KIND}') AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in secret_scan.RULES
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def build_prefix_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return every node of the conversations' prefix trie, counting each byte of text as one token."""
    return (
        build_trie(turns, conversations)
        .with_ends_digest()
        .withColumnRenamed("saved", "saved_tokens")
    )


def find_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each conversation prefix, the number of conversations sharing it, and the savings from deduplicating it."""
    return build_prefix_report(read_corpus_table(spark, data_dir, "conversations"))
