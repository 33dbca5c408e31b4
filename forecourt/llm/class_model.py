"""A class-based bigram language model (Brown et al., 1992), with words clustered by the exchange algorithm.

Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Every word that occurs at least
``MIN_FREQUENT_WORD_COUNT`` times is clustered individually, with no limit on vocabulary size. Rarer words have too
little context to cluster reliably, so they are bucketed by suffix, and each bucket shares one symbol and one class.
Counts are still tracked per word, using a 64-bit key.

    P(word | previous word) = P(class | previous class) * P(word | class)
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import array_sql, double_literal
from forecourt.llm.tables import (
    ROWS_PER_SALT,
    join_salted,
    row_key,
    write_to_staging,
    sanitize_text,
)
from forecourt.llm.word_bigrams import BigramTable, count_bigrams, entropy_terms
from forecourt.llm.words import (
    KeySet,
    TokenizedTexts,
    mix,
    counts_to_offsets,
    split_batches_by_size,
    partial_sum_by_key,
)
from forecourt.operators.ranks import positions
from forecourt.operators.reshape import create_small_dataframe

# Symbol IDs are assigned in order: suffix buckets, the end token, then frequent words.
SUFFIX_BUCKETS = 512
END = SUFFIX_BUCKETS
# Pseudo-count, in tokens, for smoothing each class's transitions toward the overall class frequencies.
TRANSITION_PRIOR = 32.0
# Minimum number of occurrences for a word to be clustered by its own context.
MIN_FREQUENT_WORD_COUNT = 8

_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, unigram double, score double, rare array<long>"


def _tokenize_with_keys(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the words and their keys. ``key % SUFFIX_BUCKETS`` is a hash of the word's last two bytes."""
    words = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
    suffix_lengths = np.minimum(words.ends - words.starts, 2)
    suffix_buckets = mix(words.packed(words.ends - suffix_lengths, suffix_lengths)) & (
        SUFFIX_BUCKETS - 1
    )
    return words, words.hashes() // SUFFIX_BUCKETS * SUFFIX_BUCKETS + suffix_buckets


def _join_words(occurrences: DataFrame, vocab: DataFrame, how: str) -> DataFrame:
    """Join ``occurrences`` to ``vocab`` on ``key``, salting hot keys. Even out-of-vocabulary words can cause skew."""
    hot_keys = (
        occurrences.groupBy("key")
        .agg(F.count("*").alias("demand"))
        .filter(F.col("demand") > ROWS_PER_SALT)
    )
    return join_salted(
        occurrences, vocab, "key", "row", how, write_to_staging(hot_keys, "busy-words")
    )


@dataclass(frozen=True)
class _Lexicon:
    """Maps ``common`` words to ``symbols`` on the executors. ``whole`` is true if it covers all frequent words."""

    common: KeySet
    symbols: np.ndarray
    whole: bool

    def missing(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words, keys = _tokenize_with_keys(batch["text"])
            is_missing = self.common.find(keys) < 0
            row_keys = batch["row"].take(words.owners()[is_missing])
            yield pa.record_batch(
                {"row": row_keys, "key": keys[is_missing].view(np.int64)}
            )

    def bigrams(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words, keys = _tokenize_with_keys(batch["text"])
        return self.bigrams_at(batch, words, keys, self.common.find(keys))

    def bigrams_at(
        self,
        batch: pa.RecordBatch,
        words: TokenizedTexts,
        keys: np.ndarray,
        indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's previous and current symbol. The end token also serves as each text's start context."""
        symbols = (keys & (SUFFIX_BUCKETS - 1)).view(np.int64)
        symbols[indices >= 0] = self.symbols[indices[indices >= 0]]
        if "further" in batch.column_names:
            extra_keys, extra_symbols = (
                field.to_numpy() for field in batch["further"].flatten().flatten()
            )
            extra_keys, first_indices = np.unique(
                extra_keys.view(np.uint64), return_index=True
            )
            indices = KeySet(extra_keys).find(keys)
            symbols[indices >= 0] = extra_symbols[first_indices][indices[indices >= 0]]
        symbols = np.insert(symbols, words.firsts[1:], END)
        return np.roll(symbols, 1), symbols


def _prepare_texts(
    docs: DataFrame, lexicon: _Lexicon, frequent_df: DataFrame
) -> DataFrame:
    """Select ``doc_id`` and ``text``. If the lexicon is incomplete, add the frequent words it lacks as ``further``."""
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    if lexicon.whole:
        return texts
    texts = texts.withColumn("row", row_key())
    matched_df = _join_words(
        write_to_staging(
            texts.mapInArrow(lexicon.missing, "row long, key long"), "uses"
        ),
        frequent_df,
        "inner",
    )
    matched_df = matched_df.groupBy("row").agg(
        F.collect_set(F.struct("key", "symbol")).alias("further")
    )
    return texts.join(matched_df, "row", "left").drop("row")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_counts = (
        np.unique_counts(_tokenize_with_keys(batch["text"])[1].view(np.int64))
        for batch in split_batches_by_size(batches)
    )
    return partial_sum_by_key(
        {"key": keys, "n": counts} for keys, counts in batch_counts
    )


def aggregate_class_bigrams(
    bigrams: np.ndarray, class_of: np.ndarray, classes: int
) -> np.ndarray:
    membership = np.eye(classes)[class_of]
    return membership.T @ bigrams @ membership


def exchange(bigrams: np.ndarray, classes: int, sweeps: int, alone: int) -> np.ndarray:
    """Cluster symbols by moving each in turn to the class that maximizes the likelihood of ``bigrams``.

    Returns the class of each symbol. Class 0 is reserved for the symbol ``alone``.
    """
    counts = bigrams.sum(axis=1)
    order = np.argsort(-counts, kind="stable")
    order = order[order != alone]
    class_of = np.zeros(len(counts), np.int64)
    class_of[order] = 1 + np.arange(len(order)) % (classes - 1)
    class_bigrams = aggregate_class_bigrams(bigrams, class_of, classes)
    class_counts = np.bincount(class_of, counts, classes)

    for _ in range(sweeps):
        prev_class_of = class_of.copy()
        for symbol in order[counts[order] > 0]:
            current_class, self_loops = class_of[symbol], bigrams[symbol, symbol]
            outgoing = np.bincount(class_of, bigrams[symbol], classes)
            incoming = np.bincount(class_of, bigrams[:, symbol], classes)
            outgoing[current_class] -= self_loops
            incoming[current_class] -= self_loops

            def update_counts(class_id: int, sign: int) -> None:
                class_bigrams[class_id] += sign * outgoing
                class_bigrams[:, class_id] += sign * incoming
                class_bigrams[class_id, class_id] += sign * self_loops
                class_counts[class_id] += sign * counts[symbol]

            update_counts(current_class, -1)
            terms = entropy_terms(class_bigrams)
            deltas = (
                entropy_terms(class_bigrams + outgoing)
                - terms
                + entropy_terms(class_bigrams.T + incoming)
                - terms.T
            )
            np.fill_diagonal(
                deltas,
                entropy_terms(
                    class_bigrams.diagonal() + outgoing + incoming + self_loops
                )
                - terms.diagonal(),
            )
            gains = deltas.sum(axis=1) - 2 * (
                entropy_terms(class_counts + counts[symbol])
                - entropy_terms(class_counts)
            )
            class_of[symbol] = 1 + gains[1:].argmax()
            update_counts(class_of[symbol], 1)
        if (class_of == prev_class_of).all():
            break
    return class_of


@dataclass(frozen=True)
class _BroadcastModel:
    """The model parameters sent to the executors. Probabilities are stored as log10 values."""

    lexicon: _Lexicon
    common_counts: np.ndarray
    texts: int
    class_of: np.ndarray
    # P(class | previous class), divided by the class's total emission weight.
    steps: np.ndarray

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute partial scores. Words outside the lexicon are listed in ``rare`` for a later count lookup."""
        log_counts, smoothed_log_counts = (
            np.append(np.log10(self.common_counts + pseudo_count), 0)
            for pseudo_count in (0, 1)
        )
        for batch in split_batches_by_size(batches):
            words, keys = _tokenize_with_keys(batch["text"])
            indices = self.lexicon.common.find(keys)
            doc_indices = words.owners()
            n_tokens = words.counts() + 1
            prev_symbols, symbols = self.lexicon.bigrams_at(batch, words, keys, indices)
            transition_scores = self.steps[
                self.class_of[prev_symbols], self.class_of[symbols]
            ]
            transition_scores = np.add.reduceat(
                transition_scores, counts_to_offsets(n_tokens)[:-1]
            )
            n_rare = np.bincount(doc_indices[indices < 0], minlength=len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "n_known": n_tokens - n_rare - (self.texts == 0),
                    "unigram": np.bincount(
                        doc_indices, smoothed_log_counts[indices], len(batch)
                    )
                    + np.log10(self.texts + 1),
                    "score": np.bincount(doc_indices, log_counts[indices], len(batch))
                    + transition_scores,
                    "rare": pa.ListArray.from_arrays(
                        counts_to_offsets(n_rare), keys[indices < 0].view(np.int64)
                    ),
                }
            )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``counts`` holds the count of every training word, and ``frequent`` maps individually clustered words to symbols.
    After fitting, frequent words in the same class share a symbol, so the symbol set stays small for any vocabulary.
    ``unseen`` holds the weight of the single unknown word in each suffix bucket.
    """

    counts: DataFrame
    frequent: DataFrame
    tokens: int
    distinct_tokens: int
    unseen: np.ndarray
    local: _BroadcastModel

    def classes_of(self, words: Sequence[str]) -> list[int]:
        keys = (
            _tokenize_with_keys(pa.array([" ".join(words)]))[1].view(np.int64).tolist()
        )
        symbol_by_key = dict(
            self.frequent.filter(F.col("key").isin(keys))
            .select("key", "symbol")
            .collect()
        )
        return [
            int(self.local.class_of[symbol_by_key.get(key, key % SUFFIX_BUCKETS)])
            for key in keys
        ]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the text's log10 probability, and ``base_score`` is its log10 probability under a unigram model
        with add-one smoothing. Null or blank text is scored as a single end token. Rows with null or duplicate IDs
        are scored normally.
        """
        partial_df = _prepare_texts(docs, self.local.lexicon, self.frequent).mapInArrow(
            self.local.score, _PARTIAL_SCORE_SCHEMA
        )
        partial_df = write_to_staging(
            partial_df.withColumn("row", F.monotonically_increasing_id()), "scores"
        )

        unseen_sql = f"{array_sql(map(double_literal, self.unseen))}[int(pmod(key, {SUFFIX_BUCKETS}))]"
        agg_exprs = [
            "count(n) known",
            "sum(log10(n + 1)) smoothed",
            f"sum(log10(coalesce(n, {unseen_sql}))) weights",
        ]
        rare_df = _join_words(
            partial_df.selectExpr("row", "explode(rare) AS key"), self.counts, "left"
        )
        rare_df = rare_df.groupBy("row").agg(*map(F.expr, agg_exprs))
        scores_df = partial_df.drop("rare").join(rare_df, "row", "left")
        return scores_df.selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(known, 0) AS n_known",
            f"unigram + coalesce(smoothed, 0) - n_tokens * log10({self.tokens + self.distinct_tokens + 1}) base_score",
            "score + coalesce(weights, 0) AS score",
        ).withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _init_word_classes(
    bigrams: BigramTable,
    frequent_df: DataFrame,
    classes: int,
    seed_words: int,
    sweeps: int,
) -> DataFrame:
    """Initialize classes by clustering the ``seed_words`` most frequent words; others get their suffix's class."""
    spark = frequent_df.sparkSession
    seeds = sorted(
        frequent_df.orderBy(F.desc("n"), "symbol")
        .limit(seed_words)
        .toArrow()["symbol"]
        .to_pylist()
    )
    seeds_df = F.broadcast(
        create_small_dataframe(
            spark, enumerate(seeds, END + 1), "seed long, symbol long"
        )
    )
    groups = frequent_df.join(seeds_df, "symbol", "left").select(
        "symbol", F.coalesce("seed", F.pmod("key", SUFFIX_BUCKETS))
    )
    groups = bigrams.assignment(
        spark.range(END + 1).selectExpr("id AS symbol", "id AS class").union(groups)
    )
    class_of = exchange(
        bigrams.between(groups, END + 1 + len(seeds)), classes, sweeps, END
    )
    class_of = array_sql(f"{class_id}S" for class_id in class_of)
    return write_to_staging(
        groups.selectExpr(
            "block", f"transform(classes, own -> {class_of}[own]) AS classes"
        ),
        "classes",
    )


def _collect_common_symbols(
    common_df: DataFrame, frequent_df: DataFrame
) -> tuple[np.ndarray, ...]:
    """Collect the keys, counts and symbols of the words in ``common_df``, sorted by unsigned key."""
    common_df = common_df.join(
        frequent_df.select("key", "symbol").hint("shuffle_hash"), "key", "left"
    )
    common_df = common_df.selectExpr(
        "key", "n", f"int(coalesce(symbol, pmod(key, {SUFFIX_BUCKETS})))"
    ).toArrow()
    keys, counts, symbols = (column.to_numpy() for column in common_df.columns)
    order = np.argsort(keys := keys.view(np.uint64))
    return keys[order], counts[order], symbols[order]


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    seed_words: int = 2048,
    common_words: int = 1 << 20,
    sweeps: int = 6,
) -> ClassModel:
    """Fit a model on all words and bigrams in ``docs``, including duplicate rows. Empty input gives no vocabulary.

    Text is never truncated. Word counts, bigram counts and class assignments stay distributed. ``seed_words`` only
    affects initialization; the exchange algorithm still runs over all frequent words. At most ``common_words`` words
    are collected and sent to the executors with their counts and classes, purely as an optimization to avoid joins.
    """
    texts = docs.select(sanitize_text())
    total = F.sum("n").alias("n")
    counts_df = write_to_staging(
        texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(total),
        "word-counts",
    )
    histogram = (
        counts_df.groupBy(F.pmod("key", SUFFIX_BUCKETS), F.length(F.bin("n")))
        .count()
        .collect()
    )
    suffix_buckets, bit_lengths, n_types = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )

    cutoff_bits = next(
        bits for bits in range(64) if n_types[bit_lengths > bits].sum() <= common_words
    )
    # Assign symbol IDs to frequent words in unsigned key order.
    frequent_df = positions(
        counts_df.filter(F.col("n") >= MIN_FREQUENT_WORD_COUNT),
        [F.col("key").bitwiseXOR(-(2**63))],
    )
    frequent_df = write_to_staging(
        frequent_df.selectExpr("key", "n", f"bigint(position) + {END + 1} AS symbol"),
        "frequent-words",
    )
    common_df = counts_df.filter(F.col("n") >= 2**cutoff_bits)
    n_symbols = END + 1 + frequent_df.count()
    keys, common_counts, symbols = _collect_common_symbols(common_df, frequent_df)
    lexicon = _Lexicon(
        KeySet(keys), symbols, END + 1 + (symbols > END).sum() == n_symbols
    )

    suffix_counts_df = (
        counts_df.filter(F.col("n") < MIN_FREQUENT_WORD_COUNT)
        .groupBy(F.pmod("key", SUFFIX_BUCKETS))
        .agg(total)
    )
    symbol_counts_df = (
        frequent_df.select("symbol", "n")
        .union(suffix_counts_df)
        .union(docs.selectExpr(str(END), "count(*)"))
    )
    bigrams = count_bigrams(
        _prepare_texts(docs, lexicon, frequent_df),
        lexicon.bigrams,
        n_symbols,
        symbol_counts_df,
    )
    assignment = _init_word_classes(bigrams, frequent_df, classes, seed_words, sweeps)
    assignment, class_bigrams = bigrams.exchange(assignment, classes, sweeps)

    symbol_classes_df = bigrams.listed(assignment)
    suffix_classes = (
        symbol_classes_df.filter(F.col("symbol") <= END)
        .toArrow()
        .sort_by("symbol")["class"]
        .to_numpy()
    )
    class_of = np.append(suffix_classes, np.arange(classes))
    frequent_df = frequent_df.join(symbol_classes_df.hint("shuffle_hash"), "symbol")
    frequent_df = write_to_staging(
        frequent_df.selectExpr("key", f"bigint(class) + {END + 1} AS symbol"),
        "word-classes",
    )
    lexicon = replace(
        lexicon, symbols=_collect_common_symbols(common_df, frequent_df)[2]
    )

    # As in Good-Turing smoothing, estimate the weight of unseen words from the number of words seen once.
    unseen_weights = (
        np.bincount(suffix_buckets, n_types * (bit_lengths == 1), SUFFIX_BUCKETS) + 1.0
    )
    class_counts = class_bigrams.sum(axis=1)
    emission_totals = class_counts + np.bincount(
        class_of[: END + 1], np.append(unseen_weights, 1), classes
    )
    transitions = (
        class_bigrams + TRANSITION_PRIOR * emission_totals / emission_totals.sum()
    ) / (class_counts[:, None] + TRANSITION_PRIOR)
    emission_totals[class_of[END]] = 1
    transition_scores = np.log10(
        np.where(emission_totals > 0, transitions, 1) / np.maximum(emission_totals, 1)
    )

    n_texts = int(class_counts[class_of[END]])
    broadcast_model = _BroadcastModel(
        lexicon, common_counts, n_texts, class_of, transition_scores
    )
    return ClassModel(
        counts_df,
        frequent_df,
        int(class_counts.sum()),
        int(n_types.sum()) + (n_texts > 0),
        unseen_weights,
        broadcast_model,
    )
