"""Secret detection and redaction in pure SQL, using regex rules for known formats and randomness tests for other keys.

Every long token is scored with the tests in ``forecourt.llm.randomness``. The corpus's distinct tokens are then
stratified by encoding and length, and the Benjamini-Hochberg procedure sets a p-value threshold per stratum to keep
the false discovery rate at about ``false_discoveries``. Short tokens and strata dominated by ordinary words therefore
need stronger evidence than long tokens. Only token hashes are shuffled, never the text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import text_literal
from forecourt.llm.randomness import randomness_tests_sql
from forecourt.llm.spans import bind_variables, reach, replace_spans, prefix_scan
from forecourt.llm.tables import write_to_staging

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
# For each known secret format, its regex and a SQL predicate that the matched ``value`` must satisfy.
RULES = {
    "assign": (
        _ASSIGNMENT_PATTERN,
        f"length(regexp_extract(value, {text_literal(_ASSIGNMENT_PATTERN)}, 2)) >= 12",
    ),
    "access": ("AKIA[A-Z0-9]{14,}+", "true"),
    "hex": ("[0-9a-f]{16,}+", "true"),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*RULES, RANDOM_KIND)

# Log-scale bucketing: p-values are rounded up to steps (base 10) and token lengths down to bands (base 2).
STEPS_PER_DECADE = 8
MAX_STEPS = 20 * STEPS_PER_DECADE
BANDS_PER_DOUBLING = 3


def _match_spans_sql(kind: str, pattern: str, evidence_sql: str) -> str:
    """Return SQL for one span per match of ``pattern`` in ``body``, with ``evidence`` computed from its ``value``."""
    pattern = text_literal(pattern)
    span_sql = (
        f"named_struct('start', stops[i] - length(value), 'kind', {SECRET_KINDS.index(kind)}, 'end', stops[i], "
        f"'evidence', {evidence_sql})"
    )
    spans_sql = bind_variables(
        f"transform(found, (value, i) -> {span_sql})",
        gaps=f"split(body, {pattern})",
        strides="transform(found, (value, i) -> length(gaps[i]) + length(value))",
        stops=prefix_scan("strides", "{} + {}"),
    )
    return bind_variables(
        f"IF(size(found) = 0, array(), {spans_sql})",
        found=f"regexp_extract_all(body, {pattern}, 0)",
    )


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets in text.

    Tokens of at least ``min_length`` characters are tested for randomness. ``false_alarms`` is the significance level:
    the approximate fraction of truly random tokens that fail a test.

    Null text yields no secrets, and texts and tokens are never truncated. Duplicate rows produce duplicate results
    but count only once towards the thresholds. Empty input yields no rows.
    """

    min_length: int = 16
    false_discoveries: float = 0.05
    false_alarms: float = 0.002

    def candidates(self) -> str:
        """Return SQL for the sorted candidate spans in ``text``: rule matches, and tokens with their ``evidence``.

        ``evidence`` holds the token's hash, its ``stratum`` and its bucketed p-value ``steps`` (0 if it fails a test).
        """
        steps_sql = f"floor(-{STEPS_PER_DECADE} * log10(greatest(tests.ordinary_p, 1e-{MAX_STEPS // STEPS_PER_DECADE})))"
        evidence_sql = bind_variables(
            f"named_struct('stratum', concat(tests.encoding, ':', floor({BANDS_PER_DOUBLING} * log2(length(token)))), "
            f"'steps', IF(tests.random_p < {self.false_alarms}D, 0, {steps_sql}), 'token', xxhash64(token))",
            token="rtrim('=', value)",
            tests=randomness_tests_sql("token"),
        )
        token_spans_sql = _match_spans_sql(
            RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{self.min_length},}}+={{0,2}}", evidence_sql
        )
        rule_span_exprs = (
            f"transform(filter({_match_spans_sql(kind, pattern, predicate)}, s -> s.evidence), "
            "s -> named_struct('start', s.start, 'kind', s.kind, 'end', s.end, 'evidence', NULL))"
            for kind, (pattern, predicate) in RULES.items()
        )
        return bind_variables(
            f"sort_array(concat({', '.join(rule_span_exprs)}, {token_spans_sql}))",
            body="coalesce(make_valid_utf8(text), '')",
        )

    def thresholds(self, scanned_df: DataFrame) -> DataFrame:
        """Compute the Benjamini-Hochberg threshold for each ``stratum`` in the ``candidates`` column.

        ``tested`` is the distinct token count and ``steps`` is the minimum significant value, or null if there is none.
        """
        tokens_df = (
            scanned_df.selectExpr("inline(candidates.evidence)")
            .filter("stratum IS NOT NULL")
            .distinct()
        )
        histogram_df = (
            tokens_df.groupBy("stratum", "steps")
            .count()
            .selectExpr(
                "*",
                "sum(count) OVER (PARTITION BY stratum ORDER BY steps DESC) AS as_strong",
                "sum(count) OVER (PARTITION BY stratum) AS tested",
            )
        )
        is_significant_sql = f"pow(10, -steps / {STEPS_PER_DECADE}) <= {self.false_discoveries}D * as_strong / tested"
        return histogram_df.groupBy("stratum", "tested").agg(
            F.expr(f"min(IF({is_significant_sql}, steps, NULL)) AS steps")
        )

    def _secrets(self, scanned_df: DataFrame, candidates_sql: str) -> str:
        """Return SQL that filters the candidates to secrets. Collects at most about 90 thresholds per encoding."""
        min_steps = self.thresholds(scanned_df).dropna().collect()
        min_steps = f"CAST(map({', '.join(f'{row.stratum!r}, {row.steps}' for row in min_steps)}) AS map<string, int>)"
        span_sql = f"named_struct('start', s.start, 'end', s.end, 'kind', elt(s.kind + 1, {', '.join(map(repr, SECRET_KINDS))}))"
        return bind_variables(
            f"transform(filter(chosen, (s, i) -> s.evidence IS NULL OR s.end > covered[i]), s -> {span_sql})",
            chosen=f"filter({candidates_sql}, s -> s.evidence IS NULL OR "
            f"s.evidence.steps >= try_element_at({min_steps}, s.evidence.stratum))",
            covered=reach("chosen"),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and secret ``spans``, sorted by start, then ``kind`` in ``SECRET_KINDS`` order.

        Matches of different rules may overlap. A random token is included unless it lies within a rule match.
        """
        scanned_df = write_to_staging(
            docs.selectExpr("doc_id", "string(text) AS text").selectExpr(
                *self._scan("doc_id")
            ),
            "tokens",
        )
        return scanned_df.selectExpr(
            "doc_id", f"{self._secrets(scanned_df, 'candidates')} AS spans"
        )

    def redact(self, docs: DataFrame, marker: str = "[SECRET]") -> DataFrame:
        """Replace every secret in ``text`` with ``marker``. Null text stays null."""
        secrets_sql = self._secrets(
            docs.select("text").selectExpr(*self._scan()), self.candidates()
        )
        return docs.withColumn(
            "text",
            F.expr(
                replace_spans(
                    "make_valid_utf8(text)", secrets_sql, text_literal(marker)
                )
            ),
        )

    def _scan(self, *passthrough_cols: str) -> list[str]:
        return [*passthrough_cols, f"{self.candidates()} AS candidates"]
