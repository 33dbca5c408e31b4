"""SQL expressions that generate candidate PII spans and extract their format and context features.

The regex patterns run in linear time and constant stack space, even on very long runs of digits or letters.
"""

from dataclasses import dataclass
from itertools import groupby

from forecourt.functions.sql import array_sql, text_literal
from forecourt.llm.spans import bind_variables, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
BASE_PII_KINDS = PII_KINDS[:4]
CONTEXT_CHARACTERS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex that generates candidates of one PII kind.

    ``pattern`` only runs on texts that pass the cheaper ``guard`` prefilter. If ``base`` is set, valid matches are
    always accepted.
    """

    kind: str
    pattern: str
    guard: str = "body RLIKE '[0-9]'"
    base: bool = False


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(body, '@')",
        base=True,
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[\[(]at[\])] ?| at | @ )[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,5}",
        " OR ".join(
            f"contains(body, '{separator}')" for separator in ("[at]", "(at)", " @ ")
        )
        + " OR contains(body, 'dot') AND body RLIKE "
        + text_literal(r"(?<!\w)dot(?!\w)"),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", base=True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", base=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        "contains(body, ':')",
    ),
    CandidateGenerator(
        "card", r"\d(?<!\w\d)\d{3}(?:(?:[ .-]?\d{4}){3}|[ .-]?\d{6}[ .-]?\d{5})(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        r"(?=[\d+(])(?<![\w.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ .-]?)\d{3,4}[ .-]?\d{4}(?![.-]?\d|\w)",
    ),
    CandidateGenerator("phone", r"0(?<![\w.]0)\d(?:[ .]\d\d){4}(?!\w)"),
    CandidateGenerator(
        "iban", r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator("national_id", r"\d(?<![\w-]\d)\d\d([ -]?)\d\d\1\d{4}(?![\w-])"),
)

# Keywords that indicate each PII kind, followed by keywords and units that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|login|logged",
    "card": "card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|téléphone|telefon|teléfono",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "national_id": "ssn|social security|taxpayer|national id",
}
NON_PII_KEYWORDS = "order|invoice|serial|part|sku|isbn|version|build|tracking|ticket|reference|checksum|total|model"
UNITS = "km|kg|mb|gb|ms|bytes|units|views|dollars|euros|usd|eur"


def _rlike_sql(value: str, pattern: str) -> str:
    return f"{value} RLIKE {text_literal(pattern)}"


def _case_by_kind_sql(exprs_by_kind: dict[str, str]) -> str:
    return f"CASE c.kind {' '.join(f'WHEN {kind!r} THEN {expr}' for kind, expr in exprs_by_kind.items())} END"


def _keyword_distance_sql(keywords: str) -> str:
    """Return SQL for the distance in characters from the nearest preceding keyword to candidate ``c``.

    Defaults to the full context length if no keyword is found.
    """
    prefix_pattern = text_literal(rf"(?isU)^.*\b(?:{keywords})\b")
    return f"length(regexp_replace(lpad(c.before, {CONTEXT_CHARACTERS}), {prefix_pattern}, ''))"


_LUHN_CHECK_SQL = (
    "aggregate(transform(split(reverse(c.digits), ''), (digit, n) -> "
    "IF(n % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit >= '5'))), 0, (a, b) -> a + b) % 10 = 0"
)
_MOD_97_CHECK_SQL = (
    "aggregate(split(replace(concat(substring(c.value, 5), left(c.value, 4)), ' '), ''), 0, (rest, sign) -> "
    "(rest * IF(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97) = 1"
)

# Whether candidate ``c`` passes the range, length or checksum validation for its kind.
IS_VALID_SQL = _case_by_kind_sql(
    {
        "email": _rlike_sql("c.value", r"@|[\[(]at[\])]|\bdot\b"),
        "ip": _rlike_sql(
            "c.value", r"^(?:0*(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.|$)){4}$|::|(?::\w+){7}"
        ),
        "card": f"IF(length(c.digits) BETWEEN 13 AND 19, {_LUHN_CHECK_SQL}, false)",
        "phone": "length(c.digits) BETWEEN 9 AND 15",
        "iban": _MOD_97_CHECK_SQL,
        "national_id": _rlike_sql("c.digits", r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)"),
    }
)

FEATURES = {
    **{f"is_{kind}": f"c.kind = '{kind}'" for kind in PII_KINDS},
    "valid": IS_VALID_SQL,
    "digits": "length(c.digits)",
    "separators": "regexp_count(c.value, '[ .:()-]+')",
    "dialled": _rlike_sql("c.value", "^[+(0]"),
    "first_digit": "ascii(c.digits)",
    "cue_distance": "to_cue",
    "other_cue_distance": "to_other",
    "nearer_cue": "sign(to_other - to_cue)",
    "unit": _rlike_sql("c.after", rf"(?i)^ ?(?:{UNITS})\b"),
}


def feature_array_sql() -> str:
    """Return SQL for the array of ``FEATURES`` of candidate ``c``."""
    return bind_variables(
        array_sql(f"double({sql})" for sql in FEATURES.values()),
        to_cue=_case_by_kind_sql(
            {
                kind: _keyword_distance_sql(keywords)
                for kind, keywords in CONTEXT_KEYWORDS.items()
            }
        ),
        to_other=_keyword_distance_sql(NON_PII_KEYWORDS),
    )


def _candidates_sql(generator: CandidateGenerator) -> str:
    pattern = text_literal(generator.pattern)
    candidate_sql = (
        f"named_struct('start', stops[i] - length(value), 'end', stops[i], 'kind', '{generator.kind}', "
        f"'base', {generator.base}, 'value', value, 'digits', regexp_replace(value, '[^0-9]+', ''), "
        f"'before', right(gaps[i], {CONTEXT_CHARACTERS}), 'after', left(gaps[i + 1], {CONTEXT_CHARACTERS}))"
    )
    spans_sql = bind_variables(
        f"transform(found, (value, i) -> {candidate_sql})",
        gaps=f"split(body, {pattern})",
        strides="transform(found, (value, i) -> length(gaps[i]) + length(value))",
        stops=prefix_scan("strides", "{} + {}"),
    )
    return bind_variables(
        f"IF(size(found) = 0, array(), {spans_sql})",
        found=f"regexp_extract_all(body, {pattern}, 0)",
    )


def candidates() -> str:
    """Return SQL for all candidate spans in ``text``. Spans from different generators may overlap."""
    guarded_exprs = (
        f"IF({guard}, concat({', '.join(map(_candidates_sql, generators))}), array())"
        for guard, generators in groupby(
            CANDIDATE_GENERATORS, lambda generator: generator.guard
        )
    )
    return bind_variables(
        f"concat({', '.join(guarded_exprs)})",
        body="coalesce(make_valid_utf8(text), '')",
    )
