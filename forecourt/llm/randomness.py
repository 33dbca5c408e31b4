"""SQL expressions that run statistical randomness tests on a token, using the narrowest encoding that matches it.

Each symbol is mapped to its index in the encoding's alphabet, and four statistics are computed (Knuth, TAOCP 3.3.2):

- ``uniformity``, chi-squared over all symbols, and ``balance``, chi-squared over the alphabet's four quarters,
  which retains statistical power when a token is shorter than its alphabet;
- ``runs``, the z-score of the number of transitions between the lower and upper halves of the alphabet;
- ``serial``, the z-score of the correlation between adjacent symbols.

Passing these tests does not prove randomness, since short words pass too. ``ordinary_p`` therefore reverses the null
hypothesis: it is the probability that ordinary text of the same length and encoding would look at least as random.
Runtime is linear in the token length.
"""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from forecourt.functions.sql import array_sql, text_literal
from forecourt.llm.spans import bind_variables


@dataclass(frozen=True)
class Encoding:
    """A token alphabet and its index of coincidence.

    ``coincidence`` is the probability that two symbols of an ordinary word, name or number in this encoding are equal.
    """

    name: str
    alphabet: str
    coincidence: float


# Narrowest first. The index of coincidence is about 1/15 for European languages and much higher for padded numbers.
ENCODINGS = (
    Encoding("decimal", digits, 0.14),
    Encoding("hex", digits + "abcdef", 0.14),
    Encoding("hex_upper", digits + "ABCDEF", 0.14),
    Encoding("lower", ascii_lowercase, 0.062),
    Encoding("upper", ascii_uppercase, 0.062),
    Encoding("base32", "234567" + ascii_uppercase, 0.06),
    Encoding("base36", digits + ascii_lowercase, 0.06),
    Encoding("base36_upper", digits + ascii_uppercase, 0.06),
    Encoding("letters", ascii_uppercase + ascii_lowercase, 0.045),
    Encoding("base62", digits + ascii_uppercase + ascii_lowercase, 0.045),
    Encoding("base64", "+/" + digits + ascii_uppercase + ascii_lowercase, 0.045),
    Encoding("base64url", "-_" + digits + ascii_uppercase + ascii_lowercase, 0.045),
    Encoding("mixed", "+/-_" + digits + ascii_uppercase + ascii_lowercase, 0.045),
)
# In ordinary text, the probability that three symbols match divided by that of two independent pairs both matching.
TRIPLE_EXCESS = 1.25
QUARTERS = 4


def normal_cdf(z_score: str) -> str:
    """Return SQL for the standard normal CDF, within 0.4% relative error (Börjesson and Sundberg 1979)."""
    tail_sql = "exp(-z * z / 2) / sqrt(2 * pi()) / (0.661D * abs(z) + 0.339D * sqrt(z * z + 5.51D))"
    return bind_variables("IF(z < 0, tail, 1 - tail)", z=z_score, tail=tail_sql)


def gamma_z_score(value: str, mean: str, variance: str) -> str:
    """Return SQL for the z-score of a gamma or chi-squared distributed value (Wilson and Hilferty 1931)."""
    z_score = f"(cbrt(({value}) / ({mean})) - 1 + spread) / sqrt(spread)"
    return bind_variables(z_score, spread=f"({variance}) / pow(3D * ({mean}), 2)")


def _sum(items: str, term: str) -> str:
    return f"aggregate({items}, 0D, (total, i) -> total + {term})"


def _detect_encoding_sql(token: str) -> str:
    cases = (
        f"WHEN {token} RLIKE {text_literal(f'^[{re.escape(encoding.alphabet)}]*+$')} THEN named_struct("
        f"'name', '{encoding.name}', 'alphabet', '{encoding.alphabet}', 'coincidence', {encoding.coincidence}D)"
        for encoding in ENCODINGS
    )
    return f"CASE {' '.join(cases)} END"


def randomness_tests_sql(token: str) -> str:
    """Return SQL for a struct of the token's ``encoding``, four test statistics, ``random_p`` and ``ordinary_p``.

    ``random_p`` is the smallest p-value of the four tests of uniform randomness, times four (Bonferroni correction).
    ``token`` names a string that must have at least two symbols, all from the widest encoding's alphabet.
    """
    expected_count = (
        f"n * (ceil((i + 1) * k / {QUARTERS}) - ceil(i * k / {QUARTERS})) / k"
    )
    observed_count = (
        f"size(filter(symbols, symbol -> floor(symbol * {QUARTERS} / k) = i))"
    )
    pair_indices = "sequence(1, size(symbols) - 1)"
    transition_count = _sum(
        pair_indices, "int((symbols[i - 1] < k / 2) != (symbols[i] < k / 2))"
    )
    lag_product_sum = _sum(
        pair_indices, "(symbols[i - 1] - (k - 1) / 2) * (symbols[i] - (k - 1) / 2)"
    )
    p_values = (
        normal_cdf(f"-{gamma_z_score('uniformity', 'k - 1', '2 * (k - 1)')}"),
        normal_cdf(
            f"-{gamma_z_score('balance', str(QUARTERS - 1), str(2 * QUARTERS - 2))}"
        ),
        f"2 * {normal_cdf('-greatest(abs(runs), abs(serial))')}",
    )
    # Uniformity is linear in the number of equal pairs, whose moments follow from the index of coincidence.
    coincidence = "code.coincidence"
    other_tests_dof = QUARTERS + 1
    pair_variance = f"n * (n - 1) * ({coincidence} * (1 - {coincidence}) / 2 + (n - 2) * {TRIPLE_EXCESS - 1}D * {coincidence} * {coincidence})"
    ordinary_z_score = gamma_z_score(
        "uniformity + n - k + balance + runs * runs + serial * serial",
        f"(n - 1) * k * {coincidence} + {other_tests_dof}",
        f"pow(2 * k / n, 2) * {pair_variance} + {2 * other_tests_dof}",
    )
    return bind_variables(
        "named_struct('encoding', code.name, 'uniformity', uniformity, 'balance', balance, 'runs', runs, "
        f"'serial', serial, 'random_p', least(4 * array_min({array_sql(p_values)}), 1D), "
        f"'ordinary_p', {normal_cdf(ordinary_z_score)})",
        code=_detect_encoding_sql(token),
        symbols=f"transform(split({token}, ''), sign -> instr(code.alphabet, sign) - 1)",
        n="double(size(symbols))",
        k="double(length(code.alphabet))",
        uniformity=f"""k / n * {_sum("split(code.alphabet, '')", f"pow(n - length(replace({token}, i)), 2)")} - n""",
        balance=_sum(
            f"sequence(0, {QUARTERS - 1})",
            f"pow({observed_count} - {expected_count}, 2) / ({expected_count})",
        ),
        runs=f"(2 * {transition_count} - (n - 1)) / sqrt(n - 1)",
        serial=f"{lag_product_sum} * 12 / (k * k - 1) / sqrt(n - 1)",
    )
