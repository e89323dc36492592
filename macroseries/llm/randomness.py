"""Statistical randomness tests for short tokens, implemented as column expressions.

A token's encoding is inferred from its characters. Four tests then check whether it is consistent
with independent, uniform draws from that alphabet: chi-squared over symbols, chi-squared over
character classes (which has power even when a token is too short to contain most symbols), runs
above and below the alphabet's midpoint, and serial correlation. Fisher's method combines them.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroseries.functions.columns import bind
from macroseries.llm.arrays import total


class Encoding(NamedTuple):
    """An alphabet and how much each character of an ordinary token adds to Fisher's statistic."""

    alphabet: str
    ordinary_evidence: float
    needs_digit: bool = True


_ALPHANUMERIC = ascii_uppercase + digits + ascii_lowercase
# Ordered narrowest first. Single-case encodings require a digit so plain words do not match them.
ENCODINGS = {
    "decimal": Encoding(digits, 1.0),
    "hex": Encoding(digits + "abcdef", 1.5),
    "upper-case hex": Encoding(digits + "ABCDEF", 1.5),
    "base32": Encoding(ascii_uppercase + "234567", 0.8),
    "base36": Encoding(digits + ascii_lowercase, 0.8),
    "upper-case base36": Encoding(digits + ascii_uppercase, 0.8),
    "base62": Encoding(_ALPHANUMERIC, 1.6, needs_digit=False),
    "base64": Encoding("+/" + _ALPHANUMERIC, 1.6, needs_digit=False),
    "base64url": Encoding("-_" + _ALPHANUMERIC, 1.6, needs_digit=False),
    "mixed": Encoding("+/-_" + _ALPHANUMERIC, 1.6, needs_digit=False),
}

_CHAR_CLASS_PATTERNS = ("[A-Z]", "[a-z]", "[^A-Za-z]")
# Four tests give Fisher's statistic eight degrees of freedom.
_DEGREES_OF_FREEDOM = 8
# Correlation of the runs and serial scores on uniform symbols. Fisher's method needs it removed.
_RUNS_TO_SERIAL = -0.75


def _log_upper_tail(score: Column) -> Column:
    """Approximate the standard normal ln P(Z > score) to 0.3% (Börjesson and Sundberg, 1979)."""

    def log_sf(z: Column) -> Column:
        denominator = 0.661 * z + 0.339 * F.sqrt(z * z + 5.51)
        return -z * z / 2 - F.log(math.sqrt(2 * math.pi) * denominator)

    return bind(
        score,
        lambda z: F.when(z >= 0, log_sf(z)).otherwise(F.log1p(-F.exp(log_sf(-z)))),
    )


def _chi_squared_score(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * F.greatest(dof, F.lit(1)))
    return (F.cbrt(4.5 * statistic * variance) - 1 + variance) / F.sqrt(variance)


def infer_encoding(token: Column) -> Column:
    """Return the `alphabet` and `ordinary_evidence` of the narrowest encoding matching a token."""
    candidates = []
    for alphabet, evidence, needs_digit in ENCODINGS.values():
        pattern = f"^{'(?=.*[0-9])' * needs_digit}[{re.escape(alphabet)}]+$"
        fields = F.lit(alphabet).alias("alphabet"), F.lit(evidence).alias(
            "ordinary_evidence"
        )
        candidates.append(F.when(token.rlike(pattern), F.struct(*fields)))
    return F.coalesce(*candidates)


def score_randomness(token: Column, alphabet: Column) -> Column:
    """Return `symbols`, `classes`, `runs` and `serial` scores, standard normal for random tokens."""
    n = F.length(token).cast("double")
    k = F.length(alphabet).cast("double")

    def chi2_term(observed: Column, expected: Column) -> Column:
        return F.when(expected > 0, (observed - expected) ** 2 / expected)

    symbol_terms = F.transform(
        F.split(alphabet, ""),
        lambda symbol: chi2_term(n - F.length(F.replace(token, symbol)), n / k),
    )
    class_terms = F.array_compact(
        F.array(
            *(
                chi2_term(
                    F.regexp_count(token, pattern),
                    n / k * F.regexp_count(alphabet, pattern),
                )
                for pattern in map(F.lit, _CHAR_CLASS_PATTERNS)
            )
        )
    )
    # Offset by 0.25 so that no symbol falls exactly on the alphabet's midpoint.
    centred = F.transform(
        F.split(token, ""), lambda c: F.position(c, alphabet) - k / 2 - 0.25
    )
    adjacent_products = bind(
        centred,
        lambda x: F.array_compact(
            F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: a * b)
        ),
    )

    def compute_z_scores(products: Column) -> Column:
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        return F.struct(
            _chi_squared_score(total(symbol_terms), k - 1).alias("symbols"),
            bind(
                class_terms, lambda c: _chi_squared_score(total(c), F.size(c) - 1)
            ).alias("classes"),
            ((2 * sign_changes - (n - 1)) / F.sqrt(n - 1)).alias("runs"),
            (total(products) / ((k * k - 1) / 12) / F.sqrt(n - 1)).alias("serial"),
        )

    return bind(adjacent_products, compute_z_scores)


def ordinary_token_p_value(token: Column) -> Column:
    """Return the probability that an ordinary token of this length and encoding looks this random.

    Fisher's statistic grows with length for ordinary tokens (words, names and paths), but not for
    random ones. Its square root is approximately normal with unit variance. The same test results
    are therefore weak evidence for a short token and strong evidence for a long one. Tokens must
    have at least two characters.
    """

    def fisher_statistic(score: Column) -> Column:
        serial = (score.serial - _RUNS_TO_SERIAL * score.runs) / math.sqrt(
            1 - _RUNS_TO_SERIAL**2
        )
        z_scores = F.array(
            score.symbols, score.classes, F.abs(score.runs), F.abs(serial)
        )
        # The last two tests are two-sided, which doubles their p-values.
        return -2 * (total(F.transform(z_scores, _log_upper_tail)) + 2 * math.log(2))

    def compute_p_value(encoding: Column) -> Column:
        observed = F.greatest(
            bind(score_randomness(token, encoding.alphabet), fisher_statistic),
            F.lit(0.0),
        )
        expected = (
            _DEGREES_OF_FREEDOM - 1 + encoding.ordinary_evidence * F.length(token)
        )
        return F.exp(_log_upper_tail(F.sqrt(expected) - F.sqrt(observed)))

    return bind(infer_encoding(token), compute_p_value)


def benjamini_hochberg_cutoff(p_values: Column, false_discovery_rate: float) -> Column:
    """Return the largest p-value that is significant under Benjamini-Hochberg, or null if none."""
    significant = F.filter(
        F.sort_array(p_values),
        lambda p_value, rank: p_value * F.size(p_values)
        <= false_discovery_rate * (rank + 1),
    )
    return F.array_max(significant)
