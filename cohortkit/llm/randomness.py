"""Statistical tests for whether a token was sampled uniformly at random from its encoding's alphabet.

Each test returns a p-value under that null hypothesis, so generated keys score uniformly between 0 and 1, while
words, identifiers and placeholders score near 0. All tests are implemented as native Spark expressions.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.llm.expressions import let


@dataclass(frozen=True)
class Encoding:
    """A token encoding, with its alphabet ordered by symbol value and the regex used to detect it."""

    name: str
    alphabet: str
    pattern: str


_BASE62 = string.ascii_uppercase + string.ascii_lowercase + string.digits

# The first matching pattern determines a token's encoding. Single-case words without digits fall through to base62,
# where they fail because of missing character classes. Digit-only tokens fail as hex for the same reason.
ENCODINGS = (
    Encoding("hex", string.digits + "abcdef", "[0-9a-f]+"),
    Encoding("upper hex", string.digits + "ABCDEF", "[0-9A-F]+"),
    Encoding("base32", string.ascii_uppercase + "234567", "(?=.*[2-7])[A-Z2-7]+"),
    Encoding("base36", string.digits + string.ascii_lowercase, "(?=.*[0-9])[0-9a-z]+"),
    Encoding(
        "upper base36", string.digits + string.ascii_uppercase, "(?=.*[0-9])[0-9A-Z]+"
    ),
    Encoding("base62", _BASE62, "[A-Za-z0-9]+"),
    Encoding("base64", _BASE62 + "+/", ".+"),
)

_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
    "+/",
)


def assess_randomness(token: Column) -> Column:
    """Return a struct with the inferred `encoding` and test p-values for a token of letters, digits and + / - _.

    `symbols` and `classes` are chi-squared uniformity tests over individual symbols and over character classes
    (digits, uppercase, lowercase and punctuation). `runs` is a runs test on the lower and upper halves of the
    alphabet, and `serial` tests the correlation of adjacent values. `p` is the Bonferroni-corrected minimum.
    """

    def infer_and_test(text: Column) -> Column:
        cases = (
            F.when(text.rlike(f"^{encoding.pattern}$"), _encoding_to_struct(encoding))
            for encoding in ENCODINGS
        )
        return let(F.coalesce(*cases), lambda encoding: decode_and_test(text, encoding))

    def decode_and_test(text: Column, encoding: Column) -> Column:
        values = F.transform(
            F.split(text, ""), lambda symbol: F.instr(encoding["alphabet"], symbol) - 1
        )
        return let(values, lambda bound_values: run_tests(text, encoding, bound_values))

    def run_tests(text: Column, encoding: Column, values: Column) -> Column:
        n_symbols = F.length(encoding["alphabet"])
        return F.struct(
            encoding["name"].alias("encoding"),
            _symbol_uniformity_p_value(text, encoding["alphabet"]).alias("symbols"),
            _class_uniformity_p_value(text, encoding["class_shares"]).alias("classes"),
            _runs_test_p_value(values, n_symbols).alias("runs"),
            _serial_correlation_p_value(values, n_symbols).alias("serial"),
        )

    def add_combined_p_value(results: Column) -> Column:
        p_values = [results[name] for name in ("symbols", "classes", "runs", "serial")]
        return results.withField(
            "p", F.least(len(p_values) * F.least(*p_values), F.lit(1.0))
        )

    return let(
        let(F.translate(token, "-_", "+/"), infer_and_test), add_combined_p_value
    )


def _encoding_to_struct(encoding: Encoding) -> Column:
    shares = [
        len(set(chars) & set(encoding.alphabet)) / len(encoding.alphabet)
        for chars in _CHARACTER_CLASSES
    ]
    fields = {
        "name": encoding.name,
        "alphabet": encoding.alphabet,
        "class_shares": shares,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _symbol_uniformity_p_value(text: Column, alphabet: Column) -> Column:
    n, k = F.octet_length(text), F.length(alphabet)
    squares = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (n - F.octet_length(F.replace(text, symbol))) ** 2,
    )
    # The statistic moves in steps of 2k/n, which matters for short tokens. Apply a half-step continuity correction.
    return _chi_squared_tail((_array_sum(squares) - 1) * k / n - n, k - 1)


def _class_uniformity_p_value(text: Column, shares: Column) -> Column:
    n = F.octet_length(text)
    counts = F.array(
        *(
            n - F.octet_length(F.translate(text, chars, ""))
            for chars in _CHARACTER_CLASSES
        )
    )

    def chi_squared_term(count: Column, share: Column) -> Column:
        return F.when(
            share > 0,
            F.greatest(F.abs(count - n * share) - 0.5, F.lit(0)) ** 2 / (n * share),
        ).otherwise(0)

    n_classes = F.size(F.filter(shares, lambda share: share > 0))
    return _chi_squared_tail(
        _array_sum(F.zip_with(counts, shares, chi_squared_term)), n_classes - 1
    )


def _adjacent_pair_statistic(values: Column, pair_fn) -> Column:
    n_pairs = F.size(values) - 1
    return _array_sum(
        F.zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), pair_fn)
    ) / F.sqrt(n_pairs)


def _runs_test_p_value(values: Column, k: Column) -> Column:
    # Adjacent symbols fall in different halves of the alphabet with probability 1/2, independently of other pairs.
    z = _adjacent_pair_statistic(
        values, lambda a, b: F.when((2 * a < k) == (2 * b < k), -1).otherwise(1)
    )
    return 2 * _normal_tail(F.abs(z))


def _serial_correlation_p_value(values: Column, k: Column) -> Column:
    mean, variance = (k - 1) / 2, (k * k - 1) / 12
    return 2 * _normal_tail(
        F.abs(
            _adjacent_pair_statistic(values, lambda a, b: (a - mean) * (b - mean))
            / variance
        )
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function using the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function using the Borjesson-Sundberg formula.

    The relative error stays below 0.3% far into the tail.
    """

    def compute_tail(bound_z: Column) -> Column:
        x = F.abs(bound_z)
        upper_tail = F.exp(-x * x / 2) / (
            math.sqrt(2 * math.pi) * (0.661 * x + 0.339 * F.sqrt(x * x + 5.51))
        )
        return F.when(bound_z >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, compute_tail)
