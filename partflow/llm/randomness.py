"""Test whether a token looks like encoded random bytes, in DataFrame functions only.

The tests are the classic ones for random numbers (Knuth, "The Art of Computer Programming",
section 3.3.2), applied to the token's digits in the smallest encoding that can have produced it.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    cbrt,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    exp,
    floor,
    greatest,
    lit,
    log10,
    octet_length,
    position,
    regexp_count,
    replace,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
)

from partflow.llm.expressions import indices, let, total

# The alphabets of common encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "BASE36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "_-",
    "mixed": ascii_uppercase + ascii_lowercase + digits + "+/_-",
}
_CHAR_CLASS_PATTERNS = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")
# P-values are counted on a logarithmic grid, so that their distribution has a bounded size.
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def detect_encoding(token: Column) -> Column:
    """The name of the first encoding that fits.

    One with a single case must show digits and letters both, or every word and number would fit.
    """

    def fits(alphabet: str) -> Column:
        one_case = alphabet.islower() or alphabet.isupper()
        return token.rlike(
            "^" + "(?=.*[0-9])(?=.*[^0-9])" * one_case + f"[{alphabet}]+$"
        )

    return coalesce(
        *(when(fits(alphabet), name) for name, alphabet in ENCODINGS.items())
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """How likely a random token of this length and encoding is to look so regular.

    The tests are combined by the rule of Simes, which allows for their being correlated.
    """
    alphabets = create_map(
        *(lit(text) for entry in ENCODINGS.items() for text in entry)
    )

    def battery(alphabet: Column) -> Column:
        def around_middle(symbol: Column) -> Column:
            return position(symbol, alphabet) - (F.length(alphabet) + 1) / 2

        def order_tests(products: Column) -> Column:
            return array(
                _runs_test_p_value(products),
                _serial_correlation_p_value(products, F.length(alphabet)),
            )

        products = let(transform(split(token, ""), around_middle), _neighbour_products)
        uniformity = _symbol_uniformity_p_value(
            token, alphabet
        ), _class_uniformity_p_value(token, alphabet)
        return sort_array(concat(array(*uniformity), let(products, order_tests)))

    def simes(p_values: Column) -> Column:
        return array_min(
            transform(p_values, lambda p, i: p * F.size(p_values) / (i + 1))
        )

    return let(let(alphabets[encoding], battery), simes)


def p_value_bucket(p_value: Column) -> Column:
    """A p-value's step on the grid: 0 for 1, and the higher the smaller it is."""
    return floor(-log10(greatest(p_value, lit(_MIN_P_VALUE))) * _STEPS_PER_DECADE)


def compute_fdr_thresholds(tests: DataFrame, rate: float) -> DataFrame:
    """For each ``stratum`` of tests, the least ``surprise`` at which randomness is refuted.

    This is the step-up rule of Benjamini and Hochberg over all tests, with p-values rounded up to
    the grid. Strata in which nothing is refuted have no row.
    """
    stratum = Window.partitionBy("stratum")
    as_surprising = F.sum("count").over(stratum.orderBy(desc("surprise")))
    allowed = rate * as_surprising / F.sum("count").over(stratum)
    steps = tests.groupBy("stratum", "surprise").count().withColumn("allowed", allowed)
    passed = steps.where(
        F.pow(10.0, -col("surprise") / _STEPS_PER_DECADE) <= col("allowed")
    )
    return passed.groupBy("stratum").agg(F.min("surprise").alias("surprise"))


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Chi-squared test that all symbols are equally frequent."""
    length = octet_length(token).cast("double")
    size = F.length(alphabet)

    def squared_count(symbol: Column) -> Column:
        return (length - octet_length(replace(token, symbol))) ** 2

    squares = total(
        transform(array_distinct(split(token, "")), squared_count), "double"
    )
    return _chi_squared_tail(squares * size / length - length, size - 1)


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """The same test on digits, capitals, small letters and signs; it has power on short tokens."""

    def deviation(members: str) -> Column:
        share = regexp_count(alphabet, lit(members)) / F.length(alphabet)
        seen = regexp_count(token, lit(members))
        return let(
            share * F.length(token), lambda due: try_divide((seen - due) ** 2, due)
        )

    cells = array_compact(array(*map(deviation, _CHAR_CLASS_PATTERNS)))
    return let(
        cells,
        lambda terms: _chi_squared_tail(total(terms, "double"), F.size(terms) - 1),
    )


def _neighbour_products(values: Column) -> Column:
    return transform(indices(F.size(values) - 1), lambda i: values[i] * values[i + 1])


def _runs_test_p_value(products: Column) -> Column:
    """Runs above and below the middle of the alphabet: half of all steps should end one."""
    steps = F.size(products)
    ends = F.size(F.filter(products, lambda product: product < 0))
    return 2 * _normal_tail(F.abs(2.0 * ends - steps) / sqrt(steps))


def _serial_correlation_p_value(products: Column, size: Column) -> Column:
    """No symbol should say anything about the next."""
    variance = (size * size - 1) / 12
    return 2 * _normal_tail(
        F.abs(total(products, "double")) / variance / sqrt(F.size(products))
    )


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """The cube-root approximation of Wilson and Hilferty."""
    variance = 2 / (9 * freedom)
    return _normal_tail((cbrt(statistic / freedom) - 1 + variance) / sqrt(variance))


def _normal_tail(deviate: Column) -> Column:
    """The approximation of Börjesson and Sundberg, which is within 0.3 % even far out."""

    def tail(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        beyond = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z >= 0, beyond).otherwise(1 - beyond)

    return let(deviate, tail)
