"""Document fingerprinting with consistent weighted sampling, using only built-in Spark functions.

Based on Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010. A text is treated as a bag of
weighted terms. For each sample, a term's hash determines a grid with a Gamma(2, 1) step and a uniform offset, plus a
Gamma(2, 1) scale. The sample is the term, together with its grid cell, that minimises the ratio of the scale to the
grid point above its weight. The probability that two texts match on a sample equals their generalised Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

import random
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    exp,
    explode_outer,
    expm1,
    floor,
    lit,
    log,
    log1p,
    lpad,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    shiftrightunsigned,
    sort_array,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

_DIGITS = 4
_SPACE = r"[\x09-\x0D]"
_REPEATED_WORD_PATTERN = r"([^ ]++)(?: \1(?![^ ]))*+"


def damped_count(count: Column) -> Column:
    """Return the sublinear term frequency ``1 + log(count)``, so frequent words do not dominate a fingerprint."""
    return 1 + log(count)


def _count_terms(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each text's ``term`` hashes and their ``count``, or one row with a null count if it has no terms.

    Sorting makes identical words adjacent, so they can be counted within the row without a shuffle.
    """
    words = sort_array(split(regexp_replace(F.lower("text"), _SPACE, " "), " "))
    runs = regexp_extract_all(array_join(words, " "), lit(_REPEATED_WORD_PATTERN), 0)
    term = substring_index("run", " ", 1)
    count = (octet_length("run") + 1) / (octet_length(term) + 1)
    exploded = documents.select(*keys, explode_outer(runs).alias("run"))
    return exploded.select(*keys, xxhash64(term).alias("term"), count.alias("count"))


def _weighted_sample_hash(term: Column, weight: Column, rng: random.Random) -> Column:
    """Return a term's hash for one sample, ``1 - exp(-scale / upper grid point)``, identifying the term and grid cell.

    The Gamma(2, 1) scale is the sum of two exponentials. The first one's fraction of that sum is uniform and
    independent of the sum, so it is reused to set the grid point above weight 1. Another uniform sets the one below.
    Their logarithms again give two exponentials, whose sum is the Gamma(2, 1) step and whose proportion is the uniform
    offset. Within that first cell the hash then reduces to the first uniform, so most terms need no logarithm.
    """
    hashes = (xxhash64(term.bitwiseXOR(rng.getrandbits(63))) for _ in range(3))
    u1, u2, lower = ((shiftrightunsigned(bits, 12) + 0.5) * 2.0**-52 for bits in hashes)
    exponential = when(weight > 1, -log1p(-u1))
    upper = 1 - log(u2) / exponential
    step = when(upper <= weight, log(upper / lower))
    cell = floor(log(weight / lower) / step)
    return coalesce(-expm1(exp(-step * cell) * -exponential), u1)


def fingerprint_texts(
    documents: DataFrame,
    id_cols: Sequence[str] = ("doc_id",),
    samples: int = 48,
    weigh: Callable[[Column], Column] = damped_count,
    seed: int = 0,
) -> DataFrame:
    """Compute a fingerprint of each full text, lower-cased and tokenised on ASCII whitespace.

    Identical texts get identical fingerprints, regardless of the other rows. Null texts and texts with no words
    share an all-dash fingerprint that matches no other. Rows with the same text and ``id_cols`` are deduplicated,
    treating nulls as equal. Other columns are ignored, and empty input returns an empty DataFrame.
    Only the fingerprints are shuffled.

    Args:
        documents: DataFrame with ``text`` and the ``id_cols``.
        id_cols: Columns that identify a document in the output.
        samples: Samples per fingerprint. Similarity estimates have a standard error of at most ``0.5 / sqrt(samples)``.
        weigh: Maps a term's count within its text to a weight, which must be at least 1.
        seed: Random seed. Fingerprints are only comparable if they use the same seed.

    Returns:
        The ``id_cols`` and ``fingerprint``, which has four hexadecimal digits per sample.
    """
    keys = {f"key_{i}": col(name) for i, name in enumerate(id_cols)} | {
        "digest": xxhash64("text")
    }
    keyed = documents.select(
        *(column.alias(name) for name, column in keys.items()), "text"
    )
    terms = _count_terms(keyed, list(keys)).withColumn(
        "weight", weigh(col("count")).cast("double")
    )

    rng = random.Random(seed)
    hashes = {
        f"bid_{i}": _weighted_sample_hash(col("term"), col("weight"), rng)
        for i in range(samples)
    }
    min_hashes = terms.groupBy(*keys).agg(
        F.count("count").alias("terms"), *(F.min(hashes[n]).alias(n) for n in hashes)
    )

    def to_hex(min_hash: Column) -> Column:
        return lpad(F.hex(pmod(xxhash64(min_hash), 16**_DIGITS)), _DIGITS, "0")

    fingerprint = array_join(transform(array(*hashes), to_hex), "")
    fingerprint = when(col("terms") > 0, fingerprint).otherwise("-" * _DIGITS * samples)
    id_exprs = (col(key).alias(name) for key, name in zip(keys, id_cols))
    return min_hashes.select(*id_exprs, fingerprint.alias("fingerprint"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    left_samples, right_samples = (
        regexp_extract_all(column, lit("." * _DIGITS), 0) for column in (left, right)
    )
    matches = zip_with(left_samples, right_samples, lambda x, y: x == y)
    return array_size(array_remove(matches, False)) / array_size(matches)
