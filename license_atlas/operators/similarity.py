"""Exact similarity joins on text that avoid an all-pairs comparison."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.text import trigrams
from license_atlas.operators.joins import salted_join, get_shuffle_partitions
from license_atlas.sources.scratch import stage

PATTERN = ["pattern_high", "pattern_low"]
BLOCK_LENGTH = 512

# Maps a name's maximum trigram count to its signature length. Longer names use single-trigram
# signatures, as they would otherwise generate too many.
_SIGNATURE_LENGTHS = {48: 3, 160: 2}

_FREQUENCY_BUCKETS = 2**14


def explode_wildcard_patterns(
    rows: DataFrame, text: str, within: Sequence[str] = ()
) -> DataFrame:
    """Explode a text column into one row per single-wildcard insertion or substitution.

    Two strings share a pattern if and only if their edit distance is at most one and they match
    on the `within` columns. Matching is then an equi-join on the `PATTERN` columns, which hold a
    128-bit hash of the pattern and the `within` values.

    The prefix and suffix around the wildcard are each split into full blocks, counted from the
    outer end, and a remainder. Full blocks are pre-hashed, so the cost per pattern stays bounded
    for very long strings.
    """
    passthrough_cols = [name for name in rows.columns if name not in (text, *within)]
    sides = [
        ("left", "right", "(_cut div 2)"),
        ("right", "left", "(_size - (_cut + 1) div 2)"),
    ]
    block_exprs, hash_inputs = [], list(within)
    for side, opposite, side_length in sides:
        block_exprs.append(
            f"""transform(sequence(0, _size, {BLOCK_LENGTH}), n -> struct(
                    xxhash64({side}({text}, n)) AS passed,
                    {side}({opposite}({text}, _size - n), {BLOCK_LENGTH}) AS text)) AS _{side}"""
        )
        block = f"_{side}[{side_length} div {BLOCK_LENGTH}]"
        hash_inputs += [
            f"{block}.passed",
            f"{side}({block}.text, int({side_length} % {BLOCK_LENGTH}))",
        ]

    hash_exprs = [
        f"xxhash64({n}, {', '.join(hash_inputs)}) AS {name}"
        for n, name in enumerate(PATTERN)
    ]
    # The explode greatly increases the row count, so repartition first to use all cores.
    return (
        rows.repartition(get_shuffle_partitions(rows), *within, text)
        .withColumn("_size", F.length(text))
        .selectExpr("*", *block_exprs)
        .selectExpr("*", "explode(sequence(0, 2 * _size)) AS _cut")
        .selectExpr(*passthrough_cols, *hash_exprs)
    )


def find_similar_pairs(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all pairs of distinct `name` values with trigram Jaccard similarity >= `threshold`.

    Uses prefix filtering with multi-token signatures (Wang et al., "Local similarity search for
    unstructured text", 2016). With trigrams sorted by ascending frequency, the first trigrams that
    two similar names share fall within a short prefix. Joining on three of them at once keeps the
    candidate groups small, even though each individual trigram is frequent in a large table.
    """
    min_similarity = Fraction(str(threshold))
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    # Upper bound on the symmetric difference of two similar sets, relative to their summed sizes.
    max_diff_ratio = (1 - min_similarity) / (1 + min_similarity)

    def scale_expr(amount: str, ratio: Fraction) -> str:
        return f"int(({amount}) * {ratio.numerator}L div {ratio.denominator})"

    def signature_length_expr(size: str) -> str:
        cases = " ".join(
            f"WHEN {size} <= {max_size} THEN {n}"
            for max_size, n in _SIGNATURE_LENGTHS.items()
        )
        return f"least(CASE {cases} ELSE 1 END, {size} - {scale_expr(size, max_diff_ratio)})"

    trigram_sets = stage(_trigrams_by_rarity(names))
    # The shorter name of a pair sets the signature length; the longer emits every possible length.
    shorter_signatures = _generate_signatures(
        trigram_sets,
        f"array({signature_length_expr('size')})",
        scale_expr("size", max_diff_ratio),
    )
    max_skips = scale_expr("size", 1 - min_similarity)
    lengths = f"array_distinct(transform(sequence(size - {max_skips}, size), n -> {signature_length_expr('n')}))"
    longer_signatures = _generate_signatures(trigram_sets, lengths, max_skips)

    other_signatures = shorter_signatures.selectExpr(
        "signature", "struct(name, size, bits, skipped) AS other"
    )
    max_diff = scale_expr("size + other.size", max_diff_ratio)
    max_overlap = "least(size - skipped, other.size - other.skipped)"
    candidates = (
        salted_join(
            longer_signatures, other_signatures, ["signature"], spread_by="name"
        )
        .filter("other.size < size OR (other.size = size AND other.name < name)")
        .filter(f"size + other.size - 2 * {max_overlap} <= {max_diff}")
        .filter(f"bit_count(bits ^ other.bits) <= {max_diff}")
        .selectExpr(
            "least(name, other.name) AS name_a", "greatest(name, other.name) AS name_b"
        )
        .distinct()
    )
    with_trigrams = candidates.withColumns(
        {"a": trigrams("name_a"), "b": trigrams("name_b")}
    )
    # As a generated column the overlap is computed once per pair, not pushed down into the join.
    with_overlap = with_trigrams.selectExpr(
        "*", "explode(array(size(array_intersect(a, b)))) AS shared"
    )
    jaccard = "shared / (size(a) + size(b) - shared)"
    scored = with_overlap.selectExpr("name_a", "name_b", f"{jaccard} AS similarity")
    return scored.filter(F.col("similarity") >= threshold)


def _trigrams_by_rarity(names: DataFrame) -> DataFrame:
    """Return each distinct name with its hashed `grams` (rarest first), their count and a bitmask.

    Any consistent ordering yields the same pairs; the choice only affects performance. Frequencies
    are therefore approximated with a fixed number of hash buckets and inlined as a plan literal.
    """
    hashed = stage(
        names.distinct().withColumn("grams", F.transform(trigrams("name"), _hash_gram))
    )
    buckets = hashed.select(F.explode("grams").alias("gram")).groupBy(
        _bucket(F.col("gram"))
    )
    bucket_counts = dict(buckets.count().collect())
    counts_csv = ",".join(
        str(bucket_counts.get(bucket, 0)) for bucket in range(_FREQUENCY_BUCKETS)
    )
    frequencies = F.split(F.lit(counts_csv), ",").cast("array<long>")

    def with_frequency(gram: Column) -> Column:
        return F.struct(
            F.get(frequencies, _bucket(gram)).alias("uses"), gram.alias("gram")
        )

    return hashed.select(
        "name",
        F.sort_array(F.transform("grams", with_frequency))["gram"].alias("grams"),
        F.size("grams").alias("size"),
        F.expr(
            "aggregate(grams, 0L, (bits, gram) -> bits | shiftleft(1L, gram & 63)) AS bits"
        ),
    ).filter("size > 0")


def _hash_gram(gram: Column) -> Column:
    return F.xxhash64(gram)


def _bucket(gram: Column) -> Column:
    return F.pmod(gram, F.lit(_FREQUENCY_BUCKETS)).cast("int")


def _generate_signatures(
    trigram_sets: DataFrame, lengths: str, max_skips: str
) -> DataFrame:
    """Generate a signature for each trigram subsequence that skips at most `max_skips` trigrams."""
    signatures = trigram_sets.selectExpr(
        "*", f"explode({lengths}) AS length", "0 AS skipped", "0L AS signature"
    )
    for step in range(max(_SIGNATURE_LENGTHS.values())):
        skips = f"explode(sequence(skipped, if({step} < length, {max_skips}, skipped)))"
        gram = f"if({step} < length, get(grams, {step} + skipped), NULL)"
        signatures = signatures.withColumn("skipped", F.expr(skips))
        signatures = signatures.withColumn(
            "signature", F.expr(f"xxhash64(signature, {gram})")
        )
    return signatures.select("signature", "name", "size", "bits", "skipped")
