"""A trained address parser that tags each word using features of the word and its context."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.addresses import normalize_spacing
from license_atlas.functions.text import split_words
from license_atlas.learning.classifier import Classifier, features
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join, get_shuffle_partitions
from license_atlas.sources.scratch import release, stage

# Address components included in the standardized address, in output order.
KEPT_TAGS = ["number", "street", "suffix", "unit_type", "unit_id"]
FALLBACK_TAG = "other"

# Number of weights per tag. Training keeps about 25 copies of all weights on the driver.
NUM_FEATURES = 2**15


def _element_at_offset_sql(array: str, offset: int) -> str:
    return f"coalesce(get({array}, place + {offset}), '')"


def _concat_sql(*values: str) -> str:
    return f"concat_ws(' ', {', '.join(values)})"


_WORD_FEATURES = {
    **{
        f"word{offset:+}": _element_at_offset_sql("words", offset)
        for offset in range(-2, 3)
    },
    **{
        f"shape{offset:+}": _element_at_offset_sql("shapes", offset)
        for offset in range(-2, 3)
    },
    "shapes": _concat_sql(
        *[_element_at_offset_sql("shapes", offset) for offset in (-1, 0, 1)]
    ),
    "word_between": _concat_sql(
        _element_at_offset_sql("shapes", -1),
        _element_at_offset_sql("words", 0),
        _element_at_offset_sql("shapes", 1),
    ),
    "shape_after": _concat_sql(
        _element_at_offset_sql("words", -1), _element_at_offset_sql("shapes", 0)
    ),
    "shape_before": _concat_sql(
        _element_at_offset_sql("shapes", 0), _element_at_offset_sql("words", 1)
    ),
    "from_start": _concat_sql(_element_at_offset_sql("shapes", 0), "least(place, 4)"),
    "from_end": _concat_sql(
        _element_at_offset_sql("shapes", 0), "least(size(words) - place, 4)"
    ),
}


def _explode_words(addresses: DataFrame) -> DataFrame:
    """Explode `address` into one row per `word`, with its `word_no` and feature `tokens`."""
    masked_address = F.regexp_replace("address", r"\d", "9")
    # Word shapes distinguish digits from letters, and one- and two-letter runs from longer ones.
    shapes = F.regexp_replace("address", r"\d+", "9")
    for pattern, shape in ((r"[A-Z]{3,}", "w"), (r"[A-Z]", "a")):
        shapes = F.regexp_replace(shapes, pattern, shape)
    # Features are hundreds of times larger than the addresses, so repartition to use all cores.
    return (
        addresses.repartition(get_shuffle_partitions(addresses))
        .withColumns(
            {"words": split_words(masked_address), "shapes": split_words(shapes)}
        )
        .select("*", F.posexplode(split_words("address")).alias("place", "word"))
        .withColumns(
            {"word_no": F.col("place") + 1, "tokens": features(_WORD_FEATURES)}
        )
        .drop("address", "words", "shapes", "place")
    )


def _explode_labeled_words(labels: DataFrame) -> DataFrame:
    """Return one row per word with its `label`, for addresses with exactly one tag per word."""
    fully_tagged = F.size("tags") == F.size(split_words("address"))
    valid_labels = labels.filter(
        fully_tagged & (F.size(F.array_compact("tags")) == F.size("tags"))
    )
    return _explode_words(valid_labels).selectExpr(
        "label_id", "tokens", "element_at(tags, word_no) AS label"
    )


@dataclass(frozen=True)
class AddressTagger:
    classifier: Classifier

    @classmethod
    def train(cls, labels: DataFrame, width: int = NUM_FEATURES) -> "AddressTagger":
        """Train on the valid labeled addresses, excluding the held-out set."""
        examples = stage(_explode_labeled_words(labels.filter("NOT held_out")))
        tags = sorted(
            row.label for row in examples.select("label").distinct().collect()
        )
        classifier = Classifier.train(examples, tags or [FALLBACK_TAG], width=width)
        release(examples)
        return cls(classifier)

    def tag(self, addresses: DataFrame) -> DataFrame:
        """Return one row per word of `address`, with `word_no`, `word` and `predicted_tag`."""
        return self.classifier.predict(_explode_words(addresses), "predicted_tag")

    def quality(self, labels: DataFrame) -> dict[str, float | None]:
        """Compute word-level and address-level accuracy on the held-out set."""
        predictions = self.classifier.predict(
            _explode_labeled_words(labels.filter("held_out")), "tag"
        )
        address_stats = aggregate(
            predictions,
            ["label_id"],
            "count(*) AS words",
            "count_if(tag = label) AS good",
        )
        metrics = aggregate(
            address_stats,
            [],
            "count(*) AS rows",
            "sum(good) / sum(words) AS word_accuracy",
            "avg(int(good = words)) AS address_accuracy",
        )
        return metrics.first().asDict()

    def standardize(self, df: DataFrame) -> DataFrame:
        """Standardize addresses, including those with leading units, building names or c/o lines.

        Implements `Standardizer`. Features do not depend on digit values, so each digit is masked
        as 9 and only the distinct patterns are tagged.
        """
        normalized = df.withColumn("respaced", normalize_spacing("scrubbed"))
        with_pattern = normalized.withColumn(
            "outline", F.regexp_replace("respaced", r"\d", "9")
        )
        patterns = (
            with_pattern.select("outline")
            .distinct()
            .withColumn("address", F.col("outline"))
        )
        tag_order = F.array_position(F.lit(KEPT_TAGS), F.col("predicted_tag"))
        selected_positions = aggregate(
            self.tag(patterns).withColumn("part", tag_order),
            ["outline"],
            "sort_array(collect_list(struct(part, word_no)) FILTER (WHERE part > 0)) AS picks",
        )
        standardized_sql = (
            "array_join(transform(picks, pick -> element_at(words, pick.word_no)), ' ')"
        )
        return (
            lookup_join(
                with_pattern,
                stage(selected_positions),
                ["outline"],
                spread_by="row_ord",
            )
            .withColumn("words", split_words("respaced"))
            .withColumn(
                "address_clean",
                F.expr(f"if(size(picks) > 0, {standardized_sql}, scrubbed)"),
            )
            .drop("outline", "picks", "words")
        )
