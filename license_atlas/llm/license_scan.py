"""Detect each file's license from its own text, falling back to the nearest license file.

Implemented entirely with DataFrame operations. An upper bound on cosine similarity filters out
nearly all text during the scan, so only license text and paths are shuffled. Passages are
deduplicated, so each is scored once regardless of how many files contain it.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from license_atlas.llm.corpus import select_texts
from license_atlas.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    Template,
    common_templates,
)
from license_atlas.operators.groups import aggregate, last_per_key
from license_atlas.operators.joins import lookup_join, get_shuffle_partitions
from license_atlas.sources.scratch import stage

UNRECOGNIZED = "NOASSERTION"

_DIGITS = 9

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)

_SENTENCE_END = r"\R|(?<=[.!?])\s+(?=\p{Lu})"

# Keep a version such as 2.1 as one token, and normalize 2.0 to 2 and "licence" to "license".
_WORDS = r"""regexp_extract_all(replace(lower(passage), 'licenc', 'licens'),
    r'(\p{L}+|\d+(?:\.0*[1-9]\d*)?)(?:\.0+)?', 1)"""
_TERMS = """concat(words, array_compact(
    zip_with(words, slice(words, 2, size(words)), (a, b) -> concat(a, ' ', b))))"""

# Words that a notice may omit from a license's name.
_OPTIONAL = r"\b(license|version|international|universal)\b"

_LICENSE_PRIORITY = f"CASE license WHEN '{UNRECOGNIZED}' THEN 0 WHEN '{ALL_RIGHTS_RESERVED}' THEN 1 ELSE 2 END"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] | None = None,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return the `license` and its `origin` for each row of `doc_id`, `path` and `text`.

    `origin` is one of:

    - "text": a passage of the file has a TF-IDF cosine similarity of at least `min_similarity` with
      one of the `templates` (the common licenses by default) and contains its name. A single term
      shared with a longer template only counts as a match for a whole license file.
    - "directory": the license is inherited from the license file `license_path`, in the nearest
      directory at or above the file that has one.
    - "none": no license was found and the other result columns are null. This includes a null or
      empty text with no license file above it. A file without a path inherits nothing.

    Multiple matches are ranked by preferring a license over a bare "all rights reserved", then a
    full-text match over a partial one, then the higher `similarity`, then the name that sorts last.
    The same ranking, minus the full-text rule, chooses between license files in one directory.

    The license is `UNRECOGNIZED` when a passage has a template's name but not its version, when
    two versions of one license tie, or when a license file matches nothing. Files below such a
    license file inherit `UNRECOGNIZED` rather than a license from a parent directory.
    """
    templates = [
        Template(*t) for t in (common_templates() if templates is None else templates)
    ]
    num_licenses = len({template.license for template in templates})
    index = _build_template_index(files.sparkSession, templates, num_licenses)
    index = stage(index.withColumn("is_lead", _is_blocking_term(min_similarity)))
    scanned = stage(_with_passages(files, index, min_similarity))

    file_passages = scanned.selectExpr("row", "inline(passages)").withColumn(
        "passage_id", F.unhex(F.md5(F.concat_ws(":", "kind", "passage")))
    )
    unique_passages = (
        file_passages.drop("row")
        .distinct()
        .repartition(get_shuffle_partitions(file_passages), "passage_id")
    )
    passage_matches = stage(
        _match_templates(unique_passages, index, num_licenses, min_similarity)
    )
    file_matches = lookup_join(
        file_passages.drop("passage"),
        passage_matches,
        ["passage_id"],
        spread_by="row",
        how="inner",
    )
    with_best_match = scanned.drop("passages").join(
        _best_match_per_file(file_matches), "row", "left"
    )
    fallback_license = F.when(F.col("is_license_file"), UNRECOGNIZED)
    detected = stage(
        with_best_match.withColumn("license", F.coalesce("license", fallback_license))
    )

    with_nearest = lookup_join(
        detected,
        stage(_find_nearest_license_files(detected)),
        ["directory"],
        spread_by="row",
    )
    text_match_sql = "struct(license, similarity, path AS license_path)"
    return with_nearest.selectExpr(
        "doc_id",
        "path",
        f"if(license IS NULL, nearest, {text_match_sql}) AS found",
        "CASE WHEN license IS NOT NULL THEN 'text' WHEN nearest IS NOT NULL THEN 'directory' "
        "ELSE 'none' END AS origin",
    ).select("doc_id", "path", "found.*", "origin")


def _term_list_sql(index: DataFrame) -> str:
    """Format the index terms as a SQL IN list. They contain only letters, digits, dots and spaces."""
    terms = sorted({term for (term,) in index.select("term").collect()})
    return f"({', '.join(map(repr, terms)) or 'NULL'})"


def _may_match(passages_sql: str, index: DataFrame, min_similarity: float) -> str:
    """Build SQL that flags which passages in an array have enough index terms to match.

    The squared cosine similarity is at most the fraction of the passage's squared norm that comes
    from known terms. That fraction is never underestimated: no term has a higher IDF than an
    unknown one, and the squared `tf` is concave, so the known terms have the most weight when they
    are all equally frequent.
    """
    known_words_sql = _term_list_sql(index.filter("NOT contains(term, ' ')"))
    known_terms_sql = _term_list_sql(index)
    min_fraction = max(min_similarity - 10**-_DIGITS, 0) ** 2
    transforms = [
        f"passage -> {_WORDS}",
        f"words -> if(exists(words, word -> word IN {known_words_sql}), {_TERMS}, array())",
        f"terms -> struct(terms AS terms, filter(terms, term -> term IN {known_terms_sql}) AS known)",
        """s -> struct(s.terms AS terms, size(s.known) AS uses,
                       size(array_distinct(s.known)) AS known)""",
        f"""s -> s.known > 0 AND {1 - min_fraction}D * s.known * pow(1 + ln(s.uses / s.known), 2)
                 >= {min_fraction}D * (size(array_distinct(s.terms)) - s.known)""",
    ]
    return reduce("transform({}, {})".format, transforms, passages_sql)


def _with_passages(
    files: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Extract each file's `directory` and the candidate `passages` that may match a template.

    A passage of `kind` "part" is a candidate sentence, a block of such sentences including short
    gaps between them, or all blocks concatenated. The full text is considered for a "license_file",
    and for any other "file" that has at least one part.
    """
    candidate_flags_sql = _may_match(
        "sentences", index.filter("NOT is_full_text"), min_similarity
    )
    in_gap_sql = " AND ".join(
        f"(get(cued, i {sign} 1) OR get(cued, i {sign} 2))" for sign in "-+"
    )
    # Sentences never contain a newline, so it is a safe placeholder for those outside the blocks.
    masked_sql = f"transform(sentences, (sentence, i) -> if(cued[i] OR {in_gap_sql}, sentence, chr(10)))"
    blocks_sql = rf"transform(split(array_join({masked_sql}, ' '), r'\n\s*'), block -> trim(block))"
    has_blocking_term_sql = (
        f"exists({_TERMS}, term -> term IN {_term_list_sql(index.filter('is_lead'))})"
    )
    parts_sql = f"""filter(
        array_distinct(concat(
            filter(sentences, (sentence, i) -> cued[i]), blocks, array(array_join(blocks, ' ')))),
        passage -> exists(array({_WORDS}), words -> {has_blocking_term_sql}))"""
    text_may_match_sql = f"{_may_match('array(text)', index, min_similarity)}[0]"
    passages_sql = f"""concat(
        transform(parts, part -> struct('part' AS kind, part AS passage)),
        if((is_license_file OR size(parts) > 0) AND {text_may_match_sql},
           array(struct(if(is_license_file, 'license_file', 'file') AS kind, text AS passage)),
           array()))"""
    # The coalesce merges no partitions. It stops the optimizer from eagerly evaluating in-memory
    # input, which would happen before it has converted the IN lists to hash sets.
    return (
        select_texts(files, "path")
        .coalesce(2**31 - 1)
        .withColumn(
            "is_license_file",
            F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False)),
        )
        .withColumn(
            "steps",
            F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", ".")),
        )
        .withColumn("sentences", F.split("text", _SENTENCE_END))
        .withColumn("cued", F.expr(candidate_flags_sql))
        .withColumn("blocks", F.array_remove(F.expr(blocks_sql), ""))
        .withColumn("parts", F.expr(parts_sql))
        .selectExpr(
            "monotonically_increasing_id() AS row",
            "doc_id",
            "path",
            "slice(steps, 1, greatest(size(steps) - 1, 0)) AS directory",
            "is_license_file",
            f"{passages_sql} AS passages",
        )
    )


def _term_frequencies(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each unigram and bigram in each `passage`."""
    words = passages.selectExpr(*keys, f"{_WORDS} AS words")
    terms = words.selectExpr(*keys, f"explode({_TERMS}) AS term")
    return aggregate(terms, [*keys, "term"], "1 + ln(count(*)) AS tf")


def _idf_sql(doc_freq_sql: str, num_licenses: int) -> str:
    return f"(1 + ln({num_licenses + 1} / (1 + {doc_freq_sql})))"


def _build_template_index(
    spark: SparkSession, templates: list[Template], num_licenses: int
) -> DataFrame:
    """Return the `idf` across licenses and the L2-normalized `weight` per `template` and `term`.

    `marks` lists the terms of the template's name that a match must contain.
    """
    template_array = F.from_json(
        F.lit(json.dumps([template._asdict() for template in templates])),
        "array<struct<license string, wording string, name string, is_full_text boolean>>",
    )
    template_rows = (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(template_array).alias("template", "given"))
        .selectExpr("template", "given.*", "given.name AS passage")
        .withColumn("words", F.expr(_WORDS))
        .withColumn(
            "marks", F.filter(F.expr(_TERMS), lambda term: ~term.rlike(_OPTIONAL))
        )
        .withColumn("passage", F.col("wording"))
    )
    keys = ["template", "license", "is_full_text", "marks"]
    doc_freq_sql = "size(collect_set(license) OVER (PARTITION BY term))"
    weight_sql = (
        "tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template)) AS weight"
    )
    return (
        _term_frequencies(template_rows.coalesce(1), keys)
        .selectExpr("*", f"{_idf_sql(doc_freq_sql, num_licenses)} AS idf")
        .selectExpr("*", weight_sql)
    )


def _is_blocking_term(min_similarity: float) -> Column:
    """Flag each template's blocking terms. Every match contains at least one of them.

    A named template uses the first word of its name. An unnamed one uses all terms except the most
    frequent, which are excluded as long as their combined weight is too low for a match.
    """
    cumulative_weight_sql = (
        "sum(weight * weight) OVER (PARTITION BY template ORDER BY idf, term)"
    )
    reaches_threshold_sql = (
        f"round(sqrt({cumulative_weight_sql}), {_DIGITS}) >= {min_similarity}D"
    )
    return F.expr(f"coalesce(term = get(marks, 0), {reaches_threshold_sql})")


def _match_templates(
    passages: DataFrame, index: DataFrame, num_licenses: int, min_similarity: float
) -> DataFrame:
    """Return the `matches` (`license`, `similarity`) for each `passage_id` that has any.

    Each passage becomes one row with a sparse vector. It is joined to the templates whose blocking
    terms it contains, and each cosine similarity is computed within the row.
    """
    candidate_templates_sql = "collect_list(template) FILTER (WHERE is_lead) AS leads"
    template_keys = ["template", "license", "is_full_text", "marks"]
    weights_sql = "map_from_entries(collect_list(struct(term, weight))) AS weights"
    # Safe to broadcast: both are no larger than the list of templates that was passed in.
    term_lookup = F.broadcast(
        aggregate(index, ["term", "idf"], candidate_templates_sql)
    )
    template_vectors = F.broadcast(aggregate(index, template_keys, weights_sql))

    # Terms that appear in no template still contribute to the norm of the passage vector.
    tf_idf = F.expr(f"tf * coalesce(idf, {_idf_sql('1', num_licenses)})")
    passage_keys = ["passage_id", "kind"]
    terms = _term_frequencies(passages, passage_keys).join(term_lookup, "term", "left")
    passage_vectors = aggregate(
        terms.withColumn("value", tf_idf),
        passage_keys,
        "sqrt(sum(value * value)) AS length",
        "map_from_entries(collect_list(struct(term, value)) FILTER (WHERE idf > 0)) AS vector",
        "array_distinct(flatten(collect_list(leads))) AS leads",
    )
    shared_terms_sql = """filter(
        map_values(map_zip_with(vector, weights, (term, x, w) -> struct(x AS x, w AS w))),
        both -> both.x * both.w IS NOT NULL)"""
    # In ordinary text, a single shared word is not a match unless it is the template's only term.
    # Otherwise the German sentence "Mit." would match "MIT License".
    cosine_sql = f"""transform(array({shared_terms_sql}), shared ->
        if(kind = 'license_file' OR size(shared) > 1 OR round(get(shared, 0).w, {_DIGITS}) = 1,
           aggregate(shared, 0D, (total, both) -> total + both.x * both.w) / length, NULL))[0]"""
    scored = (
        passage_vectors.withColumn("template", F.explode("leads"))
        .join(template_vectors, "template")
        .filter("kind = 'license_file' OR is_full_text = (kind = 'file')")
        .withColumn("missing", F.array_except("marks", F.map_keys("vector")))
        .filter("forall(missing, mark -> mark RLIKE '[0-9]')")
        .selectExpr(
            "passage_id",
            f"if(size(missing) = 0, license, '{UNRECOGNIZED}') AS license",
            f"round({cosine_sql}, {_DIGITS}) AS similarity",
        )
    )
    matches_sql = f"filter(collect_list(struct(license, similarity)), m -> m.similarity >= {min_similarity}D)"
    return aggregate(scored, ["passage_id"], f"{matches_sql} AS matches").filter(
        "size(matches) > 0"
    )


def _best_match_per_file(file_matches: DataFrame) -> DataFrame:
    """Return the `license` and `similarity` of the best match for each `row` that has any."""
    candidates = file_matches.selectExpr(
        "row", "int(kind != 'part') AS wholeness", "inline(matches)"
    )
    sort_keys = [_LICENSE_PRIORITY, "wholeness", "similarity"]
    top_matches = aggregate(
        candidates,
        ["row"],
        f"max(struct({', '.join(sort_keys)}, license)) AS last",
        f"min(struct(-{', -'.join(sort_keys)}, license)) AS first",
    )
    format_family_sql = "regexp_replace({}.license, '-[0-9.]+$', '')".format
    is_version_tie_sql = f"first.license != last.license AND {format_family_sql('first')} = {format_family_sql('last')}"
    license_sql = f"if({is_version_tie_sql}, '{UNRECOGNIZED}', last.license) AS license"
    return top_matches.selectExpr("row", license_sql, "last.similarity")


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the `nearest` license file for each `directory` with one in it or in an ancestor."""
    license_files = files.filter("is_license_file").selectExpr(
        "directory AS ancestor", "license", "similarity", "path AS license_path"
    )
    ranked = license_files.withColumn("standing", F.expr(_LICENSE_PRIORITY))
    best_per_directory = last_per_key(
        ranked, ["ancestor"], ["standing", "similarity", "license"]
    )
    # Ancestors are looked up once per directory, not once per file.
    ancestors = (
        files.filter("directory IS NOT NULL")
        .select("directory")
        .distinct()
        .selectExpr("directory", "explode(sequence(0, size(directory))) AS depth")
        .selectExpr("*", "slice(directory, 1, depth) AS ancestor")
    )
    ancestor_licenses = lookup_join(
        ancestors, best_per_directory, ["ancestor"], "directory", how="inner"
    )
    nearest_sql = "max_by(struct(license, similarity, license_path), depth) AS nearest"
    return aggregate(ancestor_licenses, ["directory"], nearest_sql)
