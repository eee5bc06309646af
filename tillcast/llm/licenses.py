"""Detect license phrases and modified license notices by diagonal voting, in Spark SQL.

Every word k-gram of every text is hashed and joined to a positional index of the templates' k-grams. A hit votes for
its diagonal: its position in the text minus its position in the template. An inserted or deleted word shifts later
hits to an adjacent diagonal, so nearby diagonals are merged into bands. The span that a band covers is then verified
by its word-level edit distance to the template.
"""

import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    lag,
    levenshtein,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillcast.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_local_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MIN_FUZZY_MATCH_WORDS = 8
# The templates are broadcast, so their total length is bounded.
MAX_TEMPLATE_WORDS = 500_000
# For edit distance, each word is encoded as one character from this code point up. The base marks non-template words.
BASE_CODE_POINT = 0x10000
TEMPLATE_SCHEMA = {
    "template": "int",
    "label": "string",
    "pattern": "array<string>",
    "k": "int",
    "slack": "int",
}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Scan each row's full text for licenses, returning `doc_id`, `n_words` and `matches` sorted by position.

    A match has `start` and `stop` (zero-based word offsets, `stop` exclusive), its `template` index, its `label`, and
    a `score`: 1 minus the word edits per template word. Templates shorter than `MIN_FUZZY_MATCH_WORDS` must match
    exactly, and every occurrence is reported, including overlaps. Longer templates must reach `min_similarity`.

    A null or empty text has no words and no matches. IDs are passed through, and duplicate rows each produce a result.
    Matches with the same start are sorted shortest first. Other columns are ignored, and empty input yields no rows.
    """
    patterns = _build_patterns(docs.sparkSession, templates, min_similarity)
    ngram_sizes = sorted(
        {min(len(_tokenize(template.text)), NGRAM_SIZE) for template in templates}
    )
    hits = materialize(_find_ngram_hits(docs, patterns, ngram_sizes))
    spans = _verify_bands(
        _merge_diagonal_bands(hits.filter("template IS NOT NULL")), patterns, templates
    )
    match = struct("start", "stop", "template", "label", "score")
    matches = spans.groupBy("row_no").agg(
        array_sort(collect_list(match)).alias("matches")
    )
    result_df = hits.filter("template IS NULL").join(
        matches.hint("merge"), "row_no", "left"
    )
    return result_df.select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _build_patterns(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    """Return one row per template with its tokens, n-gram size (`k`) and maximum edit distance (`slack`)."""
    patterns = [_tokenize(template.text) for template in templates]
    if (
        not patterns
        or not all(patterns)
        or sum(map(len, patterns)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Expected templates with at least one word each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    rows = []
    for template_id, (template, words) in enumerate(
        zip(templates, patterns, strict=True)
    ):
        max_edits = (
            len(words) - math.ceil(min_similarity * len(words))
            if len(words) >= MIN_FUZZY_MATCH_WORDS
            else 0
        )
        rows.append(
            (template_id, template.label, words, min(len(words), NGRAM_SIZE), max_edits)
        )
    return create_local_df(spark, TEMPLATE_SCHEMA, rows)


def _ngram_hash(words_col: str, position_col: str, k_col: str) -> Column:
    tokens = (
        when(col(k_col) > offset, get(words_col, col(position_col) + offset))
        for offset in range(NGRAM_SIZE)
    )
    return xxhash64(k_col, *tokens)


def _find_ngram_hits(
    docs: DataFrame, patterns: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Return one row per n-gram hit, plus one sentinel row with a null `template` per document.

    The first hit of each consecutive run carries the surrounding words in `context`.
    """
    index = patterns.withColumn(
        "place", explode(sequence(lit(0), size("pattern") - col("k")))
    )
    index = index.select(
        *("template", "slack", "place"),
        size("pattern").alias("size"),
        get("pattern", col("place") - 1).alias("word_before"),
        _ngram_hash("pattern", "place", "k").alias("gram"),
    )
    lowercased = translate(
        coalesce(col("text").cast("string"), lit("")), ascii_uppercase, ascii_lowercase
    )
    tokenized_df = docs.select(
        "doc_id",
        monotonically_increasing_id().alias("row_no"),
        regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words"),
    )
    ngrams = tokenized_df.withColumn(
        "position", explode(sequence(lit(0), size("words")))
    )
    ngrams = ngrams.withColumn("k", explode(lit(ngram_sizes)))
    joined_df = ngrams.withColumn("gram", _ngram_hash("words", "position", "k")).join(
        broadcast(index), "gram", "left"
    )
    hits = joined_df.filter(
        f"template IS NOT NULL OR position = size(words) AND k = {ngram_sizes[0]}"
    )
    return hits.selectExpr(
        *(
            "row_no",
            "doc_id",
            "bigint(size(words)) AS n_words",
            "template",
            "slack",
            "size",
            "k",
            "position",
        ),
        "position - place AS diagonal",
        """CASE WHEN place = 0 OR place > 0 AND NOT get(words, position - 1) <=> word_before THEN
            array_join(slice(words, greatest(position - place - slack, 0) + 1, size + 2 * slack), ' ')
        END AS context""",
    )


def _merge_diagonal_bands(hits: DataFrame) -> DataFrame:
    """Count the votes per diagonal, and merge diagonals within the template's `slack` of each other into bands."""
    keys = ["row_no", "template", "slack", "size", "k"]
    diagonals = hits.groupBy(*keys, "diagonal").agg(
        count("*").alias("votes"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.max("context").alias("context"),
    )
    window = Window.partitionBy("row_no", "template").orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window) > col("slack")
    banded_df = diagonals.withColumn("opens_band", is_band_start).withColumn(
        "band", count_if("opens_band").over(window)
    )
    bands = banded_df.groupBy(*keys, "band").agg(
        F.sum("votes").alias("votes"),
        F.min(struct("first", "diagonal"))["diagonal"].alias("opening"),
        F.max(struct("last", "diagonal"))["diagonal"].alias("closing"),
        F.max(struct("votes", "diagonal", "context")).alias("main"),
    )
    # Count filter: each edit invalidates at most k of the template's k-grams.
    return bands.filter("votes >= size - k + 1 - k * slack")


def _verify_bands(
    bands: DataFrame, patterns: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the best span of each band, if it is within the template's maximum edit distance.

    The span's start comes from the first hit's diagonal and its end from the last hit's. A spurious hit can shift
    either boundary, so the boundaries of the diagonal with the most votes are tried as well.
    """
    max_words = max(len(_tokenize(template.text)) for template in templates)
    alphabet = lit([chr(BASE_CODE_POINT + offset) for offset in range(max_words + 1)])

    def encode_words(words: Column) -> Column:
        positions = transform(
            words, lambda word: array_position("pattern", word).cast("int")
        )
        return array_join(
            transform(positions, lambda position: get(alphabet, position)), ""
        )

    spans = bands.join(
        broadcast(patterns.select("template", "label", "pattern")), "template"
    )
    spans = spans.selectExpr(
        "*",
        "greatest(main.diagonal - slack, 0) AS origin",
        "split(main.context, ' ') AS around",
    )
    starts = expr("transform(array(opening, main.diagonal), d -> greatest(d, origin))")
    stops = expr(
        "transform(array(closing, main.diagonal), d -> least(d + size, origin + size(around)))"
    )
    spans = spans.withColumn("start", explode(array_distinct(starts)))
    spans = spans.withColumn("stop", explode(array_distinct(stops)))
    span_words = expr("slice(around, start - origin + 1, greatest(stop - start, 0))")
    spans = spans.withColumn(
        "edits", levenshtein(encode_words(span_words), encode_words(col("pattern")))
    )
    best = spans.filter("edits <= slack").groupBy(
        "row_no", "template", "band", "label", "size"
    )
    best = best.agg(F.min(struct("edits", "start", "stop")).alias("span"))
    return best.selectExpr(
        "row_no",
        "template",
        "label",
        "span.start",
        "span.stop",
        "1 - span.edits / size AS score",
    )
