"""Detects license names and notices in text by diagonal voting, using only built-in functions.

Each word k-gram in a document is joined on its hash to its occurrences in the templates. An exact
copy of a template puts all its hits on one diagonal (document position minus template offset);
word insertions and deletions shift later hits to a nearby diagonal. Hits are therefore grouped by
diagonal, nearby diagonals are merged into spans, and each span is verified against the actual words.

The corpus is scanned once. Only hits are shuffled, by document, and all later steps reuse that
partitioning.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.llm.documents import (
    ascii_lower,
    document_key,
    repartition_if_small,
    sanitize_text,
)
from tallyward.llm.license_templates import BASE_PHRASES, NOTICES, Template

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A template with fewer words produces a single, shorter gram.
GRAM_WORDS = 3

# Template grams are broadcast; this limit keeps the table to a few megabytes.
MAX_TEMPLATE_GRAMS = 100_000


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[Template] = BASE_PHRASES,
    notices: Sequence[Template] = NOTICES,
    max_drift: int = 5,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return the licenses mentioned in each document.

    Text is ASCII-lowercased and split on non-alphanumeric ASCII characters; word positions are
    zero-based. A modified notice matches if no edit inserts or deletes more than ``max_drift``
    words and at least ``min_coverage`` of its words appear in order. The result has ``doc_id`` and:

    - ``n_words``: the word count;
    - ``n_base``: the number of ``phrases`` matches, with their minimum and maximum start positions
      in ``first_word`` and ``last_word`` (null if none) and their labels in ``base_labels``;
    - ``labels``: also includes ``notices`` matches; both label lists are sorted and comma-separated;
    - ``score``: the highest coverage of a matched template, or 0 if none match;
    - ``spans``: the ``start``, exclusive ``end``, ``label`` and ``coverage`` of each match.

    Null text is treated as empty. Documents are keyed by id and text, so duplicate rows produce one
    row, and different texts with null or reused ids stay separate. Empty input gives an empty result.
    """
    grams = _build_template_grams(phrases, notices)
    hits = _find_gram_hits(
        repartition_if_small(docs),
        _broadcast_grams(docs.sparkSession, grams),
        {g["width"] for g in grams},
    )
    spans = _group_hits_into_spans(hits.repartition("key"), max_drift)

    required_coverage = F.when(F.col("template.is_exact"), 1.0).otherwise(min_coverage)
    is_match = F.col("chain.has_keyword") & (F.col("coverage") >= required_coverage)
    is_base_match = is_match & F.col("template.is_base")
    start = F.col("chain.start").cast("long")
    label = F.col("template.label")

    def collect_labels(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, label))), ",")

    match_span = F.struct("chain.start", "chain.end", "template.label", "coverage")
    summary = spans.groupBy("key", "n_words").agg(
        F.count_if(is_base_match).alias("n_base"),
        F.min(F.when(is_base_match, start)).alias("first_word"),
        F.max(F.when(is_base_match, start)).alias("last_word"),
        collect_labels(is_base_match).alias("base_labels"),
        collect_labels(is_match).alias("labels"),
        F.max(F.when(is_match, F.col("coverage")).otherwise(0.0)).alias("score"),
        F.sort_array(F.collect_list(F.when(is_match, match_span))).alias("spans"),
    )
    return summary.select("key.doc_id", *summary.columns[1:])


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _build_template_grams(
    phrases: Sequence[Template], notices: Sequence[Template]
) -> list[dict]:
    grams = []
    for template_index, template in enumerate([*phrases, *notices]):
        words = _tokenize(template.text)
        width = min(GRAM_WORDS, len(words))
        keyword = _tokenize(template.keyword or template.text)[:width]
        ngrams = [
            words[offset : offset + width] for offset in range(len(words) - width + 1)
        ]
        if not words or keyword not in ngrams:
            raise ValueError(
                f"A template needs words, and a keyword {width} of them: {template}"
            )
        metadata = {
            "number": template_index,
            "label": template.label,
            "size": len(words),
            "is_base": template_index < len(phrases),
            "is_exact": template.keyword is None,
        }
        grams += [
            {
                "template": metadata,
                "offset": offset,
                "width": width,
                "wording": " ".join(ngram),
                "is_keyword": ngram == keyword,
            }
            for offset, ngram in enumerate(ngrams)
        ]
    return grams


def _broadcast_grams(spark: SparkSession, grams: list[dict]) -> DataFrame:
    if not 0 < len(grams) <= MAX_TEMPLATE_GRAMS:
        raise ValueError(
            f"Scan for 1 to {MAX_TEMPLATE_GRAMS} template grams at a time."
        )
    # xxhash64 ignores nulls, so null padding does not change the hash of a short gram.
    words = (F.get(F.split("wording", " "), position) for position in range(GRAM_WORDS))
    grams_df = spark.createDataFrame(pa.Table.from_pylist(grams))
    return F.broadcast(grams_df.withColumn("hash", F.xxhash64(*words)))


def _find_gram_hits(
    docs: DataFrame, template_grams: DataFrame, widths: set[int]
) -> DataFrame:
    """Return k-grams whose hash matches a template gram, keeping at least one row per document."""
    words = F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(WORD), 0)
    n_words = F.size("words")
    shifted_words = (
        F.slice("words", n + 1, n_words).alias(f"word{n}") for n in range(GRAM_WORDS)
    )
    gram_words = [F.col(f"gram.word{n}") for n in range(GRAM_WORDS)]
    hashes = F.array(*(F.xxhash64(*gram_words[:width]) for width in sorted(widths)))
    doc_grams = (
        docs.select(document_key().alias("key"), words.alias("words"))
        .select(
            "key",
            n_words.cast("long").alias("n_words"),
            F.arrays_zip(*shifted_words).alias("grams"),
        )
        .select("key", "n_words", F.posexplode_outer("grams").alias("place", "gram"))
        .withColumn("hash", F.explode(hashes))
    )
    gram_text = F.array_join(F.slice(F.array(*gram_words), 1, F.col("width")), " ")
    is_equal = (gram_text == F.col("wording")).alias("is_equal")
    return (
        doc_grams.join(template_grams, "hash", "left")
        .filter("template IS NOT NULL OR coalesce(place, 0) = 0")
        .select(
            "key",
            "n_words",
            "template",
            (F.col("place") - F.col("offset")).alias("diagonal"),
            F.struct("place", "offset", "width", "is_keyword", is_equal).alias("vote"),
        )
    )


def _group_hits_into_spans(hits: DataFrame, max_drift: int) -> DataFrame:
    """Merge each run of nearby diagonals into one row with its ``chain`` and ``coverage``."""
    group_cols = ["key", "n_words", "template"]
    diagonals = hits.groupBy(*group_cols, "diagonal").agg(
        F.collect_set("vote").alias("votes")
    )
    diagonal_window = Window.partitionBy(*group_cols).orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    merged = (
        diagonals.withColumn(
            "is_apart", F.col("template.is_exact") | (drift > max_drift)
        )
        .withColumn("span", F.count_if("is_apart").over(diagonal_window))
        .groupBy(*group_cols, "span")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )
    verified = merged.select(*group_cols, _chain_matches(F.col("votes")).alias("chain"))
    return verified.withColumn(
        "coverage", F.col("chain.words") / F.col("template.size")
    )


def _chain_matches(votes: Column) -> Column:
    """Chain the votes whose words match exactly and that advance in both document and template."""

    def extend_chain(chain: Column, vote: Column) -> Column:
        doc_end = vote["place"] + vote["width"]
        template_end = vote["offset"] + vote["width"]
        n_added = F.least(
            vote["width"], doc_end - chain["end"], template_end - chain["reached"]
        )
        extended = F.struct(
            F.coalesce(chain["start"], vote["place"]).alias("start"),
            doc_end.alias("end"),
            template_end.alias("reached"),
            (chain["words"] + n_added).alias("words"),
            (chain["has_keyword"] | vote["is_keyword"]).alias("has_keyword"),
        )
        return F.when(vote["is_equal"] & (n_added > 0), extended).otherwise(chain)

    chain_schema = "struct<start: long, end: long, reached: long, words: long, has_keyword: boolean>"
    return F.aggregate(
        votes, F.expr("struct(NULL, 0, 0, 0, false)").cast(chain_schema), extend_chain
    )
