"""Rules that reject junk documents, and the hosts that mostly serve them. Built-in functions only.

A host's share of failing documents says little while it has few. So each share is shrunk towards
the typical one with a beta prior that is fitted to all hosts (empirical Bayes), and a host is
judged by its posterior mean: a few failures do not condemn a small host, but many a large one.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, to_column, evaluate_once
from tallyward.llm.documents import (
    document_key,
    repartition_if_small,
    sanitize_text,
    exclude_documents,
)
from tallyward.operators.skew import lookup_join
from tallyward.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8

# Common English insults. They are a starting point; pass a list for your own languages.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

# The prior weighs as much as this many documents, at least and at most.
PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """The limits of the rules. A document fails a ``percent`` rule only above its limit.

    The base rules are ``min_words`` and ``repeat_percent``, the words that lie in a repeated
    window. The others count symbols, exclamation marks and ``blocked_words`` per hundred words, of
    which one alone never fails, and repeated lines per hundred lines. A host is rejected if its
    shrunk failure rate is above ``host_failure_rate``.
    """

    min_words: int = 20
    repeat_percent: float = 30
    symbol_percent: float = 10
    exclamation_percent: float = 25
    dup_line_percent: float = 35
    blocked_words: tuple[str, ...] = INSULTS
    blocked_percent: float = 0.5
    host_failure_rate: float = 0.6

    def base_failures(self) -> dict[str, Column]:
        """Whether a document fails each base rule, from its signals."""
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": _exceeds_percent("n_repeat_words", self.repeat_percent),
        }

    def failures(self) -> dict[str, Column]:
        """Whether a document fails each rule, from its signals."""
        return self.base_failures() | {
            "symbols": _exceeds_percent("n_symbols", self.symbol_percent),
            "shouting": _exceeds_percent("n_exclamations", self.exclamation_percent),
            "repeated_lines": _exceeds_percent(
                "n_dup_lines", self.dup_line_percent, "n_lines"
            ),
            "abusive": _exceeds_percent("n_blocked_words", self.blocked_percent),
        }


def evaluate_documents(
    docs: DataFrame, host: ColumnOrName = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each row, its signals and whether it is ``kept``: it fails no rule, nor does its host.

    ``host`` is a column or an expression, such as ``try_parse_url(url, 'HOST')``. Words lie between
    ASCII white space. The result has ``doc_id`` and:

    - ``n_words``, and ``word_chars``, their code points;
    - ``n_symbols``, the characters among ``#*$%&|<>``;
    - ``n_dup_lines``, the lines with a word that equal an earlier line;
    - ``n_repeat_words``, the words in any 8-word window that the text has twice or more;
    - ``base_failed``, ``kept`` and ``failed_rules``, their names joined by commas;
    - ``host``, its shrunk ``host_failure_rate`` and ``host_rejected``.

    A null or empty text has no words and fails. A document without a host has no host rate and
    answers only for itself. Null ids are passed on, repeated rows each count and each get a row,
    and an empty table gives an empty result.
    """
    return _apply_rules(docs, host, rules).select(
        "key.doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *(
            "base_failed",
            "kept",
            "failed_rules",
            "host",
            "host_failure_rate",
            "host_rejected",
        ),
    )


def drop_low_quality(
    docs: DataFrame, host: ColumnOrName = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, unchanged and as often as they came."""
    return exclude_documents(docs, _apply_rules(docs, host, rules).filter("NOT kept"))


def add_smoothed_failure_rates(hosts: DataFrame) -> DataFrame:
    """Add ``host_failure_rate`` to one row for each host with its ``n_docs`` and ``n_failed``.

    The prior is fitted by the method of moments. Each host counts once, so the largest does not
    set the standard, and the variance that chance alone explains is taken out.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, noise = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / hosts.n_docs)
    ).first()
    lightest, weight = PRIOR_WEIGHTS
    if mean is not None and 0 < mean < 1:
        excess = variance / (mean * (1 - mean)) - noise
        if excess > 0:
            weight = min(weight, max(lightest, (1 - noise) / excess - 1))
    posterior = (F.col("n_failed") + weight * (mean or 0)) / (F.col("n_docs") + weight)
    return hosts.withColumn("host_failure_rate", F.round(posterior, 6))


def _exceeds_percent(count: str, percent: float, total: str = "n_words") -> Column:
    return (F.col(count) > 1) & (100 * F.col(count) > percent * F.col(total))


def _apply_rules(docs: DataFrame, host: ColumnOrName, rules: QualityRules) -> DataFrame:
    texts = repartition_if_small(docs).select(
        document_key().alias("key"),
        to_column(host).alias("host"),
        sanitize_text().alias("text"),
    )
    too_short, repetitive = rules.base_failures().values()
    failed = (F.when(fails, name) for name, fails in rules.failures().items())
    signals = materialize(_compute_signals(texts, rules.blocked_words)).withColumns(
        {
            "base_failed": too_short | repetitive,
            "failed_rules": F.concat_ws(",", *failed),
        }
    )
    counts = (
        signals.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.expr("count_if(failed_rules != '') AS n_failed"),
        )
    )
    rates = add_smoothed_failure_rates(materialize(counts)).select(
        "host", "host_failure_rate"
    )
    rejected = F.coalesce(
        F.col("host_failure_rate") > rules.host_failure_rate, F.lit(False)
    )
    return lookup_join(signals, rates, ["host"], "left").withColumns(
        {"host_rejected": rejected, "kept": (F.col("failed_rules") == "") & ~rejected}
    )


def _compute_signals(texts: DataFrame, blocked_words: tuple[str, ...]) -> DataFrame:
    """Replace ``text`` by its counts. Each array is a column of its own, to be built only once."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    blocked = rf"(?iuU)\b(?:{'|'.join(map(re.escape, blocked_words))})\b"
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_blocked_words": (
            F.regexp_count(text, F.lit(blocked)) if blocked_words else F.lit(0)
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
    }
    return (
        texts.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), 0))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        )
        .withColumn("windows", F.when(_may_repeat(words), _sorted_windows(words)))
        .withColumn("repeats", _repeated_starts(F.col("windows")))
        .select(
            "key", "host", *(n.cast("long").alias(name) for name, n in counts.items())
        )
    )


def _may_repeat(words: Column) -> Column:
    """Whether two windows have the same hash, which spares most texts the exact comparison."""
    hashes, width = words, 1
    while width < WINDOW_WORDS:
        hashes = _hashed_pairs(hashes, width)
        width = 2 * width
    return (F.size(words) > WINDOW_WORDS) & (
        F.size(F.array_distinct(hashes)) < F.size(words)
    )


def _hashed_pairs(values: Column, distance: int) -> Column:
    """The hash of each value and the one ``distance`` places on."""

    def pairs(held: Column) -> Column:
        later = F.slice(held, distance + 1, F.size(held))
        return F.zip_with(held, later, lambda first, second: F.xxhash64(first, second))

    return evaluate_once(values, pairs)


def _sorted_windows(words: Column) -> Column:
    def window(start: Column) -> Column:
        joined = F.concat_ws(
            " ", *(F.get(words, start + n) for n in range(WINDOW_WORDS))
        )
        return F.struct(joined.alias("words"), start.alias("start"))

    return F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window)
    )


def _repeated_starts(windows: Column) -> Column:
    """In order, the starts of the sorted ``windows`` that equal a neighbour."""

    def has_twin(window: Column, place: Column) -> Column:
        before = F.get(windows, place - 1)
        after = F.get(windows, place + 1)
        return (window["words"] == before["words"]) | (
            window["words"] == after["words"]
        )

    return F.coalesce(F.sort_array(F.filter(windows, has_twin)["start"]), F.array())


def _count_covered_words(starts: Column) -> Column:
    """How many words lie in windows with these ordered starts."""
    added = F.transform(
        starts,
        lambda start, place: F.least(
            F.lit(WINDOW_WORDS), start - F.get(starts, place - 1)
        ),
    )
    return F.aggregate(added, F.lit(0), lambda total, n: total + n)
