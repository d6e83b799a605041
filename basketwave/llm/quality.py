"""Quality rules whose thresholds come from the corpus.

Each signal is sketched per language and source. A document fails if a signal lies far outside the
quartiles of its peers, so long words are normal in German and symbols are normal in a source of code.
Unlike a percentile cut, such fences reject nothing where there is nothing odd.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwave.llm import quantile_sketch, words
from basketwave.llm.lookups import salted_left_join, filter_by_verdicts
from basketwave.sources.folders import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
PEER_GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class QualityRule:
    """A signal, ``amount`` over ``per``, and how far from its peers' quartiles it is at least allowed to lie.

    The ``margin`` matters where peers hardly differ, as when three quarters of them have no symbol at all.
    """

    name: str
    amount: str
    per: str
    margin: float
    two_sided: bool = False

    @property
    def signal(self) -> Column:
        return F.try_divide(self.amount, self.per)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", margin=2.0, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", margin=0.15),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", margin=0.5),
    QualityRule("repeated_words", "n_repeat_words", "n_words", margin=0.45),
    QualityRule("non_letters", "n_non_letters", "word_chars", margin=0.25),
    QualityRule("capitals", "n_capitals", "word_chars", margin=0.4),
)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, one row per row of ``docs``, over whole texts. A null text has no words."""
    text = F.col("text")
    peers = [F.col(name).cast("string").alias(name) for name in PEER_GROUP_KEYS]
    parts = docs.select(
        words.doc_id(), words.text_hash(), *peers, words.text()
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(words.WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(words.WORD_PATTERN)
            ),
        }
    )
    parts = _with_duplicate_trigrams(parts)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": words.matches(text, words.SYMBOL_PATTERN),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("sorted"), F.col("twins")),
        "n_lines": F.size("lines"),
        "n_non_letters": words.matches(text, r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        "n_capitals": words.matches(text, r"\p{Lu}"),
    }
    return parts.select(
        "doc_id",
        "text_hash",
        *PEER_GROUP_KEYS,
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )


def build_signal_sketches(
    signals: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Sketches per language, source and rule, of the documents that pass the base rules.

    The sketches of several deliveries can be put together with ``union``.
    """
    named = F.array(
        *(
            F.struct(F.lit(rule.name).alias("rule"), rule.signal.alias("signal"))
            for rule in rules
        )
    )
    values = signals.filter(~_fails_base_rules()).select(
        *PEER_GROUP_KEYS, F.inline(named)
    )
    return quantile_sketch.sketch(values, [*PEER_GROUP_KEYS, "rule"], F.col("signal"))


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 3.0,
    min_peers: int = 50,
) -> DataFrame:
    """Per language and source, ``fences``: a map from each rule to the ``low`` and ``high`` end of what passes.

    Fences lie ``reach`` interquartile ranges outside the quartiles. A group of fewer than
    ``min_peers`` documents takes the merged sketch of its language, or failing that of the corpus.
    """

    def quartiles(keys: list[str], name: str) -> DataFrame:
        found = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        return found.select(*keys, F.struct("count", "q1", "q3").alias(name))

    language = ["lang", "rule"]
    levels = salted_left_join(
        quartiles([*PEER_GROUP_KEYS, "rule"], "own"),
        quartiles(language, "language"),
        language,
        "source",
    )
    # The corpus has one row per rule.
    levels = levels.join(F.broadcast(quartiles(["rule"], "corpus")), "rule")
    enough = [
        F.when(F.col(f"{level}.count") >= min_peers, F.col(level))
        for level in ("own", "language")
    ]
    peers = F.coalesce(*enough, "corpus")
    margin = F.create_map(
        *(F.lit(part) for rule in rules for part in (rule.name, float(rule.margin)))
    )[F.col("rule")]
    slack = F.greatest(reach * (peers["q3"] - peers["q1"]), margin)
    fence = F.struct(
        (peers["q1"] - slack).alias("low"), (peers["q3"] + slack).alias("high")
    )
    return levels.groupBy(*PEER_GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", fence))).alias("fences")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 3.0,
    min_peers: int = 50,
) -> DataFrame:
    """One row per row of ``docs``: its signals, ``base_failed``, ``failed_rules`` and ``kept``.

    The base rules reject texts of under 50 words, so null and empty ones, and texts with over half
    their words in repeated three-word windows. A null language or source is a group like any other.
    A signal exactly on a fence passes. Repeated rows each count and get the same verdict. Other
    columns are ignored, and no rows give no rows.
    """
    signals = materialize(compute_text_signals(docs), "quality-signals")
    sketches = materialize(build_signal_sketches(signals, rules), "quality-sketches")
    fenced = salted_left_join(
        signals,
        compute_thresholds(sketches, rules, reach, min_peers),
        PEER_GROUP_KEYS,
        "doc_id",
    )

    def breach(rule: QualityRule) -> Column:
        fence = F.col("fences")[rule.name]
        outside = (rule.signal > fence["high"]) | (
            (rule.signal < fence["low"]) & F.lit(rule.two_sided)
        )
        return F.when(outside, rule.name)

    failed_rules = F.array_compact(F.array(*map(breach, rules)))
    judged = fenced.withColumns(
        {"base_failed": _fails_base_rules(), "failed_rules": failed_rules}
    ).drop("fences")
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """The rows that ``judge_quality`` keeps under the same ``options``, with all their columns."""
    return filter_by_verdicts(
        docs,
        materialize(
            evaluate_quality(docs, **options).select("doc_id", "text_hash", "kept"),
            "verdicts",
        ),
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _with_duplicate_trigrams(parts: DataFrame) -> DataFrame:
    """Add the three-word windows ``sorted`` with their places, and the ``twins`` that equal the one before them.

    Lambdas are interpreted, so all that can be is done by whole-array functions, in steps of their own.
    """
    count = F.greatest(F.size("words") - 2, F.lit(0))
    windows = F.arrays_zip(
        *(F.slice("words", first, count) for first in (1, 2, 3))
    ).cast("array<string>")
    placed = F.arrays_zip(
        "windows", F.sequence(F.lit(1), F.size("windows")).alias("at")
    )
    ordered = F.col("sorted")
    places = F.sequence(F.lit(1), F.array_size("sorted") - 1)
    return (
        parts.withColumn("windows", windows)
        .withColumn(
            "sorted",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(placed),
            ),
        )
        .withColumn(
            "twins",
            F.filter(places, lambda i: ordered[i].windows == ordered[i - 1].windows),
        )
    )


def _count_repeated_words(ordered: Column, twins: Column) -> Column:
    """How many words lie in a window that occurs more than once."""
    covered = F.transform(
        twins,
        lambda i: F.array(
            *(ordered[i - back].at + on for back in (0, 1) for on in range(3))
        ),
    )
    return F.zeroifnull(F.array_size(F.array_distinct(F.flatten(covered))))
