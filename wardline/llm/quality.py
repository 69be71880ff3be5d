"""Quality rules for web text, compiled into one projection.

Each rule bounds one ratio of a document's own counts. The table below is the
whole policy; :func:`judge` turns it into plain column expressions, so a scan
judges every document without user functions, shuffles or a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text import BLANKS, bind, lines, text_or_empty, words

# frequent function words of English, German, French and Spanish
STOP_WORDS = (
    "the and of to in is that it for was on with as be at by this are from or have an not "
    "der die das und ist nicht ein eine zu den von mit im für auf dem es sich als auch "
    "le la les des et un une du est pour que qui dans pas sur au avec ce il en "
    "el los las de y no se por con para su del lo como más una al o"
).split()

# (rule, ratio, least allowed, most allowed); None leaves a side open
THRESHOLDS = (
    ("word_length", "chars_per_word", 2.0, 15.0),
    ("symbols", "symbols_per_word", None, 0.1),
    ("stop_words", "stop_word_share", 0.02, None),
    ("repeated_lines", "repeated_line_share", None, 0.6),
    ("bullet_lines", "bullet_line_share", None, 0.9),
    ("ellipsis_lines", "ellipsis_line_share", None, 0.3),
)
MIN_WORDS = 50
MAX_REPEATED_WORDS_PERCENT = 50


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are sorted by fingerprint so that equal ones are neighbours, which
    keeps very long texts at n log n.
    """
    windows = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.size(tokens) - 3),
            lambda i: F.struct(
                F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("window"),
                i.alias("at"),
            ),
        )
    )

    def repeated(ordered: Column) -> Column:
        return F.sort_array(
            F.transform(
                F.filter(
                    ordered,
                    lambda x, i: (x["window"] == F.get(ordered, i + 1)["window"]).eqNullSafe(True)
                    | (F.when(i > 0, x["window"] == F.get(ordered, i - 1)["window"])).eqNullSafe(True),
                ),
                lambda x: x["at"],
            )
        )

    def covered(starts: Column) -> Column:
        spans = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, n: total + n)

    counted = bind(windows, lambda ordered: bind(repeated(ordered), covered))
    return F.when(F.size(tokens) >= 4, counted).otherwise(F.lit(0).cast("bigint"))


def _word_counts(text: Column) -> Column:
    return bind(
        words(text),
        lambda tokens: F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
            F.size(F.filter(tokens, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
            _repeated_words(tokens).alias("n_repeat_words"),
        ),
    )


def _line_counts(text: Column) -> Column:
    def stripped(line: Column) -> Column:
        return F.btrim(line, F.lit(BLANKS))

    return bind(
        F.filter(lines(text), lambda line: stripped(line) != ""),
        lambda full: F.struct(
            F.size(full).cast("bigint").alias("n_lines"),
            (F.size(full) - F.size(F.array_distinct(full))).cast("bigint").alias("n_dup_lines"),
            F.size(F.filter(full, lambda x: stripped(x).rlike("^[-*•]"))).cast("bigint").alias("n_bullet_lines"),
            F.size(F.filter(full, lambda x: stripped(x).rlike(r"(\.\.\.|…)$"))).cast("bigint").alias("n_ellipsis_lines"),
        ),
    )


def judge(documents: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Judge every document: one row each with ``document`` (its columns), counts and verdicts.

    ``base_failed`` marks texts under 50 words or with over half of their words in
    repeated three-word windows; ``failed_rules`` names the broken thresholds;
    ``kept`` is true when neither speaks against the text. A null text counts as
    one without words, so it fails; repeated rows are judged one by one; an empty
    table gives an empty result. Input columns only live inside ``document``, so
    their names never clash with the counts.
    """
    text = F.col("document.text")
    n_symbols = F.length(F.regexp_replace(text_or_empty(text), r"[^#*$%&|<>]+", "")).cast("bigint")
    # one expression from text to verdict, so that a filter on the verdict counts each text once
    judged = bind(
        _word_counts(text),
        lambda words_: bind(
            _line_counts(text), lambda lines_: bind(n_symbols, lambda n: _verdict(words_, lines_, n, thresholds))
        ),
    )
    return documents.select(F.struct("*").alias("document")).select("document", judged.alias("_judged")).select(
        "document", "_judged.*"
    )


def _verdict(word_counts: Column, line_counts: Column, n_symbols: Column, thresholds) -> Column:
    """Counts, broken rules and verdict of one text."""
    n_words, n_lines = word_counts["n_words"], F.greatest(line_counts["n_lines"], F.lit(1))
    ratios = {
        "chars_per_word": F.try_divide(word_counts["word_chars"], n_words),
        "symbols_per_word": F.try_divide(n_symbols, n_words),
        "stop_word_share": F.try_divide(word_counts["n_stop_words"], n_words),
        "repeated_line_share": line_counts["n_dup_lines"] / n_lines,
        "bullet_line_share": line_counts["n_bullet_lines"] / n_lines,
        "ellipsis_line_share": line_counts["n_ellipsis_lines"] / n_lines,
    }
    broken = []
    for rule, ratio, least, most in thresholds:
        outside = F.lit(False)
        if least is not None:
            outside = outside | (ratios[ratio] < least)
        if most is not None:
            outside = outside | (ratios[ratio] > most)
        broken.append(F.when((n_words > 0) & outside, F.lit(rule)))
    failed_rules = F.array_compact(F.array(*broken))
    base_failed = (n_words < MIN_WORDS) | (
        100 * word_counts["n_repeat_words"] > MAX_REPEATED_WORDS_PERCENT * n_words
    )
    counts = [word_counts[c].alias(c) for c in ("n_words", "word_chars", "n_stop_words", "n_repeat_words")]
    return F.struct(
        *counts,
        line_counts["n_dup_lines"].alias("n_dup_lines"),
        n_symbols.alias("n_symbols"),
        base_failed.alias("base_failed"),
        failed_rules.alias("failed_rules"),
        (~base_failed & (F.size(failed_rules) == 0)).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and keep-or-drop verdict for every document of the corpus."""
    judged = judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules",
    )
