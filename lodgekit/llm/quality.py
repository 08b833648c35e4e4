"""Quality rules: a threshold table compiled into one Spark projection.

Every rule bounds one ratio of a document (length, symbols, stop words, lines).
``compile_rules`` turns the table into column expressions, so a run is a scan
and a projection: no user functions, no shuffle, and the work of a document
does not depend on any other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.corpus import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for with was on it as are this be by from at or "
    "le la les de des du et un une en dans que qui pour par sur pas au avec est "
    "der die das und den dem ein eine von zu mit ist im auf für nicht des sich "
    "el los las y del al se una por con no para su es"
).split()


class Rule(NamedTuple):
    """Documents whose ``metric`` lies outside ``[least, most]`` are rejected."""

    metric: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.10),
    Rule("shouts_per_word", None, 0.50),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.50),
)


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """The verdict of the whole table as one boolean expression over the metric columns."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict = verdict & (F.col(rule.metric) >= F.lit(rule.least))
        if rule.most is not None:
            verdict = verdict & (F.col(rule.metric) <= F.lit(rule.most))
    return verdict


#: Bits of a packed window that hold its position; longer texts compare every window in full.
POSITION_BITS = 20


def _window(words: str, i: str) -> str:
    return f"xxhash64(get({words}, {i}), get({words}, {i} + 1), get({words}, {i} + 2))"


def _repeat_words(words: str) -> Column:
    """Words lying in a three-word window that occurs at least twice in the text.

    Part of each window's hash is packed with its position into one long, whose
    plain sort makes windows that may be equal neighbours.  Those few are
    compared by their whole hash; each repeated start then covers three words,
    or as many as remain before the next one.
    """
    size = f"size({words})"
    starts = f"sequence(0, greatest({size} - 3, 0))"
    packed = f"transform(slice({words}, 1, greatest({size} - 2, 0)), (_, i) -> shiftleft({_window(words, 'i')}, {POSITION_BITS}) | i)"
    neighbours = f"""transform(array(sort_array({packed})), s -> transform(
        filter(s, (x, k) -> shiftright(x, {POSITION_BITS}) <=> shiftright(get(s, k - 1), {POSITION_BITS})
                         or shiftright(x, {POSITION_BITS}) <=> shiftright(get(s, k + 1), {POSITION_BITS})),
        x -> cast(x & {(1 << POSITION_BITS) - 1} as int)))[0]"""
    likely = f"if({size} < 3, array(), if({size} <= {1 << POSITION_BITS}, {neighbours}, {starts}))"
    exact = f"transform(array(sort_array(transform({likely}, i -> struct({_window(words, 'i')} as h, i as i)))), s -> filter(s, (x, k) -> x.h <=> get(s, k - 1).h or x.h <=> get(s, k + 1).h))[0]"
    return F.expr(
        f"""aggregate(sort_array(transform({exact}, x -> x.i)), named_struct('last', -3, 'n', 0L),
              (a, i) -> named_struct('last', i, 'n', a.n + least(3, i - a.last)), a -> a.n)"""
    )


def with_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with its metrics and the columns ``base_failed`` and ``kept``.

    A null or empty text has no words and is rejected.  Every row is judged
    alone, so repeated rows get the same verdict each; extra columns pass
    through unless they bear the name of a metric, which then wins.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counted = docs.withColumns(
        {
            "quality_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            "quality_lines": lines,
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOL, ""))).cast("long"),
            "n_shouts": (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long"),
        }
    ).withColumns(
        {
            "n_words": F.size("quality_words").cast("long"),
            "word_chars": F.length(F.array_join("quality_words", "")).cast("long"),
            "n_lines": F.size("quality_lines").cast("long"),
            "n_dup_lines": (F.size("quality_lines") - F.size(F.array_distinct("quality_lines"))).cast("long"),
            "n_repeat_words": _repeat_words("quality_words"),
            "n_stop_words": F.size(
                F.filter("quality_words", lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))
            ).cast("long"),
        }
    )
    words, line_count = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    ratios = counted.withColumns(
        {
            "mean_word_chars": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "shouts_per_word": F.col("n_shouts") / words,
            "stop_word_share": F.col("n_stop_words") / words,
            "duplicate_line_share": F.col("n_dup_lines") / line_count,
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        }
    )
    return ratios.withColumn("kept", ~F.col("base_failed") & compile_rules(rules)).drop("quality_words", "quality_lines")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with the columns they had."""
    # A filter right above the projection would be pushed into it, working out the word list anew
    # for every use.  Nothing is pushed through a generator, so each text is judged once.
    # The row travels as one value, so that none of its columns clashes with a metric.
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    judged = with_quality(whole, rules).select("document", F.explode(F.array("kept")).alias("passes"))
    return judged.where("passes").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "stop_word_share", "mean_word_chars",
    )
