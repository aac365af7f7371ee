"""Quality rules whose limits adapt to each language and source.

Fixed cut-offs that suit one language or site reject good text of another. Here
every document gets a few text statistics; their distribution in each
(language, source) is summarised by mergeable quantile sketches, which merge
into sketches of the language and of everything. A document is rejected when a
statistic lies far outside the middle half of its own group. Groups with few
documents use the limits of their language, languages with few those of all.

Everything runs as built-in column expressions; statistics are computed once
and written out, since both the sketches and the verdicts read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.scratch import saved, without_ids

_SPACE = r"[ \t-\r]"
_SPACE_CHARS = " \t\n\x0b\x0c\r"
_WINDOW = 8

# Statistic -> least distance from the nearer quartile that counts as odd, so
# that groups of very similar documents don't reject slight differences.
RULES = {
    "symbols_per_word": 0.2,
    "marks_per_word": 0.35,
    "capital_share": 0.35,
    "repeated_share": 0.3,
    "repeated_line_share": 0.5,
    "word_length": 2.5,
}


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """``df(_grams)`` with n_repeat_words, how many words lie in windows that
    occur twice or more: each such window adds the words that the previous one
    did not cover. Each array has a column of its own, since an expression
    inside a lambda is computed again for every element."""
    order, twice = F.col("_order"), F.col("_twice")
    pairs = F.transform("_grams", lambda g, i: F.struct(g.alias("g"), i.alias("i")))
    df = df.withColumn("_order", F.when(F.size("_grams") > F.size(F.array_distinct("_grams")),
                                        F.array_sort(pairs)))
    gram = lambda k: F.get(order, k)["g"]
    df = df.withColumn("_twice", F.array_sort(F.transform(F.filter(
        order, lambda x, k: F.coalesce(x["g"] == gram(k - 1), F.lit(False))
        | F.coalesce(x["g"] == gram(k + 1), F.lit(False))), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform(twice, lambda i, k: F.least(F.lit(_WINDOW), F.coalesce(
            i - F.get(twice, k - 1), F.lit(_WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and the statistics of ``RULES``. NULL counts as no text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(_SPACE_CHARS)) != "")
    rest = [c for c in docs.columns if c != text_col]
    split = docs.select(
        *rest, F.array_remove(F.split(text, f"{_SPACE}+"), "").alias("_words"), lines.alias("_lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[!?]")).alias("_marks"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("_capitals"))
    counted = split.select(
        *rest, "n_symbols", "_marks", "_capitals",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").alias("_n_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    hashes = F.col("_hashes")
    grams = F.when(F.size(hashes) >= _WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - _WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(_WINDOW)])))
    windowed = counted.withColumn("_grams", F.coalesce(grams, F.array().cast("array<bigint>")))
    done = _with_repeated_words(windowed)
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return done.select(
        *rest, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("_marks") / words).alias("marks_per_word"),
        (F.col("_capitals") / chars).alias("capital_share"),
        (F.col("n_repeat_words") / words).alias("repeated_share"),
        (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("repeated_line_share"),
        (F.col("word_chars") / words).alias("word_length"))


def adaptive_limits(stats: DataFrame, groups: tuple[str, str], spread: float,
                    least_docs: int) -> DataFrame:
    """``low_*`` and ``high_*`` of each statistic for every value of ``groups``.

    A limit lies ``spread`` times the distance between the quartiles away from
    the nearer one. Sketches are built for the finest groups only, combined
    map-side, and merged into the coarser ones."""
    outer, inner = groups
    fine = saved(stats.groupBy(outer, inner).agg(
        F.count(F.lit(1)).alias("docs"),
        *[F.kll_sketch_agg_double(name).alias(name) for name in RULES]), "quantiles")

    def merged(keys: list[str], level: str) -> DataFrame:
        out = fine.groupBy(*keys).agg(F.sum("docs").alias("docs"), *[
            F.kll_merge_agg_double(name).alias(name) for name in RULES])
        return out.select(*keys, F.struct("docs", *RULES).alias(level))

    sketches = fine.select(outer, inner, F.struct("docs", *RULES).alias("own"))
    by_outer = merged([outer], "wider").withColumnRenamed(outer, "_outer")
    every = merged([], "all")
    chosen = sketches.join(by_outer, F.col(outer).eqNullSafe(F.col("_outer"))) \
        .join(F.broadcast(every)) \
        .withColumn("use", F.when(F.col("own.docs") >= least_docs, F.col("own"))
                    .when(F.col("wider.docs") >= least_docs, F.col("wider")).otherwise(F.col("all")))
    quartile = lambda name, q: F.kll_sketch_get_quantile_double(F.col(f"use.{name}"), F.lit(q))
    limits = []
    for name, least in RULES.items():
        low, high = quartile(name, 0.25), quartile(name, 0.75)
        away = F.greatest(spread * (high - low), F.lit(least))
        limits += [(low - away).alias(f"low_{name}"), (high + away).alias(f"high_{name}")]
    return chosen.select(F.col(outer).alias("_outer"), F.col(inner).alias("_inner"), *limits)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     groups: tuple[str, str] = ("lang", "source"), least_words: int = 20,
                     most_repeated_percent: int = 30, spread: float = 4.0,
                     least_docs: int = 200) -> DataFrame:
    """A row per document: id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept.

    ``base_failed``: too few words, or too many in repeated 8-word windows.
    The others are judged against the limits of their language and source,
    which are learnt from documents that pass the base rules. NULL languages
    and sources form groups of their own; NULL and empty texts fail."""
    stats = saved(text_statistics(docs.select(
        F.col(id_col).alias("_id"), *[F.col(g) for g in groups], F.col(text_col).alias("_text")),
        "_text"), "statistics")
    failed = (F.col("n_words") < least_words) \
        | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    limits = adaptive_limits(stats.where("not base_failed"), groups, spread, least_docs)
    fits = F.lit(True)
    for name in RULES:
        fits = fits & F.col(name).between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    outer, inner = (F.col(g) for g in groups)
    judged = stats.join(limits, outer.eqNullSafe(F.col("_outer")) & inner.eqNullSafe(F.col("_inner")),
                        "left")
    return judged.select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(fits, F.lit(True))).alias("kept"))


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """``docs`` without the documents that ``quality_verdicts`` rejects. Rows
    without an id stay; if rows repeat an id, one rejected text drops them all."""
    verdicts = quality_verdicts(docs, id_col, text_col, groups)
    return without_ids(docs, verdicts.where("not kept"), id_col)
