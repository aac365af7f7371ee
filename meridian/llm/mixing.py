"""Mixes a collection to target weights by iterative proportional fitting.

Targets say what share of the tokens each source, each language and each topic
should have. Token counts per (source, language, topic) cell are scaled to one
set of targets after the other until all hold; a cell's fitted share over its
actual one tells how strongly to sample its documents. All strengths are scaled
by one factor, so that a given share of the tokens is kept and the targets still
hold; documents of a cell that has too few tokens for its share are repeated.

The texts are read once to count tokens. The fitting runs on the cells, as
grouped sums that Spark distributes; one cell table is joined back.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.scratch import quoted, saved

_TOLERANCE = 0.001


def text_topic(text: Column) -> Column:
    """A coarse topic by the form of a text: ``data`` (many digits), ``table``
    (columns or markup symbols), ``brief`` (under 400 characters), else ``prose``."""
    size = F.greatest(F.char_length(text), F.lit(1))
    return F.when(F.regexp_count(text, F.lit("[0-9]")) > 0.1 * size, "data") \
        .when(F.regexp_count(text, F.lit("[#*$%&|<>]")) > 0.05 * size, "table") \
        .when(F.coalesce(size, F.lit(0)) < 400, "brief").otherwise("prose")


def tempered_targets(cells: DataFrame, dim: str, power: float) -> DataFrame:
    """(dim, share): shares of the tokens raised to ``power``. Below 1 this
    evens them out, so that a dominant value loses weight."""
    sums = cells.groupBy(dim).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("_w"))
    every = sums.agg(F.sum("_w").alias("_all"))
    return sums.join(F.broadcast(every)).select(dim, (F.col("_w") / F.col("_all")).alias("share"))


def fit_cells(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` (the dimensions, tokens) with ``weight``, the fitted share of all
    tokens. A value without a target keeps its own share. The last dimension is met
    exactly, the others within 0.1 %. Where no mix of the cells meets all targets, as
    when a source has only one language, the fitting ends as soon as it gets no
    closer, and a warning tells what is missed by how much."""
    total = cells.agg(F.sum("tokens").alias("_total"))
    base = saved(cells.where("tokens > 0").join(F.broadcast(total))
                 .withColumn("_share", F.col("tokens") / F.col("_total")).drop("_total"), "cells")
    # A cell's weight is its share times one factor for each of its values, so only the
    # factors change. Sums are combined before the shuffle: no task holds all cells of a value.
    factors = {}
    for dim, wanted in targets.items():
        own = base.groupBy(dim).agg(F.sum("_share").alias("_own"))
        wanted = wanted.select(F.col(dim).alias("_wanted"), "share")
        factors[dim] = saved(own.join(wanted, F.col(dim).eqNullSafe(F.col("_wanted")), "left").select(
            F.col(dim).alias(f"_{dim}"), F.coalesce("share", "_own").alias("target"),
            F.lit(1.0).alias("factor"), F.lit(0.0).alias("off")), "factors")

    def weighted() -> DataFrame:
        rows = base.withColumn("weight", F.col("_share"))
        for dim, table in factors.items():
            rows = rows.join(table.select(f"_{dim}", "factor"), F.col(dim).eqNullSafe(F.col(f"_{dim}"))) \
                .withColumn("weight", F.col("weight") * F.col("factor")).drop(f"_{dim}", "factor")
        return rows

    closest = float("inf")
    while True:
        for dim in targets:
            now = weighted().groupBy(dim).agg(F.sum("weight").alias("_now"))
            factors[dim] = saved(factors[dim].join(now, F.col(dim).eqNullSafe(F.col(f"_{dim}"))).select(
                f"_{dim}", "target",
                F.when(F.col("_now") > 0, F.col("factor") * F.col("target") / F.col("_now")).otherwise(0.0)
                .alias("factor"),
                F.when(F.col("target") > 0, F.abs(F.col("_now") / F.col("target") - 1)).otherwise(0.0)
                .alias("off")), "factors")
        off = {dim: table.agg(F.max("off")).first()[0] or 0.0 for dim, table in factors.items()}
        missed = max(off, key=off.get)
        if off[missed] <= _TOLERANCE:
            break
        if off[missed] > 0.99 * closest:
            warnings.warn(f"no mix meets all targets: {missed} is off by up to {off[missed]:.1%}", stacklevel=2)
            break
        closest = off[missed]
    return weighted().select(*cells.columns, "weight")


def _cell_rates(counted: DataFrame, names: list[str], power: float, keep: float) -> DataFrame:
    """(``_`` and name for each of ``names``, _rate): the expected copies of a
    document of each cell, by which the share ``keep`` of all tokens stays."""
    cells = saved(counted.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")), "cells")
    fitted = fit_cells(cells, {d: tempered_targets(cells, d, power) for d in names})
    scale = fitted.agg((keep * F.sum("tokens") / F.sum("weight")).alias("_scale"))
    return saved(fitted.join(F.broadcast(scale)).select(
        *[F.col(d).alias(f"_{d}") for d in names],
        (F.col("weight") / F.col("tokens") * F.col("_scale")).alias("_rate")), "rates")


def _with_copies(rows: DataFrame, rates: DataFrame, names: list[str], worded: Column) -> DataFrame:
    """``rows`` (``names``, draw) with their rate and number of copies."""
    same = F.lit(True)
    for d in names:
        same = same & F.col(d).eqNullSafe(F.col(f"_{d}"))
    rate = F.when(worded, F.coalesce("_rate", F.lit(0.0))).otherwise(0.0)
    whole = F.floor("rate")
    return rows.join(rates, same, "left").withColumn("rate", rate).withColumn(
        "copies", (whole + (F.col("draw") < F.col("rate") - whole).cast("int")).cast("int"))


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    """A number from 0 to 1 by the id, or by the text of a row without one."""
    key = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col), F.lit(seed))) \
        .otherwise(F.xxhash64(F.col(id_col), F.lit(seed)))
    return F.pmod(key, F.lit(1 << 40)) / float(1 << 40)


def _counted(docs: DataFrame, id_col: str, text_col: str, dims: tuple[str, str], seed: int) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return saved(docs.select(
        F.col(id_col), *[F.col(d) for d in dims], text_topic(text).alias("topic"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("n_tokens"),
        _draw(id_col, text_col, seed).alias("draw")), "words")


def sampling_rates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   dims: tuple[str, str] = ("source", "lang"), power: float = 0.7,
                   keep: float = 0.5, seed: int = 7) -> DataFrame:
    """A row per document: id, source, language, topic, n_tokens, rate, copies, kept.

    Tokens are counted as words. ``rate`` is the expected number of copies, above
    1 where the targets ask for more than there is; ``copies`` is the number
    drawn, one of the two whole numbers around it, and ``kept`` says whether it
    is above 0. The draw is a hash of id and seed, so a repeated run keeps the same
    documents and repeated rows share their fate. NULL sources and languages are values like others.
    Documents without words (NULL, empty) weigh nothing and have rate 0."""
    names = [*dims, "topic"]
    counted = _counted(docs, id_col, text_col, dims, seed)
    rates = _cell_rates(counted, names, power, keep)
    return _with_copies(counted, rates, names, F.col("n_tokens") > 0).select(
        id_col, *names, "n_tokens", "rate", "copies", (F.col("copies") > 0).alias("kept"))


def sample_to_targets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      dims: tuple[str, str] = ("source", "lang"), power: float = 0.7,
                      keep: float = 0.5, seed: int = 7) -> DataFrame:
    """``docs`` sampled by ``sampling_rates``, each row as often as it has copies."""
    names = [*dims, "topic"]
    rates = _cell_rates(_counted(docs, id_col, text_col, dims, seed), names, power, keep)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*quoted(docs.columns)).alias("row"), *dims, text_topic(text).alias("topic"),
                       text.rlike(r"[^ \t-\r]").alias("worded"), _draw(id_col, text_col, seed).alias("draw"))
    return _with_copies(rows, rates, names, F.col("worded")) \
        .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
