"""Quality rules: fixed limits, then robust multivariate outliers.

Four statistics of each text form a vector: mean word length, and the shares of
symbols, repeated lines and repeated phrases. For each language and source, the
minimum covariance determinant estimates the usual vector and its spread from
the three quarters of texts that lie closest together, so junk can't shift
them. Texts at a large Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.frames import SPACE, checkpointed, group_key, stored, unpacked
from custodia.operators.facilities import broadcast_if_small
from custodia.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Words in a phrase that counts as repeated.
PHRASE = 3

FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_phrases")
#: Share of a group's texts that the estimates rest on.
CORE = 0.75
#: A spread for each feature that is always allowed for, in full, beside the measured
#: one. Most texts have no symbol or repeated line at all, and one must not be far off.
ALLOWED_SPREAD = (0.05, 0.05, 0.05, 0.10)
#: Texts further away than this many robust standard deviations are rejected.
MAX_DISTANCE = 8.0


def chi_square_4(x: float) -> float:
    """Share of a chi-square distribution with 4 degrees of freedom below x."""
    return 1 - math.exp(-x / 2) * (1 + x / 2)


def chi_square_4_quantile(share_above: float) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * (1 + middle / 2)
        low, high = (middle, high) if above > share_above else (low, middle)
    return high


def core_correction(share: float) -> float:
    """Ratio of a normal covariance to that of its innermost `share`, in 4 dimensions."""
    q = chi_square_4_quantile(1 - share)
    return share / (chi_square_4(q) - math.exp(-q / 2) * q * q / 8)


def text_statistics(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Pack the columns to keep, and add counts over the whole text.

    n_words; word_chars, the characters in words; n_symbols; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words, the words covered by
    three-word phrases that occur twice or more. A null text counts as empty and
    has zeros.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    columns = [F.col(f"`{c}`") for c in keep or docs.columns]  # quoted, as a name may hold a dot
    kept = docs.select(F.struct(*columns).alias("row"), text.alias("_text"))
    counted = kept.withColumn("_words", F.filter(F.split("_text", SPACE), lambda w: w != ""))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\f\r", "    ")) != "")
    counted = counted.withColumn("_lines", lines)
    chars = F.char_length(F.translate("_text", " \t\n\x0b\f\r", ""))
    symbols = F.char_length("_text") - F.char_length(F.translate("_text", SYMBOLS, ""))
    counted = counted.select(
        "row",
        F.size("_words").cast("long").alias("n_words"),
        chars.cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashed"),
    )
    starts = F.sequence(F.lit(0), F.size("_hashed") - PHRASE)
    phrase = lambda i: F.struct(F.xxhash64(*[F.get("_hashed", i + k) for k in range(PHRASE)]).alias("h"), i.alias("i"))
    phrases = F.when(F.size("_hashed") >= PHRASE, F.array_sort(F.transform(starts, phrase)))
    sorted_ = counted.withColumn("_phrases", phrases).drop("_hashed")
    same = lambda p, k: p["h"] == F.get("_phrases", k)["h"]
    repeated = F.filter("_phrases", lambda p, k: F.coalesce(same(p, k - 1), F.lit(False)) | F.coalesce(same(p, k + 1), F.lit(False)))
    at = sorted_.withColumn("_at", F.array_sort(F.transform(repeated, lambda p: p["i"]))).drop("_phrases")
    # Each repeated phrase covers its words up to the next repeated phrase.
    covered = F.transform("_at", lambda i, k: F.least(F.lit(PHRASE), F.coalesce(F.get("_at", k + 1) - i, F.lit(PHRASE))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x)
    return at.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_at")


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)


def _features() -> list[Column]:
    """Logarithm of the mean word length and square roots of shares, whose spread hardly depends on the level."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda c: F.sqrt(F.least(F.col(c) / n, F.lit(1.0)))
    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n), share("n_symbols"), share("n_dup_lines"), share("n_repeat_words")]


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution in the Cholesky factor l00, l10, l11, ..."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m{i}")
        for k, value in enumerate(solved):
            rest = rest - F.col(f"l{i}{k}") * value
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((v * v for v in solved[1:]), solved[0] * solved[0])


def _estimates(rows: DataFrame, correction: float) -> DataFrame:
    """Mean and Cholesky factor of each group's covariance, and the log determinant."""
    pairs = [(i, k) for i in range(len(FEATURES)) for k in range(i + 1)]
    sums = [F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)]
    sums += [F.covar_pop(FEATURES[i], FEATURES[k]).alias(f"c{i}{k}") for i, k in pairs]
    out = rows.groupBy("group").agg(*sums)
    for i, k in pairs:
        value = F.col(f"c{i}{k}") * correction + (ALLOWED_SPREAD[i] ** 2 if i == k else 0.0)
        for j in range(k):
            value = value - F.col(f"l{i}{j}") * F.col(f"l{k}{j}")
        out = out.withColumn(f"l{i}{k}", F.sqrt(value) if i == k else value / F.col(f"l{k}{k}"))
    spread = sum((F.log(f"l{i}{i}") for i in range(1, len(FEATURES))), F.log("l00"))
    return out.select("group", *[f"m{i}" for i in range(len(FEATURES))], *[f"l{i}{k}" for i, k in pairs], spread.alias("spread"))


def _core(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """The texts within the CORE quantile of their group's distances."""
    near = rows.join(broadcast_if_small(estimates), "group").withColumn("distance", _distance())
    reach = near.groupBy("group").agg(F.percentile_approx("distance", CORE, 10_000).alias("reach"))
    return near.join(broadcast_if_small(checkpointed(reach)), "group").filter("distance <= reach").select("group", *FEATURES)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant of each `group`, found by concentration steps.

    The first core lies around the medians. Each step estimates mean and
    covariance from the core and takes the closest texts as the new core, which
    lowers the determinant. The steps end when no group's determinant falls any
    more; a group keeps its best estimate.
    """
    correction = core_correction(CORE)
    medians = rows.groupBy("group").agg(*[F.percentile_approx(f, 0.5, 10_000).alias(f"m{i}") for i, f in enumerate(FEATURES)])
    for i in range(len(FEATURES)):
        for k in range(i + 1):
            medians = medians.withColumn(f"l{i}{k}", F.lit(ALLOWED_SPREAD[i] if i == k else 0.0))
    best = checkpointed(_estimates(_core(rows, checkpointed(medians)), correction))
    while True:
        tried = checkpointed(_estimates(_core(rows, best), correction))
        better = tried.join(best.select("group", F.col("spread").alias("_old")), "group").filter(F.col("spread") < F.col("_old") - 0.01).drop("_old")
        better = checkpointed(better)
        if better.isEmpty():
            return best
        best = checkpointed(best.join(better.select("group"), "group", "left_anti").unionByName(better))


def judge(measured: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add base_failed, distance and kept to rows of `text_statistics`.

    `group_cols` names fields of the packed rows; null is a value like any
    other. Only texts that pass the fixed limits shape the estimates. A group
    where none passes has no distances, and its texts fail anyway.
    """
    group = F.concat_ws("\x1f", *[group_key(F.col("row").getField(c)) for c in group_cols])
    rows = measured.withColumns({"group": group, "base_failed": base_failed(), **dict(zip(FEATURES, _features()))})
    rows = stored(rows, "text-statistics")
    estimates = robust_estimates(rows.filter("not base_failed").select("group", *FEATURES))
    judged = rows.join(broadcast_if_small(estimates), "group", "left").withColumn("distance", F.sqrt(_distance()))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))


def keep_clean(docs: DataFrame, text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The documents that pass, with their own columns. An empty table stays empty."""
    return unpacked(judge(text_statistics(docs, text_col), list(group_cols)).filter("kept"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict for every stored document."""
    measured = text_statistics(read_table(spark, data_dir, "documents"), keep=["doc_id", "lang", "source"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(measured, ["lang", "source"]).select("row.doc_id", *counts, "base_failed", "kept", "distance")
