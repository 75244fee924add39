"""Quality rules with risk-controlled cutoffs.

Every text is measured once: its words, signs, repeated lines and repeated
word windows. Fixed rules reject texts that are too short or repeat
themselves. For the other rules the cutoffs are chosen on labelled documents,
per language: half of them show which cutoff separates bad from good, the
other half, the holdout, must prove that it is safe. A cutoff is safe if the
exact binomial test rejects that more than ``false_rejection`` of the good
documents would be lost. Cutoffs are tested from the mildest on until one
fails, which needs no further correction; the tests of all rules and languages
share the error probability ``error`` (Bonferroni), and the rules share
``false_rejection``. So with probability ``1 - error`` no language loses more
of its good documents to all rules together.

Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.llm.tables import broadcast_if_small, read, stored

WHITE = " \\t\\n\\u000B\\u000C\\r"
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 50, 50, 3

# What each rule measures, from 0 (harmless) up; 1 and more counts as 1.
RULES = {
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / word_chars",
    "lines": "n_dup_lines / n_lines",
    "repeats": "n_repeat_words / n_words",
}
STEPS = 50  # cutoffs to choose from, evenly spaced between 0 and 1
MOST_STRATA = 10_000  # languages up to which the cutoffs are broadcast
MOST_BROADCAST_ROWS = 200_000  # of two numbers and a language each

# A rejected good document weighs as much as this many rejected bad ones.
GOOD_WEIGHT = 10


def measured(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with the counts of each whole ``text`` as the struct column ``measures``; null counts as empty."""
    steps = {
        "_text": F.coalesce(text, F.lit("")),
        "_words": F.expr(f"filter(split(_text, '[{WHITE}]+'), w -> w != '')"),
        "_lines": F.expr(f"filter(split(_text, '\\n'), l -> btrim(l, '{WHITE}') != '')"),
        # Sorting the windows by their words puts equal ones side by side.
        "_windows": F.expr("""sort_array(slice(arrays_zip(_words, slice(_words, 2, size(_words)),
            slice(_words, 3, size(_words)), sequence(1, greatest(size(_words), 1))), 1, greatest(size(_words) - 2, 0)))"""),
        # Neighbours mostly share their first word, so the second is compared first.
        "_equal": F.expr("""filter(transform(_windows, (a, i) -> if(a.`1` = get(_windows, i + 1).`1`
            and a._words = get(_windows, i + 1)._words and a.`2` = get(_windows, i + 1).`2`,
            array(a.`3`, get(_windows, i + 1).`3`), null)), p -> p is not null)"""),
        "_repeated": F.expr("flatten(transform(flatten(_equal), p -> array(p, p + 1, p + 2)))"),
    }
    for name, value in steps.items():
        docs = docs.withColumn(name, value)
    return docs.withColumn("measures", F.expr("""named_struct(
        'n_words', cast(size(_words) as long),
        'word_chars', cast(length(array_join(_words, '')) as long),
        'n_symbols', cast(regexp_count(_text, '[#*$%&|<>]') as long),
        'n_capitals', cast(2 * regexp_count(_text, '\\\\p{Lu}{2}') as long),
        'n_lines', cast(size(_lines) as long),
        'n_dup_lines', cast(size(_lines) - size(array_distinct(_lines)) as long),
        'n_repeat_words', cast(size(array_distinct(_repeated)) as long))""")).drop(*steps)


def base_failed() -> Column:
    return F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")


def level(rule: str) -> Column:
    """The number of the strictest cutoff that spares a text; null measures (no words or lines) count as 0."""
    return F.expr(f"cast(least(coalesce(floor(try_divide({RULES[rule].split(' / ')[0]} * {STEPS}, "
                  f"{RULES[rule].split(' / ')[1]})), 0), {STEPS}) as int)")


def binomial_tail(share: float) -> str:
    """P(X <= lost) for X binomial with ``good`` trials of probability ``share``; 1 where lost is not below the mean."""
    return f"""if(lost >= good * {share!r}D, 1D, exp(
        aggregate(if(lost = 0, array(), sequence(1L, lost)), 0D, (a, i) -> a + ln((good - lost + i) / i))
        + lost * ln({share!r}D) + (good - lost) * ln(1 - {share!r}D))
        * aggregate(if(lost = 0, array(), sequence(0L, lost - 1)), named_struct('term', 1D, 'sum', 1D),
            (a, i) -> named_struct('term', a.term * (lost - i) / (good - lost + i + 1) * {(1 - share) / share!r}D,
                'sum', a.sum + a.term * (lost - i) / (good - lost + i + 1) * {(1 - share) / share!r}D),
            a -> a.sum))"""


def cutoffs(labelled: DataFrame, false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per stratum that has safe and useful cutoffs: ``(stratum, <rule>...)``, null where a rule has none.

    ``labelled`` has ``key``, ``stratum``, ``good`` (boolean) and the measures
    as columns; rows without a label are left out. A rule rejects the texts
    whose level reaches its cutoff.
    """
    rows = labelled.where("good is not null").select(
        "stratum", "good", F.expr("pmod(xxhash64(key), 2) = 0").alias("holdout"),
        F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), level(rule).alias("level")) for rule in RULES))).alias("r"))
    counts = rows.groupBy("stratum", "r.rule", "r.level").agg(
        *(F.count_if(F.expr(f"{side} holdout and {kind} good")).alias(name) for name, side, kind in (
            ("safe", "", ""), ("kept", "not", ""), ("junk", "not", "not"))))
    # A window holds one row per cutoff at most.
    down = "partition by stratum, rule order by level desc"
    strata = "(select count(distinct coalesce(stratum, '')) from {counts})"
    chosen = labelled.sparkSession.sql(f"""
        with sums as (
            select stratum, rule, level, sum(safe) over (partition by stratum, rule) as good,
                   sum(safe) over ({down}) as lost,
                   sum(junk) over ({down}) - {GOOD_WEIGHT} * sum(kept) over ({down}) as gain
            from {{counts}}),
        tested as (
            select *, bool_and({binomial_tail(false_rejection / len(RULES))} <= {error!r}D / ({len(RULES)} * {strata})) over ({down}) as certified from sums)
        select stratum, rule, max_by(level, struct(gain, level)) as cutoff
        from tested where certified and gain > 0 and level > 0 group by stratum, rule""",
        counts=counts)
    return chosen.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``rows`` (``stratum`` and the measures) with ``base_failed`` and ``kept``."""
    renamed = limits.select(F.col("stratum").alias("_stratum"), *(F.col(rule).alias(f"_{rule}") for rule in RULES))
    fails = F.lit(False)
    for rule in RULES:
        fails = fails | F.coalesce(level(rule) >= F.col(f"_{rule}"), F.lit(False))
    return (rows.join(broadcast_if_small(renamed, MOST_STRATA), F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~fails)
            .drop("_stratum", *(f"_{rule}" for rule in RULES)))


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with ``good`` from the labels (``doc_id``, ``quality``) of their ``key``; the worst label counts."""
    worst = labels.groupBy(F.col("doc_id").alias("key")).agg((F.min("quality") == 1).alias("good"))
    return rows.join(worst, "key")


def quality_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures and the verdict of every document.

    Documents have ``doc_id``, ``text`` and ``lang``; a null language is a
    stratum of its own. Without enough labels only the fixed rules reject.
    """
    rows = stored(measured(docs.select(F.col("doc_id").alias("key"), F.col("lang").alias("stratum"), "text"), F.col("text"))
                  .select("key", "stratum", F.xxhash64("text").alias("text_hash"), "measures.*"))
    limits = stored(cutoffs(with_labels(rows, labels)))
    return judged(rows, limits).withColumnRenamed("key", "doc_id").withColumnRenamed("stratum", "lang")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``lang``) that no rule rejects, with all their columns.

    Rows are judged one by one: of those that share an id, or have none, only the bad ones go.
    """
    verdicts = quality_of(docs, labels)
    rejected = stored(verdicts.where("not kept").select(
        F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"), F.col("text_hash").alias("_hash")).distinct())
    same_row = (F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("lang").eqNullSafe(F.col("_lang"))
                & (F.xxhash64("text") == F.col("_hash")))
    return docs.join(broadcast_if_small(rejected, MOST_BROADCAST_ROWS), same_row, "left_anti")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its counts, whether a fixed rule fails it, and whether it is kept."""
    return quality_of(read(spark, folder, "documents"), read(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
