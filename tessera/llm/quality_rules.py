"""Quality rules whose cutoffs are set from labelled documents, with a bound on false rejections.

For every stratum and rule, the cutoff that rejects most is chosen among those that the
labels prove safe: if the share of good documents beyond it were above the limit, so few
good ones beyond it would be seen with a probability of at most ``error`` in all. The
probability is the exact binomial one, divided among all strata and rules (Bonferroni).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.patterns import let
from tessera.session import checkpointed

SPACE = "\\x20\\x09-\\x0D"
# Each rule is a measure of a document; larger is worse.
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1)",
    "bad_words": "n_bad_words",
}


def text_measures(docs: DataFrame, bad_words: Column | None = None) -> DataFrame:
    """``docs`` with ``words`` counted: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines``, ``n_repeat_words`` and ``n_bad_words``, all in one pass without a shuffle.

    Words are runs of anything but ASCII white space. A null text has no words. Repeated words
    are those in runs of three words that the text has more than once, the first run included.
    ``bad_words`` is an array of lower-case words.
    """
    text = F.coalesce("text", F.lit(""))
    bare = docs.withColumn("words", F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    measured = bare.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "line_counts": let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))),
        "n_repeat_words": _repeated_words(),
        "n_bad_words": F.lit(0) if bad_words is None else F.size(F.array_intersect(_plain_words(text), bad_words)),
    })
    return measured.withColumns({
        "n_lines": F.col("line_counts.all").cast("long"),
        "n_dup_lines": (F.col("line_counts.all") - F.col("line_counts.distinct")).cast("long"),
    }).drop("words", "line_counts")


def _plain_words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.split(F.lower(text), "[^\\p{L}\\p{N}]+")


def _repeated_words() -> Column:
    """Sorts the text's three-word runs by hash; equal neighbours are repeats, and mark their words."""
    return F.expr("""
        if(size(words) < 4, 0L, transform(array(words), w ->
          transform(array(sort_array(transform(sequence(0, size(w) - 3),
              i -> named_struct('run', xxhash64(w[i], w[i + 1], w[i + 2]), 'at', i)))), runs ->
            transform(array(sort_array(transform(filter(runs, (x, k) ->
                  (k > 0 and runs[k - 1].run = x.run) or (k < size(runs) - 1 and runs[k + 1].run = x.run)), x -> x.at))), at ->
              aggregate(at, named_struct('n', 0L, 'end', 0), (a, p) ->
                named_struct('n', a.n + p + 3 - greatest(p, a.end), 'end', p + 3)).n)[0])[0])[0])""")


def learn_bad_words(docs: DataFrame, labels: DataFrame, sample: int = 4000, share: float = 0.05, ratio: float = 20) -> DataFrame:
    """One row with ``bad_words``: words typical of documents labelled toxic.

    A bounded sample of up to ``sample`` documents of each kind is read. A word is typical if at
    least ``share`` of the toxic documents have it, and ``ratio`` times the share of the others.
    """
    chosen = []
    for toxic in (0, 1):
        some = labels.where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
        chosen.append(some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = F.broadcast(chosen[0].unionByName(chosen[1]))
    words = F.array_distinct(_plain_words(F.coalesce("text", F.lit(""))))
    texts = docs.select("doc_id", "text").join(known, "doc_id").select("toxic", words.alias("words"))
    texts = checkpointed(texts)
    counts = texts.groupBy().agg(*(F.greatest(F.count_if(F.col("toxic") == k), F.lit(1)).alias(f"n{k}") for k in (0, 1)))
    found = texts.select("toxic", F.explode("words").alias("word")).where("word != ''").groupBy("word").agg(
        *(F.count_if(F.col("toxic") == k).alias(f"c{k}") for k in (0, 1)))
    found = found.join(F.broadcast(counts)).where(
        (F.col("c1") >= share * F.col("n1")) & (F.col("c1") / F.col("n1") >= ratio * F.col("c0") / F.col("n0")))
    return found.agg(F.sort_array(F.collect_list("word")).alias("bad_words"))


def most_rejections(n: Column, limit: float, error: float) -> Column:
    """The largest x with P(Binomial(n, limit) <= x) <= error, or -1 if there is none.

    The sum starts 12 standard deviations below the mean, as what lies below is under 1e-30.
    It so takes some square root of n steps, however many labels there are.
    """
    n = n.cast("double")
    mean, spread = n * limit, F.sqrt(n * limit * (1 - limit))
    start = F.greatest(F.lit(0.0), F.floor(mean - 12 * spread))
    first = _log_factorial(n) - _log_factorial(start) - _log_factorial(n - start) + start * math.log(limit) + (n - start) * math.log1p(-limit)
    state = let(F.struct(n.alias("n"), start.alias("start"), F.exp(first).alias("term")), lambda s: F.aggregate(
        F.sequence(s["start"].cast("long"), F.ceil(s["n"] * limit)),
        F.struct(s["term"].alias("term"), F.lit(0.0).alias("sum"), (s["start"] - 1).alias("x")),
        lambda a, k: F.struct(
            (a["term"] * (s["n"] - k) / (k + 1) * (limit / (1 - limit))).alias("term"),
            (a["sum"] + a["term"]).alias("sum"),
            F.when(a["sum"] + a["term"] <= error, k.cast("double")).otherwise(a["x"]).alias("x")),
        lambda a: a["x"]))
    return state.cast("long")


def _log_factorial(v: Column) -> Column:
    """Exact up to 20, by Stirling's series above."""
    series = v * F.log(v) - v + F.log(v * (2 * math.pi)) / 2 + 1 / (12 * v) - 1 / (360 * v * v * v)
    return F.when(v <= 20, F.log(F.factorial(F.least(v, F.lit(20.0)).cast("int")))).otherwise(series)


def _binned(measure: str) -> Column:
    """A measure rounded to three decimals, or to three digits above 100, so that bins stay few."""
    value = F.col(measure)
    step = F.pow(F.lit(10.0), F.floor(F.log10(F.greatest(value, F.lit(100.0)))) - 2)
    return F.when(value <= 100, F.round(value, 3)).otherwise(F.round(value / step) * step) + 0.0


def safe_cutoffs(labelled: DataFrame, rules: list[str], limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """``(stratum, rule, cutoff)``: a document fails a rule when its measure is above the cutoff.

    ``labelled`` has ``stratum``, ``good`` and a column for each rule, null where the row says nothing of
    the rule. With a probability of
    1 - ``error`` or more, every rule of every stratum rejects at most a share of ``limit`` of the
    stratum's good documents. Among the cutoffs that keep to this, the one that tells bad from good
    best is taken. A stratum with too few labels to prove any cutoff gets none.
    """
    measures = F.array(*[F.struct(F.lit(r).alias("rule"), _binned(r).alias("value")) for r in rules])
    long = labelled.select("stratum", "good", F.explode(measures).alias("m")).select("stratum", "good", "m.*").where("value IS NOT NULL")
    bins = long.groupBy("stratum", "rule", "value").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    one = Window.partitionBy("stratum", "rule")
    above = one.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumns({f"{c}_above": F.coalesce(F.sum(c).over(above), F.lit(0)) for c in ("good", "bad")})
    bins = bins.withColumns({f"{c}_all": F.greatest(F.sum(c).over(one), F.lit(1)) for c in ("good", "bad")})
    tests = max(1, labelled.select("stratum").distinct().count() * len(rules))
    allowed = bins.select("stratum", F.col("good_all").alias("n")).distinct()
    allowed = allowed.withColumn("allowed", most_rejections(F.col("n"), limit, error / tests)).select(F.col("stratum").alias("of"), "n", "allowed")
    safe = bins.join(F.broadcast(allowed), F.col("stratum").eqNullSafe(F.col("of")) & (F.col("good_all") == F.col("n")))
    gain = F.col("bad_above") / F.col("bad_all") - 10 * F.col("good_above") / F.col("good_all")
    safe = safe.where("good_above <= allowed AND bad_above > 0").withColumn("gain", gain)
    return safe.where("gain > 0").groupBy("stratum", "rule").agg(F.max_by("value", F.struct("gain", "value")).alias("cutoff"))


def rule_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """Every document with its measures, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and the column that names the stratum (null is one of its own);
    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1). Texts under 50 words, or with more
    than half of their words in repeated runs, always fail. So do those above a cutoff that
    ``safe_cutoffs`` finds. One labelled document in four, by a hash of the id, teaches the bad words
    and has no say in their cutoff, as the bound holds only for labels that a rule doesn't come from. A null text has no words and fails. Documents without a label or with a
    null id are judged, but teach nothing; a repeated label row counts once.
    """
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    teaches = F.pmod(F.xxhash64("doc_id", F.lit("teaches words")), F.lit(4)) == 0
    words = learn_bad_words(docs, labels.where(teaches)).first()[0]
    rows = docs.select("doc_id", "text", F.col(stratum).alias("stratum"))
    measured = text_measures(rows, F.array(*[F.lit(w) for w in words]).cast("array<string>")).drop("text")
    measured = checkpointed(measured.withColumns({r: F.expr(e).cast("double") for r, e in RULES.items()}).withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")))
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    labelled = measured.where("NOT base_failed").join(labels, "doc_id").withColumns({"good": good, "bad_words": F.when(~teaches, F.col("bad_words"))})
    cutoffs = safe_cutoffs(checkpointed(labelled.select("stratum", "good", *RULES)), list(RULES), limit, error)
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("of")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    judged = measured.join(F.broadcast(by_stratum), F.col("stratum").eqNullSafe(F.col("of")), "left")
    failed = F.array_compact(F.array(*[F.when(_binned(r) > F.col("cutoffs")[r], F.lit(r)) for r in RULES]))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"))
