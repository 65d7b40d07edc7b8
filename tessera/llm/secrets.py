"""Finds secrets in texts through an inverted index of trigrams.

From each rule's pattern follows a Boolean query over trigrams: one of the ways through the
pattern, with all trigrams that a match must then hold. The index lists, for each trigram that some rule asks for, the documents that have it.
Intersecting the lists gives the documents where a rule can match, and only there does
its pattern run. Rules whose matches need not hold any trigram run everywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.patterns import let


_SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


# A way through a pattern: the trigrams passed so far, and the fixed characters just before this point.
_Way = tuple[frozenset[str], str]
# Where a pattern branches into more ways than this, its part there counts as unknown text.
_MOST_WAYS = 64
# So does a set of more characters than this: trying each would ask for much and rule out little.
_MOST_CHARACTERS = 8


def _closed(ways: Iterable[_Way]) -> set[_Way]:
    """The ways after some unknown text."""
    return {(trigrams, "") for trigrams, _ in ways}


def _through(items: Iterable, ways: set[_Way]) -> set[_Way]:
    """The ways after a parsed pattern (pairs of an operation and its argument), which the given ones lead to."""
    for operation, given in items:
        match str(operation), given:
            case "LITERAL", code:
                options = [chr(code)]
            case "IN", members if all(str(kind) in ("LITERAL", "RANGE") for kind, _ in members):
                spans = [(x, x) if str(kind) == "LITERAL" else x for kind, x in members]
                few = sum(high - low + 1 for low, high in spans) <= _MOST_CHARACTERS
                options = [chr(c) for low, high in spans for c in range(low, high + 1)] if few else None
            case "SUBPATTERN", (_, _, _, inner):
                ways = _through(inner, ways)
                continue
            case "BRANCH", (_, branches):
                after = set().union(*(_through(b, ways) for b in branches))
                ways = after if len(after) <= _MOST_WAYS else _closed(ways)
                continue
            case "MAX_REPEAT" | "MIN_REPEAT", (least, most, inner):
                after = ways
                for _ in range(min(least, 3)):
                    after = _through(inner, after)
                if (least, most) == (0, 1):
                    after = ways | _through(inner, ways)
                elif most > min(least, 3):
                    after = _closed(after)
                ways = after if len(after) <= _MOST_WAYS else _closed(ways)
                continue
            case "AT", _:
                continue
            case _:
                options = None
        if options is None or len({o.lower() for o in options}) * len(ways) > _MOST_WAYS:
            ways = _closed(ways)
        else:
            longer = [(trigrams, (tail + o.lower())[-3:]) for trigrams, tail in ways for o in options]
            ways = {(trigrams | {tail} if len(tail) == 3 else trigrams, tail) for trigrams, tail in longer}
    return ways


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives, each the lower-case trigrams that must all occur in a text with a match.

    The list is empty if a match need not hold any trigram. An alternative that asks for more than
    another one does is left out, as it finds nothing new.
    """
    needed = {trigrams for trigrams, _ in _through(re._parser.parse(pattern), {(frozenset(), "")})}
    return sorted(sorted(n) for n in needed if not any(other < n for other in needed)) if all(needed) else []


@dataclass(frozen=True)
class Rule:
    """A kind of secret. In a match, group ``group`` has at least ``least`` characters; shorter ones are passed over."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8, 2),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("hosted_git", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", "eyJ[A-Za-z0-9_-]{8,}\\.eyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]+"),
)


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...], id_col: str = "id", text_col: str = "text") -> DataFrame:
    """``(trigram, id)``: the documents that have each trigram some rule asks for, in any case."""
    wanted = sorted({t for r in rules for parts in trigram_query(r.pattern) for t in parts})
    text = F.lower(text_col)
    found = let(text, lambda t: F.array_compact(F.array(*[F.when(F.contains(t, F.lit(w)), F.lit(w)) for w in wanted])))
    return docs.select(F.explode(found).alias("trigram"), F.col(id_col).alias("id"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(id, kinds)``: the rules whose trigram query a document meets, from the index alone."""
    terms = [F.struct(F.lit(r.kind).alias("kind"), F.lit(f"{r.kind}:{k}").alias("part"), F.lit(t).alias("trigram"), F.lit(len(parts)).alias("needed"))
             for r in rules for k, parts in enumerate(trigram_query(r.pattern)) for t in parts]
    asked = index.sparkSession.range(1).select(F.inline(F.array(*terms)))
    met = index.join(F.broadcast(asked), "trigram").groupBy("id", "part").agg(
        F.first("kind").alias("kind"), F.count_distinct("trigram").alias("n"), F.first("needed").alias("needed"))
    return met.where("n = needed").groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """``(start, order, end, kind)`` of a rule's matches, leftmost first, in code points.

    Spark returns matches without their places; those follow from the lengths of the matches and
    of the text between them.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))

    def step(a: Column, piece: Column) -> Column:
        start = a["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(piece["secret"]) >= rule.least, F.array_append(a["spans"], span)).otherwise(a["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(pieces, start, step, lambda a: a["spans"])).otherwise(F.array().cast(_SPANS))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``(start, order, end, kind)``.

    Spans come by start, then in the order of ``rules``; spans of different rules may overlap.
    Offsets are code points, the end exclusive. A null text has no spans. Rows with a repeated or
    null id keep one row each; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    met = candidates(trigram_index(texts, rules, "id", "text"), rules).withColumnRenamed("id", "of")
    # A null id is in no index entry that could be found again, so all rules run on its text.
    texts = texts.join(met, F.col("id") == F.col("of"), "left")
    found = [F.when(F.col("id").isNull() | F.array_contains("kinds", r.kind), _spans(F.col("text"), r, k)) if trigram_query(r.pattern) else _spans(F.col("text"), r, k)
             for k, r in enumerate(rules)]
    return texts.select(F.col("id").alias(id_col), F.sort_array(F.concat(*(F.coalesce(f, F.array().cast(_SPANS)) for f in found))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
