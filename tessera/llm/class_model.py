"""A class-based language model: words fall into classes by exchange clustering.

A word's probability is that of its class after the class before it, times that of the
word within its class. The most frequent words are clustered first, one by one, with all
others in groups by their endings. Then every other word chooses a class by the classes it
stands between. Endings alone place only words that training has not seen. The words'
counts and classes have no bound: those of frequent words are sent to every task, and rare
words meet theirs in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.tokens import Tokens, mix, text_slices, tokenize

CLASSES = 64
HEAD_WORDS = 2048
ENDINGS = 512
ROUNDS = 5
# Words whose counts and classes every task knows: some 4 MB.
KNOWN_WORDS = 1 << 18
_UNITS = HEAD_WORDS + ENDINGS + 1
_END = _UNITS - 1
_SIDES = 2 * CLASSES
_LESS = 0.5
# A word starts from the neighbours of words with its ending, as if it had been seen so often among them.
_LEANING = 2.0
_PAIRS_AT_ONCE = 1 << 22
_NEIGHBOURS_AT_ONCE = 1 << 20
_WORDS_AT_ONCE = 1 << 10


@dataclass
class ClassModel:
    """``known`` are the sorted hashes of frequent words, ``endings`` the class of unseen words by ending."""

    known: np.ndarray
    known_counts: np.ndarray
    known_classes: np.ndarray
    endings: np.ndarray
    class_sizes: np.ndarray  # log10 of the smoothed number of tokens of a class
    tokens: int
    words: int
    ends: int


def _endings(tokens: Tokens) -> np.ndarray:
    """A number below ``ENDINGS`` from the last three bytes of each token."""
    code = np.zeros(len(tokens.ends), np.uint64)
    for k in range(1, 4):
        at = tokens.ends - k
        code = code * np.uint64(256) + np.where(at >= tokens.begins, tokens.data[np.maximum(at, 0)] | 32, 0).astype(np.uint64)
    return (mix(code) % np.uint64(ENDINGS)).astype(np.int64)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value among sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _places(tokens: Tokens) -> np.ndarray:
    """Where a slice's tokens stand if the end sign comes before the first document and after each."""
    return np.arange(len(tokens.hashes)) + np.repeat(np.arange(len(tokens.starts) - 1), np.diff(tokens.starts)) + 1


def _units(head: np.ndarray, tokens: Tokens) -> np.ndarray:
    """The units of a slice's tokens, with the end sign before the first document and after each."""
    at, found = _find(head, tokens.hashes)
    out = np.full(len(tokens.hashes) + len(tokens.starts), _END)
    out[_places(tokens)] = np.where(found, at, HEAD_WORDS + _endings(tokens))
    return out


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, ending, n)``: hash, number of the ending and count of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(t.hashes, _endings(t)) for t in tokenize(batch["text"])]
            if parts:
                words, first, counts = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.concatenate([p[1] for p in parts])[first]), pa.array(counts)],
                                                 ["word", "ending", "n"])

    return texts.select("text").mapInArrow(run, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, head: np.ndarray) -> DataFrame:
    """``(a, b, n)``: how often unit b follows unit a. There are at most as many rows as pairs of units."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])

        for batch in batches:
            for tokens in tokenize(batch["text"]):
                units = _units(head, tokens)
                held.append((units[:-1] * _UNITS + units[1:]).astype(np.uint32))
                if sum(map(len, held)) > _PAIRS_AT_ONCE:
                    yield counted()
        if held:
            yield counted()

    pairs = texts.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return pairs.select(F.expr(f"pair div {_UNITS}").cast("int").alias("a"), (F.col("pair") % _UNITS).cast("int").alias("b"), "n")


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _contexts(pairs: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each unit, how often each class follows it and comes before it."""
    spark = pairs.sparkSession
    table = F.broadcast(spark.range(1).select(F.posexplode(F.array(*map(F.lit, classes.tolist()))).alias("unit", "class")))
    out = []
    for unit, other in (("a", "b"), ("b", "a")):
        counts = pairs.join(table, F.col(other) == F.col("unit")).groupBy(F.col(unit).alias("u"), "class").agg(F.sum("n").alias("n")).toArrow()
        matrix = np.zeros((_UNITS, CLASSES))
        matrix[counts["u"].to_numpy(), counts["class"].to_numpy()] = counts["n"].to_numpy()
        out.append(matrix)
    return out[0], out[1]


def exchange(pairs: DataFrame, counts: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The class of each unit, the counts of class after class, and those of classes after and before each unit.

    Each round, Spark counts the classes around every unit. Each unit in turn then moves to the class
    that makes the text likeliest, with the classes of its neighbours as they were when counted. The
    end sign keeps a class of its own. All tables here have a fixed size.
    """
    classes = np.zeros(_UNITS, np.int64)
    order = np.argsort(-counts[:_END], kind="stable")
    classes[order] = np.arange(_END) % (CLASSES - 1)
    classes[_END] = CLASSES - 1
    for turn in range(rounds + 1):
        after, before = _contexts(pairs, classes)
        table = np.zeros((CLASSES, CLASSES))
        np.add.at(table, classes, after)
        if turn == rounds:
            break
        moved = 0
        for unit in order[counts[order] > 0]:
            old, right, left = classes[unit], after[unit], before[unit]
            table[old] -= right
            table[:, old] -= left
            table = np.maximum(table, 0)
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain = (_xlogx(table + right) - _xlogx(table)).sum(axis=1) + (_xlogx(table.T + left) - _xlogx(table.T)).sum(axis=1)
            gain -= _xlogx(rows + right.sum()) - _xlogx(rows) + _xlogx(columns + left.sum()) - _xlogx(columns)
            new = int(np.argmax(gain[:CLASSES - 1]))
            table[new] += right
            table[:, new] += left
            classes[unit], moved = new, moved + (new != old)
        if not moved:
            break
    return classes, table, after, before


def count_neighbours(texts: DataFrame, head: np.ndarray, classes: np.ndarray) -> DataFrame:
    """``(word, ending, near)`` of each word outside the head, with the classes it stands between.

    An entry of ``near`` is a count times ``_SIDES`` plus the class before, or ``CLASSES`` and the class after.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def counted() -> pa.RecordBatch:
            hashes, endings, before, after = map(np.concatenate, zip(*held, strict=True))
            held.clear()
            words, first, at = np.unique(hashes, return_index=True, return_inverse=True)
            near, counts = np.unique(np.concatenate([at * _SIDES + before, at * _SIDES + CLASSES + after]), return_counts=True)
            of = near // _SIDES
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)[of]), pa.array(endings[first][of]), pa.array(near % _SIDES), pa.array(counts)],
                                              ["word", "ending", "side", "n"])

        for batch in batches:
            for tokens in tokenize(batch["text"]):
                units, places = _units(head, tokens), _places(tokens)
                rest = units[places] >= HEAD_WORDS
                places, around = places[rest], classes[units]
                held.append((tokens.hashes[rest], units[places] - HEAD_WORDS, around[places - 1], around[places + 1]))
                if sum(len(h[0]) for h in held) > _NEIGHBOURS_AT_ONCE:
                    yield counted()
        if held:
            yield counted()

    sides = texts.select("text").mapInArrow(run, "word long, ending long, side long, n long").repartition("word")
    sides = sides.groupBy("word", "ending", "side").agg(F.sum("n").alias("n"))
    return sides.groupBy("word", "ending").agg(F.collect_list(F.col("n") * _SIDES + F.col("side")).alias("near"))


def _profiles(sides: np.ndarray) -> np.ndarray:
    """The log probability of each class before and after a word, by the word's class, from their counts."""
    out = []
    for counts in np.split(sides, 2):
        share = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + CLASSES)
        out.append(np.log((counts + 5 * share) / (counts.sum(axis=0) + 5)))
    return np.concatenate(out)


def choose_classes(neighbours: DataFrame, around: np.ndarray, fixed: np.ndarray, start: np.ndarray, rounds: int = ROUNDS) -> DataFrame:
    """``(word, n, class)``: each word's count, and the class that makes its neighbours likeliest.

    All words choose at once, then Spark counts the neighbours of each class anew for the next round.
    ``start`` are these counts at first and ``fixed`` those of words that keep their class. ``around`` is
    how often, on average, each class stands next to a word with a given ending.
    """

    def chosen(batches: Iterator[pa.RecordBatch], profiles: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        leaning = _LEANING * around @ profiles
        for whole in batches:
            for first in range(0, whole.num_rows, _WORDS_AT_ONCE):
                batch = whole.slice(first, _WORDS_AT_ONCE)
                near, sizes = batch["near"].flatten().to_numpy(), batch["near"].value_lengths().to_numpy()
                starts, side, n = np.cumsum(sizes) - sizes, near % _SIDES, near // _SIDES
                fit = np.add.reduceat(profiles[side] * n[:, None], starts) + leaning[batch["ending"].to_numpy()]
                yield batch, np.argmax(fit[:, :CLASSES - 1], axis=1), starts, side, n

    for _ in range(rounds - 1):
        def tally(batches: Iterator[pa.RecordBatch], profiles: np.ndarray = _profiles(start)) -> Iterator[pa.RecordBatch]:
            table = np.zeros(_SIDES * CLASSES)
            for _, best, starts, side, n in chosen(batches, profiles):
                table += np.bincount(side * CLASSES + np.repeat(best, np.diff([*starts, len(side)])), n, len(table))
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(table)), pa.array(table[table > 0].astype(np.int64))], ["place", "n"])

        counts = neighbours.mapInArrow(tally, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        start = fixed.copy()
        start.ravel()[counts["place"].to_numpy()] += counts["n"].to_numpy()

    def choose(batches: Iterator[pa.RecordBatch], profiles: np.ndarray = _profiles(start)) -> Iterator[pa.RecordBatch]:
        for batch, best, starts, side, n in chosen(batches, profiles):
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(np.add.reduceat(np.where(side < CLASSES, n, 0), starts)), pa.array(best)], ["word", "n", "class"])

    return neighbours.mapInArrow(choose, "word long, n long, class long")


def fit(texts: DataFrame, words: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Train on ``texts`` (with a binary ``text``), whose word counts are ``words``.

    Returns the model and ``(word, n, class)`` of every word.
    """
    most = words.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).select("word", "n")
    top = most.toArrow().sort_by("word")
    by = np.argsort(top["word"].to_numpy().view(np.uint64))
    head, ends = top["word"].to_numpy().view(np.uint64)[by], texts.count()
    tails = words.join(F.broadcast(most.select("word")), "word", "left_anti").groupBy("ending").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_UNITS)
    counts[:len(head)] = top["n"].to_numpy()[by]
    counts[HEAD_WORDS + tails["ending"].to_numpy()] = tails["n"].to_numpy()
    counts[_END] = ends

    classes, table, after, before = exchange(stored(count_pairs(texts, head), "unit-pairs"), counts)
    endings, sides = classes[HEAD_WORDS:_END], np.concatenate([before, after], axis=1)
    around = sides[HEAD_WORDS:_END] / np.maximum(counts[HEAD_WORDS:_END, None], 1)
    fixed = np.zeros((CLASSES, _SIDES))
    np.add.at(fixed, classes[:HEAD_WORDS], sides[:HEAD_WORDS])
    neighbours = stored(count_neighbours(texts, head, classes), "neighbours")
    others = choose_classes(neighbours, around, fixed.T.copy(), np.concatenate([table, table.T]))
    firsts = pa.table({"word": head.view(np.int64), "n": counts[:len(head)].astype(np.int64), "class": classes[:len(head)]})
    words = stored(others.unionByName(texts.sparkSession.createDataFrame(firsts)), "word-classes")

    known = words.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    by = np.argsort(known["word"].to_numpy().view(np.uint64))
    hashes, known_counts, known_classes = (known[c].to_numpy()[by] for c in ("word", "n", "class"))
    of_class = words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    tokens, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    tokens[of_class["class"].to_numpy()], distinct[of_class["class"].to_numpy()] = of_class["n"].to_numpy(), of_class["words"].to_numpy()
    tokens[-1], distinct[-1] = ends, 1
    return ClassModel(hashes.view(np.uint64), known_counts, known_classes.astype(np.uint8), endings.astype(np.uint8),
                      np.log10(tokens + _LESS * (distinct + 1)), int(tokens.sum()), int(distinct.sum()), ends), words


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def classify(docs: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """``docs`` with ``classes`` in place of the text: a byte for the class of each word, and one for the end.

    ``n_tokens`` and ``n_known`` count words and end, and ``base_score`` is their log10 probability with one
    added to each count. ``within`` is the part of the model's that lies within the classes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != "text"]
    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in others)
    numbers = ["n_tokens", "n_known", "base_score", "within"]
    kinds += "n_tokens long, n_known long, base_score double, within double, classes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for tokens in tokenize(batch["text"]):
                n = len(tokens.starts) - 1
                row, places = np.repeat(np.arange(n), np.diff(tokens.starts)), _places(tokens) - 1
                at, found = _find(m.known, tokens.hashes)
                classes = np.full(len(row) + n, CLASSES - 1, np.uint8)
                classes[places] = m.endings[_endings(tokens)]
                classes[places[found]] = m.known_classes[at[found]]
                count = m.known_counts[at[found]]
                sizes, offsets = np.diff(tokens.starts) + 1, tokens.starts + np.arange(n + 1)
                within = np.bincount(row[found], np.log10(count + _LESS), n) + np.log10(m.ends + _LESS)
                of_class = m.class_sizes[classes]
                of_class[places[~found]] = 0
                within -= np.add.reduceat(of_class, offsets[:-1])
                base = np.bincount(row[found], np.log10(count + 1), n) + np.log10(m.ends + 1)
                known = np.bincount(row[found], minlength=n) + (m.ends > 0)
                rare = pa.StructArray.from_arrays([pa.array(tokens.hashes[~found].view(np.int64)), pa.array((places - offsets[row])[~found]), pa.array(classes[places[~found]].astype(np.int64))],
                                                  ["word", "at", "class"])
                rare = pa.ListArray.from_arrays(np.searchsorted(row[~found], np.arange(n + 1)).astype(np.int32), rare)
                part = batch.slice(tokens.first, n)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in others), pa.array(sizes), pa.array(known), pa.array(base - sizes * np.log10(m.tokens + m.words + 1)), pa.array(within), _binary(classes, offsets), rare],
                    [*others, *numbers, "classes", "rare"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["classes"]):
                part, classes = batch.slice(first, len(offsets) - 1), data.copy()
                found = part["found"].fill_null([])
                at = found.flatten().to_numpy()
                classes[np.repeat(offsets[:-1], found.value_lengths().to_numpy()) + at // CLASSES] = at % CLASSES
                yield pa.RecordBatch.from_arrays([*(part[c] for c in [*others, *numbers]), _binary(classes, offsets)], [*others, *numbers, "classes"])

    counted = docs.select(*others, "text").mapInArrow(run, f"{kinds}, rare array<struct<word: long, at: long, class: long>>")
    counted = stored(counted.withColumn("row", F.monotonically_increasing_id()), "counted-texts")
    rare = counted.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", "rare.at", F.col("rare.class").alias("by_ending"))
    rare = rare.join(words, "word", "left")
    count = F.coalesce("n", F.lit(0))
    size = F.element_at(F.lit(model.class_sizes.tolist()), (F.coalesce("class", "by_ending") + 1).cast("int"))
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(count + 1)).alias("base"), F.sum(F.log10(count + _LESS) - size).alias("inside"),
                                   F.collect_list(F.col("at") * CLASSES + F.col("class")).alias("found"))
    added = {"n_known": "more", "base_score": "base", "within": "inside"}
    return counted.join(rare, "row", "left").withColumns({a: F.col(a) + F.coalesce(b, F.lit(0)) for a, b in added.items()}).select(
        *others, *numbers, "classes", "found").mapInArrow(place, kinds)


def _steps(classes: np.ndarray) -> np.ndarray:
    """The number of each pair of a class and the one before it, where texts follow each other and end with the end's."""
    return np.concatenate([[CLASSES - 1], classes[:-1]]).astype(np.int64) * CLASSES + classes


def transitions(sequences: DataFrame) -> np.ndarray:
    """The log10 probability of each class after another, from the ``classes`` of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for _, classes, _ in text_slices(batch["classes"]):
                table += np.bincount(_steps(classes), minlength=len(table))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(table)), pa.array(table[table > 0])], ["step", "n"])

    counts = sequences.select("classes").mapInArrow(run, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(CLASSES * CLASSES)
    table[counts["step"].to_numpy()] = counts["n"].to_numpy()
    table = table.reshape(CLASSES, CLASSES)
    share = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    return np.log10((table + 5 * share) / (table.sum(axis=1, keepdims=True) + 5))


def score(sequences: DataFrame, steps: np.ndarray) -> DataFrame:
    """Classified texts with ``score``, the model's log10 probability of the words and the end after them."""
    flat = steps.ravel()

    @F.pandas_udf("double")
    def between(column: pd.Series) -> pd.Series:
        return pd.Series([flat[_steps(np.frombuffer(c, np.uint8))].sum() for c in column], dtype=float)

    return sequences.withColumn("score", F.col("within") + between("classes")).drop("within", "classes")


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training: one in seven, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 7 == 2


def score_documents(docs: DataFrame) -> DataFrame:
    """Every document scored by a model of those that aren't held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Words are runs of anything
    but ASCII white space with A-Z in lower case; each text ends with one token more. A null text has only that.
    Rows with a repeated or null id keep one row each; other columns are ignored.
    """
    texts = docs.select("doc_id", held_out("doc_id").alias("held_out"), F.col("text").cast("binary").alias("text"))
    training = texts.where("NOT held_out").select("text")
    words = stored(count_words(training), "words")
    model, words = fit(training, words)
    sequences = stored(classify(texts, model, words), "class-sequences")
    return score(sequences, transitions(sequences.where("NOT held_out"))).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
