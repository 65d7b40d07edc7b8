"""Cutting texts into chunks.

Every strategy is a Column expression that turns one text into an
``array<struct<chunk_id:int, chunk_text:string, start_idx:int, end_idx:int>>``,
built from ``sequence``, ``transform``, ``aggregate`` and ``substring``. Chunking a
document is therefore a narrow, per-row step: no shuffle, no Python worker, and a
document's chunks never leave its partition. ``explode_chunks`` turns the array
into rows. Offsets are 0-based, half-open code-point positions in the input
text, and ``chunk_text`` always equals ``text[start_idx:end_idx]``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.patterns import TERMINATORS, WS, escape_regex, let
from tessera.functions.text import split_whitespace

CHUNK_TYPE = "array<struct<chunk_id:int,chunk_text:string,start_idx:int,end_idx:int>>"
SEMANTIC_SEPARATORS = ("\n\n", "\n", ". ", "! ", "? ")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty(type_: str = CHUNK_TYPE) -> Column:
    return F.array().cast(type_)


_BLOCK = 4096


def _pieces(text: Column, size: int) -> Column:
    """The text cut into pieces of ``size`` characters, the last one shorter."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))


def _slice(blocks: Column, start: Column, end: Column) -> Column:
    """Characters ``[start, end)`` of a text cut into blocks of ``_BLOCK`` characters.

    Finding a character means counting from the start of a string, so a slice of the whole text
    would cost more the further back it lies.
    """
    first = F.floor(start / _BLOCK).cast("int")
    last = F.floor((F.greatest(end, start + 1) - 1) / _BLOCK).cast("int")
    near = F.when(first == last, blocks[first]).otherwise(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""))
    return F.substring(near, (start - first * _BLOCK + 1).cast("int"), (end - start).cast("int"))


def _spans_to_chunks(text: Column, spans: Column) -> Column:
    """Number ``array<struct<start,end>>`` spans and attach their text."""
    return let(_pieces(text, _BLOCK), lambda blocks: F.transform(
        spans,
        lambda s, i: F.struct(
            i.cast("int").alias("chunk_id"),
            _slice(blocks, s["start"], s["end"]).alias("chunk_text"),
            s["start"].cast("int").alias("start_idx"),
            s["end"].cast("int").alias("end_idx"),
        ),
    ))


def _ceil_div(a: Column, b: int) -> Column:
    return F.ceil(a / F.lit(b)).cast("int")


def _check_window(size: int, overlap: int) -> None:
    if size <= 0:
        raise ValueError("chunk size must be positive")
    if not 0 <= overlap < size:
        raise ValueError("overlap must satisfy 0 <= overlap < size")


def window_spans(text, size: int = 1000, overlap: int = 0, keep_tail: bool = False) -> Column:
    """Spans of fixed windows ``[k*step, min(k*step+size, n))``, ``step = size - overlap``.

    Without ``keep_tail`` windows stop at the first one reaching the end (one
    window when ``n <= size``); with it there is a window at every step. Null or
    empty text gives no spans.
    """
    _check_window(size, overlap)
    step = size - overlap

    def spans(n):
        if keep_tail:
            count = _ceil_div(n, step)
        else:
            count = F.when(n <= size, F.lit(1)).otherwise(_ceil_div(n - size, step) + 1)
        windows = F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.struct(
            (k * step).alias("start"), F.least(k * step + size, n).alias("end")))
        return F.when(n > 0, windows).otherwise(_empty("array<struct<start:int,end:int>>"))

    return let(F.char_length(_col(text)), spans)


def chunk_fixed(text, size: int = 1000, overlap: int = 0, keep_tail: bool = False) -> Column:
    """Fixed character windows (see ``window_spans``)."""
    text = _col(text)
    return _spans_to_chunks(text, window_spans(text, size, overlap, keep_tail))


def chunk_sliding(text, size: int = 1000, overlap: int = 200) -> Column:
    """A window at every step, short tails included."""
    return chunk_fixed(text, size, overlap, keep_tail=True)


def _last_space(s: Column) -> Column:
    """0-based index of the last U+0020 in ``s``, or -1."""
    return let(s, lambda s: F.char_length(s) - F.char_length(F.substring_index(s, " ", -1)) - 1)


def chunk_word_aligned(text, size: int = 1000, overlap: int = 200, align: str = "snap") -> Column:
    """Fixed windows whose edges move to spaces (U+0020 only).

    ``align="trim"``: in every window but the first, the start moves past the
    first space; in every window but the last, the end moves back to the last
    remaining space. A word on a cut can vanish from both neighbours.
    ``align="snap"``: every cut moves back to just after the nearest space before
    it (within one step; a hard cut otherwise), so no text is lost, and a chunk may
    exceed ``size`` by part of a word.
    """
    if align not in ("trim", "snap"):
        raise ValueError("align must be 'trim' or 'snap'")
    text = _col(text)
    step = size - overlap

    if align == "trim":
        def adjust(text, s, k, last):
            # Each step reads the one before several times, so each is evaluated once and bound.
            def trim_start(window):
                first = F.instr(window, " ")
                return let(F.when((k > 0) & (first > 1), first).otherwise(0), lambda skip: trim_end(window, skip))

            def trim_end(window, skip):
                start = s["start"] + skip
                return let(_last_space(F.substr(window, skip + 1)), lambda q: F.struct(
                    start.alias("start"), F.when((k < last) & (q > 0), start + q).otherwise(s["end"]).alias("end")))

            return let(_slice(text, s["start"], s["end"]), trim_start)
    else:
        def snap(text, cut):
            lo = F.greatest(cut - step, F.lit(0))
            return let(_last_space(_slice(text, lo, cut)), lambda q: F.when(q >= 0, lo + q + 1).otherwise(cut))

        def adjust(text, s, k, last):
            start = F.when(k > 0, snap(text, s["start"])).otherwise(s["start"])
            end = F.when(k < last, snap(text, s["end"])).otherwise(s["end"])
            return F.struct(start.alias("start"), end.alias("end"))

    aligned = let(_pieces(text, _BLOCK), lambda blocks: let(
        window_spans(text, size, overlap),
        lambda sp: F.transform(sp, lambda s, k: adjust(blocks, s, k, F.size(sp) - 1))))
    return _spans_to_chunks(text, aligned)


def chunk_array(text, size: int = 100) -> Column:
    """Disjoint slices of ``size`` code points as one array; "" gives [], null gives null."""
    if size <= 0:
        raise ValueError("chunk size must be positive")
    text = _col(text)
    return _pieces(text, size)


def chunk_word_count(text, words: int = 200) -> Column:
    """Groups of ``words`` whitespace tokens joined by one space (no offsets)."""
    if words <= 0:
        raise ValueError("words must be positive")
    empty = _empty("array<struct<chunk_id:int,chunk_text:string>>")

    def groups(tokens):
        m = F.coalesce(F.size(tokens), F.lit(0))
        out = F.transform(
            F.sequence(F.lit(0), _ceil_div(m, words) - 1),
            lambda i: F.struct(
                i.cast("int").alias("chunk_id"),
                F.array_join(F.transform(
                    F.sequence(i * words, F.least(i * words + words, m) - 1),
                    lambda j: F.get(tokens, j)), " ").alias("chunk_text"),
            ),
        )
        return F.when(m > 0, out).otherwise(empty)

    return let(split_whitespace(text), groups)


# Pieces laid out at a time: growing an array by one element copies it.
_LAID_OUT = 256


def _prefix_spans(lengths: Column, gaps: Column) -> Column:
    """Spans of pieces laid out as piece0 gap0 piece1 gap1 ... from their lengths.

    Pieces are laid out in groups, each from 0, and the groups then moved behind one another, so
    that a text of many pieces costs little more for each of them than a short one.
    """
    span = "array<struct<start:int,end:int>>"

    def step(acc, pair):
        end = acc["pos"] + pair["length"]
        return F.struct(
            F.concat(acc["spans"], F.array(F.struct(acc["pos"].alias("start"), end.alias("end")))).alias("spans"),
            (end + F.coalesce(pair["gap"], F.lit(0))).alias("pos"),
        )

    def group(pairs, k):
        last = F.least((k + 1) * _LAID_OUT, F.size(pairs)) - 1
        own = F.transform(F.sequence(k * _LAID_OUT, last), lambda i: F.get(pairs, i))
        return F.aggregate(own, F.struct(F.array().cast(span).alias("spans"), F.lit(0).alias("pos")), step)

    def offsets(groups):
        state = F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).alias("pos"))
        return F.aggregate(groups, state, lambda acc, g: F.struct(
            F.concat(acc["starts"], F.array(acc["pos"])).alias("starts"), (acc["pos"] + g["pos"]).alias("pos")), lambda acc: acc["starts"])

    def moved(groups, starts):
        return F.flatten(F.transform(groups, lambda g, k: let(F.get(starts, k), lambda at: F.transform(
            g["spans"], lambda s: F.struct((s["start"] + at).alias("start"), (s["end"] + at).alias("end"))))))

    pairs = F.arrays_zip(lengths.alias("length"), gaps.alias("gap"))
    groups = let(pairs, lambda pairs: F.transform(
        F.sequence(F.lit(0), _ceil_div(F.size(pairs), _LAID_OUT) - 1), lambda k: group(pairs, k)))
    return let(groups, lambda groups: let(offsets(groups), lambda starts: moved(groups, starts)))


def _split_chunks(text: Column, separator: str) -> Column:
    """Pieces between matches of ``separator``, whitespace-only pieces dropped."""
    pieces = F.split(text, separator)
    gaps = F.transform(
        F.regexp_extract_all(text, F.lit(separator), 0), lambda g: F.char_length(g)
    )
    spans = _prefix_spans(F.transform(pieces, lambda p: F.char_length(p)), gaps)
    kept = let(_pieces(text, _BLOCK), lambda blocks: F.filter(
        spans, lambda s: _slice(blocks, s["start"], s["end"]).rlike(f"[^{WS}]")))
    return F.when(F.char_length(text) > 0, _spans_to_chunks(text, kept)).otherwise(_empty())


SENTENCE_SEPARATOR = rf"(?<=[{escape_regex(TERMINATORS)}])[{WS}]+"
PARAGRAPH_SEPARATOR = rf"\n[{WS}]*\n[{WS}]*"


def chunk_sentences(text, separator: str = SENTENCE_SEPARATOR) -> Column:
    """One chunk per sentence: cut after ``.``, ``!`` or ``?`` followed by whitespace.

    The terminator stays with its sentence; the whitespace run after it belongs to
    no chunk. Abbreviations are not special.
    """
    return _split_chunks(_col(text), separator)


def chunk_paragraphs(text, separator: str = PARAGRAPH_SEPARATOR) -> Column:
    """One chunk per paragraph; by default paragraphs are separated by blank lines."""
    return _split_chunks(_col(text), separator)


def chunk_semantic(
    text,
    min_size: int = 100,
    max_size: int = 1000,
    separators: Sequence[str] = SEMANTIC_SEPARATORS,
) -> Column:
    """Greedy packing of separator-delimited sections, without any model.

    The text is split on the first separator that occurs in it. Sections are
    walked in order; the current chunk is emitted when adding the next section
    would exceed ``max_size`` and the chunk already has ``min_size`` characters,
    otherwise the section is appended (after the separator when the chunk is not
    empty). So ``max_size`` is soft, a long section is never split, and the
    separator between two chunks belongs to neither. Offsets are running sums, so
    repeated sections keep their own positions.
    """
    text = _col(text)
    sections = F.array(text)
    sep_len = F.lit(0)
    for sep in reversed(separators):
        present = F.instr(text, sep) > 0
        sections = F.when(present, F.split(text, escape_regex(sep))).otherwise(sections)
        sep_len = F.when(present, F.lit(len(sep))).otherwise(sep_len)

    span = "struct<start:int,end:int>"
    state = F.struct(
        F.array().cast(f"array<{span}>").alias("spans"),
        F.lit(0).alias("cur_start"),
        F.lit(0).alias("cur_len"),
        F.lit(0).alias("pos"),
        sep_len.alias("sep_len"),
    )

    def step(acc, section):
        sep_len = acc["sep_len"]
        length = F.char_length(section)
        cur_len = acc["cur_len"]
        emit = (cur_len + length > max_size) & (cur_len >= min_size)
        restart = emit | (cur_len == 0)
        closed = F.struct(acc["cur_start"].alias("start"), (acc["cur_start"] + cur_len).alias("end"))
        return F.struct(
            F.when(emit, F.concat(acc["spans"], F.array(closed))).otherwise(acc["spans"]).alias("spans"),
            F.when(restart, acc["pos"]).otherwise(acc["cur_start"]).alias("cur_start"),
            F.when(restart, length).otherwise(cur_len + sep_len + length).alias("cur_len"),
            (acc["pos"] + length + sep_len).alias("pos"),
            sep_len.alias("sep_len"),
        )

    def finish(acc):
        tail = F.struct(acc["cur_start"].alias("start"), (acc["cur_start"] + acc["cur_len"]).alias("end"))
        return F.when(acc["cur_len"] > 0, F.concat(acc["spans"], F.array(tail))).otherwise(acc["spans"])

    spans = F.aggregate(sections, state, step, finish)
    return F.when(F.char_length(text) > 0, _spans_to_chunks(text, spans)).otherwise(_empty())


def _with_size(size: int):
    return lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(size).alias("chunk_size")
    )


def chunk_multiscale(text, sizes: Sequence[int] = (1024, 512, 256)) -> Column:
    """Disjoint tilings at each size in turn, stopping at the first size the text fits.

    Chunks carry their ``chunk_size``; ``chunk_id`` counts across all sizes.
    """
    text = _col(text)
    n = F.char_length(text)
    item = "struct<start:int,end:int,chunk_size:int>"
    parts = []
    visited = F.lit(True)
    for size in sizes:
        if size <= 0:
            raise ValueError("chunk sizes must be positive")
        tiles = F.transform(window_spans(text, size, 0, keep_tail=True), _with_size(size))
        parts.append(F.when(visited, tiles).otherwise(F.array().cast(f"array<{item}>")))
        visited = visited & (n > size)
    spans = F.concat(*parts)
    return let(_pieces(text, _BLOCK), lambda blocks: F.transform(
        spans,
        lambda s, i: F.struct(
            i.cast("int").alias("chunk_id"),
            _slice(blocks, s["start"], s["end"]).alias("chunk_text"),
            s["start"].alias("start_idx"),
            s["end"].alias("end_idx"),
            s["chunk_size"].alias("chunk_size"),
        ),
    ))


def chunk_length_between(lo: int = 1, hi: int = 1500) -> Callable[[Column], Column]:
    """A chunk check: every chunk has ``lo`` to ``hi`` code points."""
    return lambda chunks: F.forall(
        chunks, lambda c: F.char_length(c["chunk_text"]).between(lo, hi)
    )


def chunk_first_valid(
    strategies: Sequence[tuple[str, Column]],
    check: Callable[[Column], Column] | None = None,
) -> Column:
    """Chunks of the first strategy that passes ``check``, else of the last one.

    ``strategies`` pairs a name with a chunk-array expression; the result is a
    struct of ``strategy`` (the name used) and ``chunks``.
    """
    if not strategies:
        raise ValueError("at least one strategy is required")
    check = check or chunk_length_between()
    name, chunks = strategies[-1]
    out = F.struct(F.lit(name).alias("strategy"), chunks.alias("chunks"))
    for name, chunks in reversed(strategies[:-1]):
        out = F.when(
            check(chunks), F.struct(F.lit(name).alias("strategy"), chunks.alias("chunks"))
        ).otherwise(out)
    return out


def explode_chunks(df: DataFrame, chunks, keep: Sequence[str] = ()) -> DataFrame:
    """One row per chunk: the ``keep`` columns plus the chunk struct's fields."""
    return df.select(*keep, F.inline(_col(chunks)))
