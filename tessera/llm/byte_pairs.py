"""Byte-level BPE: texts to token ids and back, with the ranks of a given vocabulary.

A text is cut into pieces (words with the space before them, numbers, marks, white space), and
within each piece the pair of neighbouring tokens that makes the token of lowest rank is joined
until no pair is left. Each task keeps the vocabulary in a DuckDB database in its memory, where a
recursive query joins the pairs of all new pieces at once. Texts never leave their task, so
nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Where the vocabularies' authors cut texts: English endings, words, numbers, marks and white space.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters handled at a time, pieces that a worker remembers, and bytes of new pieces in one query.
SLICE = 500_000
REMEMBERED = 250_000
QUERY_BYTES = 500_000
# Rows of a batch in Python's hands at a time.
ROWS = 1_000
# A piece longer than this has many pairs joined in one step.
LONG = 256

# Each step joins the leftmost pair of lowest rank in every piece. A piece's last list is its shortest.
_ONE_PAIR = """
WITH RECURSIVE parts AS (
  SELECT piece, list(token ORDER BY place) AS tokens FROM start GROUP BY piece
  UNION ALL
  (WITH pairs AS (SELECT piece, unnest(tokens[:-2]) AS token, unnest(tokens[2:]) AS next, unnest(range(len(tokens) - 1)) AS place FROM parts),
        lowest AS (SELECT piece, min(merged::BIGINT << 32 | place) AS pair FROM pairs JOIN merges USING (token, next) GROUP BY piece),
        chosen AS (SELECT piece, (pair >> 32)::INT AS merged, pair & 4294967295 AS place FROM lowest)
   SELECT piece, tokens[:place] || [merged] || tokens[place + 3:] FROM parts JOIN chosen USING (piece)))
SELECT piece, arg_min(tokens, len(tokens)) AS tokens FROM parts GROUP BY piece ORDER BY piece"""

# Each step joins all pairs of the lowest rank, every other one where they overlap, and those that
# rank below all others within reach: no token made further away is long enough to touch them.
_MANY_PAIRS = """
WITH RECURSIVE parts(piece, tokens) USING KEY (piece) AS (
  SELECT piece, list(token ORDER BY place) FROM start GROUP BY piece
  UNION
  (WITH pairs AS (SELECT piece, unnest(tokens) AS token, unnest(tokens[2:]) AS next, unnest(range(len(tokens))) AS place FROM parts),
        ranked AS (SELECT piece, token, place, merged, min(merged) OVER (PARTITION BY piece) AS lowest FROM pairs LEFT JOIN merges USING (token, next)),
        near AS (SELECT *, min(merged) OVER (PARTITION BY piece ORDER BY place ROWS BETWEEN {reach} PRECEDING AND 1 PRECEDING) AS before,
                   min(merged) OVER (PARTITION BY piece ORDER BY place ROWS BETWEEN 1 FOLLOWING AND {reach} FOLLOWING) AS after,
                   max(CASE WHEN merged = lowest THEN -1 ELSE place END) OVER (PARTITION BY piece ORDER BY place) AS other
                 FROM ranked WHERE lowest IS NOT NULL),
        chosen AS (SELECT *, coalesce(CASE WHEN merged = lowest THEN (place - other) % 2 = 1
                     ELSE merged < coalesce(before, merged + 1) AND merged < coalesce(after, merged + 1) END, false) AS joined FROM near),
        kept AS (SELECT piece, place, CASE WHEN joined THEN merged ELSE token END AS token,
                   lag(joined, 1, false) OVER (PARTITION BY piece ORDER BY place) AS gone FROM chosen)
   SELECT piece, list(token ORDER BY place) FROM kept WHERE NOT gone GROUP BY piece))
SELECT piece, tokens FROM parts ORDER BY piece"""

_DECODE = """
SELECT text, string_agg(letters, '' ORDER BY place) AS letters
FROM tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text"""


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The tokens of a vocabulary and their ranks: each line holds a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Coder:
    """Encodes and decodes texts in one process; see the functions below for use with Spark."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.remembered: dict[str, bytes] = {}
        self.find_pieces = regex.compile(PIECE).findall
        self.find_gap = regex.compile(r"(?<=\S)\s").search
        self.many_pairs = _MANY_PAIRS.format(reach=2 * max(map(len, ranks)))
        self.db = duckdb.connect(config={"threads": 1})
        merges = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self._create("merges", dict(zip(("token", "next", "merged"), np.array(merges, np.int32).reshape(-1, 3).T, strict=True)))
        # Bytes are written as the letters of the same number, as only strings can be joined in order.
        self._create("vocabulary", {"token": np.array(list(ranks.values()), np.int32), "letters": [t.decode("latin-1") for t in ranks]})

    def _create(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _run(self, query: str, name: str, columns: dict) -> pa.Table:
        self.db.register(name, pa.table(columns))
        found = self.db.sql(query).to_arrow_table()
        self.db.unregister(name)
        return found

    def _remember(self, pieces: list[str]) -> None:
        encoded = [p.encode() for p in pieces]
        short, long = [], []
        for k, piece in enumerate(encoded):
            if piece in self.ranks:
                self.remembered[pieces[k]] = np.array(self.ranks[piece], "<u4").tobytes()
            else:
                (short if len(piece) <= LONG else long).append(k)
        for chosen, query in ((short, _ONE_PAIR), (long, self.many_pairs)):
            ends = np.cumsum([len(encoded[k]) for k in chosen])
            for group in np.split(np.array(chosen, int), np.flatnonzero(np.diff(ends // QUERY_BYTES)) + 1) if chosen else ():
                self._join([pieces[k] for k in group], [encoded[k] for k in group], query)

    def _join(self, pieces: list[str], encoded: list[bytes], query: str) -> None:
        sizes = np.array([len(p) for p in encoded])
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        start = {"piece": np.repeat(np.arange(len(sizes)), sizes), "place": np.arange(sizes.sum()) - first,
                 "token": self.single[np.frombuffer(b"".join(encoded), np.uint8)]}
        tokens = self._run(query, "start", start).column("tokens").combine_chunks()
        data = tokens.flatten().to_numpy().astype("<u4").tobytes()
        ends = (np.cumsum(tokens.value_lengths().to_numpy()) * 4).tolist()
        self.remembered.update(zip(pieces, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def _slices(self, texts: list[str]) -> Iterator[list[tuple[int, str]]]:
        """Runs of texts of bounded length. A long text is cut before white space, where pieces end as well."""
        run, size = [], 0
        for row, text in enumerate(texts):
            begin = 0
            while begin < len(text):
                gap = self.find_gap(text, begin + SLICE) if len(text) > begin + SLICE else None
                end = gap.start() if gap else len(text)
                run.append((row, text[begin:end]))
                size += end - begin
                begin = end
                if size >= SLICE:
                    yield run
                    run, size = [], 0
        yield run

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of each UTF-8 text, as little-endian 32-bit integers."""
        found: list[list[bytes]] = [[] for _ in texts]
        for run in self._slices([text.decode(errors="replace") for text in texts]):
            pieces = [self.find_pieces(text) for _, text in run]
            needed = set().union(*pieces)
            if len(self.remembered) > REMEMBERED:
                self.remembered = {piece: self.remembered[piece] for piece in needed.intersection(self.remembered)}
            self._remember(list(needed.difference(self.remembered)))
            for (row, _), own in zip(run, pieces, strict=True):
                found[row].append(b"".join(map(self.remembered.__getitem__, own)))
        return [b"".join(parts) for parts in found]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that the token ids of each text stand for."""
        texts = [b""] * len(ids)
        begin = 0
        while begin < len(ids):
            end, size = begin, 0
            while end < len(ids) and size < SLICE:
                size += len(ids[end])
                end += 1
            counts = [len(x) // 4 for x in ids[begin:end]]
            tokens = np.frombuffer(b"".join(ids[begin:end]), "<u4").astype(np.int32)
            rows = {"text": np.repeat(np.arange(begin, end), counts), "place": np.arange(len(tokens)), "token": tokens}
            found = self._run(_DECODE, "tokens", rows)
            for row, letters in zip(found.column("text").to_pylist(), found.column("letters").to_pylist(), strict=True):
                texts[row] = letters.encode("latin-1")
            begin = end
        return texts


@lru_cache(maxsize=1)
def _coder(vocabulary: bytes) -> Coder:
    """One coder for all tasks of a worker, so that it keeps the pieces it has met."""
    return Coder(read_ranks(vocabulary))


def _mapped(table: DataFrame, column: str, result: str, vocabulary: str, method: str) -> DataFrame:
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, ROWS) for whole in batches for k in range(0, len(whole), ROWS)):
            values = getattr(_coder(ranks), method)(batch.columns[-1].fill_null(b"").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values, pa.binary())], names)

    rows = table.select(*(c for c in table.columns if c not in (column, result)), table[column].cast("binary").alias(result))
    names = rows.columns
    return rows.mapInArrow(run, rows.schema)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, as little-endian 32-bit integers, in place of the text.

    ``vocabulary`` is the path of a file of ranks, a few megabytes long, which the driver reads. A
    null or empty text has no tokens, bytes that aren't UTF-8 count as U+FFFD, and the names of
    special tokens are ordinary text. All rows and other columns stay as they are; a column that
    already has the name of ``ids`` gives way.
    """
    return _mapped(docs, text, ids, vocabulary, "encode")


def decode(tokens: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``tokens`` with the bytes that ``encode`` made the ids from in place of the ids; null ids stand for none."""
    return _mapped(tokens, ids, text, vocabulary, "decode")
