"""Jobs over the document corpus: chunking, smoothing, cleaning and term weighting.

Every job reads ``corpus_docs`` (rows with equal ``doc_id`` are exported copies, so
one row per ``doc_id`` is kept) and works on the raw ``body``. Chunking and
cleaning are per-row JVM expressions; only the weighting jobs aggregate across
documents, through a bounded vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.functions.unicode import normalize_text as fold_unicode
from tessera.operators import chunking as C
from tessera.operators import smoothing as S
from tessera.operators.tfidf import (
    corpus_tokens,
    fit_hashed_tfidf,
    fit_vocabulary,
    with_ngrams,
)
from tessera.session import checkpointed, distinct_by, read_table

CHUNK_COLUMNS = ["doc_id", "chunk_id", "chunk_text", "start_idx", "end_idx"]


def corpus_bodies(spark, base_dir: str) -> DataFrame:
    """``doc_id`` and ``body`` of each distinct document."""
    return distinct_by(read_table(spark, base_dir, "corpus_docs").select("doc_id", "body"), ["doc_id"])


def _chunk_rows(spark, base_dir: str, chunks) -> DataFrame:
    return C.explode_chunks(corpus_bodies(spark, base_dir), chunks, ["doc_id"])


# -- chunking --------------------------------------------------------------

def chunk_word_aligned(spark, base_dir: str, size: int = 1000, overlap: int = 200,
                       align: str = "trim") -> DataFrame:
    """1000/200 windows whose edges move to spaces (``align="trim"`` by default)."""
    return _chunk_rows(spark, base_dir, C.chunk_word_aligned("body", size, overlap, align))


def chunk_array(spark, base_dir: str, size: int = 100) -> DataFrame:
    """Disjoint 100-character slices kept as one array per document."""
    return corpus_bodies(spark, base_dir).select("doc_id", C.chunk_array("body", size).alias("chunks"))


def chunk_sliding(spark, base_dir: str, size: int = 1000, overlap: int = 200) -> DataFrame:
    """A window at every step, short tails included."""
    return _chunk_rows(spark, base_dir, C.chunk_sliding("body", size, overlap))


def chunk_word_count(spark, base_dir: str, words: int = 200) -> DataFrame:
    """Groups of 200 whitespace tokens joined by one space."""
    return _chunk_rows(spark, base_dir, C.chunk_word_count("body", words))


def chunk_semantic(spark, base_dir: str, min_size: int = 100, max_size: int = 1000) -> DataFrame:
    """Greedy packing of separator-delimited sections into 100..1000-character chunks."""
    return _chunk_rows(spark, base_dir, C.chunk_semantic("body", min_size, max_size))


def chunk_sentences(spark, base_dir: str) -> DataFrame:
    """One chunk per sentence, terminator kept."""
    return _chunk_rows(spark, base_dir, C.chunk_sentences("body"))


def chunk_paragraphs(spark, base_dir: str) -> DataFrame:
    """One chunk per paragraph, at blank lines."""
    return _chunk_rows(spark, base_dir, C.chunk_paragraphs("body"))


def chunk_multiscale(spark, base_dir: str, sizes=(1024, 512, 256)) -> DataFrame:
    """Tilings at 1024, 512 and 256 characters, stopping at the first size that fits."""
    return _chunk_rows(spark, base_dir, C.chunk_multiscale("body", sizes))


def chunk_first_valid(spark, base_dir: str) -> DataFrame:
    """Semantic packing when all its chunks have 1..1500 characters, else 1000/200 windows."""
    choice = C.chunk_first_valid(
        [("semantic", C.chunk_semantic("body", 100, 1000)),
         ("fixed", C.chunk_fixed("body", 1000, 200))],
        C.chunk_length_between(1, 1500),
    )
    picked = corpus_bodies(spark, base_dir).select("doc_id", choice.alias("c"))
    return picked.select("doc_id", F.inline("c.chunks"), F.col("c.strategy").alias("strategy"))


def smooth_sentence_boundary(spark, base_dir: str) -> DataFrame:
    """1000/200 windows with partial sentences trimmed from their inner edges."""
    chunks = S.smooth_sentence_boundary(C.chunk_fixed("body", 1000, 200), 100, 100)
    return _chunk_rows(spark, base_dir, chunks)


def smooth_overlap(spark, base_dir: str) -> DataFrame:
    """1000/0 windows with up to 100 characters of context from each neighbour."""
    chunks = S.smooth_overlap(C.chunk_fixed("body", 1000, 0), 100, 100)
    return _chunk_rows(spark, base_dir, chunks)


# -- cleaning -----------------------------------------------------------------

def remove_stopwords(spark, base_dir: str, language: str = "english", custom=()) -> DataFrame:
    """Bodies without stop words; case, order, repeats and attached punctuation kept."""
    docs = corpus_bodies(spark, base_dir)
    return docs.select("doc_id", T.remove_stopwords("body", language, custom).alias("cleaned_text"))


def tokenize(spark, base_dir: str) -> DataFrame:
    """Word and punctuation tokens of each body."""
    return corpus_bodies(spark, base_dir).select("doc_id", T.tokenize("body").alias("tokens"))


def clean_chain(spark, base_dir: str, steps=("lowercase", "remove_punctuation",
                                               "remove_numbers", "remove_whitespace")) -> DataFrame:
    """Bodies through an ordered list of cleaning steps, each feeding the next."""
    docs = corpus_bodies(spark, base_dir)
    return docs.select("doc_id", T.clean_chain("body", steps).alias("cleaned_text"))


def normalize_text(spark, base_dir: str) -> DataFrame:
    """Bodies with accents, quotes and dashes folded and invisible characters dropped."""
    return corpus_bodies(spark, base_dir).select("doc_id", fold_unicode("body").alias("body"))


def filter_text(spark, base_dir: str, min_chars: int = 200, max_chars: int = 50000,
                min_words: int = 30, max_words: int = 10000) -> DataFrame:
    """Documents whose length and word count lie within bounds (inclusive)."""
    docs = corpus_bodies(spark, base_dir).where(F.col("body").isNotNull())
    sized = docs.select("doc_id", F.char_length("body").alias("n_chars"),
                        T.count_words("body").cast("int").alias("n_words"))
    return sized.where(F.col("n_chars").between(min_chars, max_chars)
                       & F.col("n_words").between(min_words, max_words))


# -- term weighting ------------------------------------------------------------

def _token_docs(spark, base_dir: str, stop_language="english") -> DataFrame:
    return corpus_bodies(spark, base_dir).select(
        "doc_id", corpus_tokens("body", stop_language).alias("tokens"))


def tfidf_hashed(spark, base_dir: str, num_features: int = 10000, min_doc_freq: int = 5) -> DataFrame:
    """TF-IDF in 10,000 hashed buckets; buckets in fewer than 5 documents weigh 0."""
    docs = _token_docs(spark, base_dir).transform(checkpointed)
    model = fit_hashed_tfidf(docs, "tokens", num_features, min_doc_freq)
    return model.bucket_weights(docs, ["doc_id"])


def corpus_vocabulary(spark, base_dir: str, min_df: int = 5, max_df: float = 0.95,
                      max_features: int = 10000) -> DataFrame:
    """The pruned vocabulary with document frequency and inverse weight."""
    docs = _token_docs(spark, base_dir)
    return fit_vocabulary(docs, "tokens", min_df, max_df, max_features).vocabulary


def term_frequency(spark, base_dir: str, binary: bool = False) -> DataFrame:
    """Occurrences (or 0/1 presence) of vocabulary terms per document."""
    docs = _token_docs(spark, base_dir).transform(checkpointed)
    model = fit_vocabulary(docs, "tokens")
    return model.term_frequencies(docs, ["doc_id"], "tokens", binary)


def tfidf_ngrams(spark, base_dir: str, n_max: int = 2) -> DataFrame:
    """TF-IDF over unigrams and bigrams on a pruned vocabulary."""
    docs = _token_docs(spark, base_dir).select(
        "doc_id", with_ngrams("tokens", n_max).alias("terms")).transform(checkpointed)
    model = fit_vocabulary(docs, "terms")
    return model.weights(docs, ["doc_id"], "terms")


# -- expected-result SQL (DuckDB, over the tables registered as views by name) ---------

def _ws() -> str:
    from tessera.functions.patterns import WS

    return WS


def _stop_list() -> str:
    from tessera.functions.stopwords import ENGLISH_STOP_WORDS

    return ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)


_DOCS = "WITH d AS (SELECT doc_id, any_value(body) AS body FROM corpus_docs GROUP BY doc_id)"

CHUNK_ARRAY_SQL = _DOCS + """
SELECT doc_id,
       CASE WHEN body IS NULL THEN NULL
            WHEN length(body) = 0 THEN []::VARCHAR[]
            ELSE list_transform(range(0, length(body), 100), lambda i: substr(body, i + 1, 100)) END AS chunks
FROM d"""

CHUNK_SLIDING_SQL = _DOCS + """,
w AS (SELECT doc_id, body, length(body) AS n FROM d WHERE length(body) > 0)
SELECT doc_id, k::INT AS chunk_id, substr(body, k * 800 + 1, least(k * 800 + 1000, n) - k * 800) AS chunk_text,
       (k * 800)::INT AS start_idx, least(k * 800 + 1000, n)::INT AS end_idx
FROM w, range(0, CAST(ceil(n / 800.0) AS BIGINT)) t(k)"""

CHUNK_WORD_ALIGNED_SQL = _DOCS + """,
w AS (SELECT doc_id, body, length(body) AS n,
             CASE WHEN length(body) <= 1000 THEN 1 ELSE CAST(ceil((length(body) - 1000) / 800.0) AS BIGINT) + 1 END AS cnt
      FROM d WHERE length(body) > 0),
k AS (SELECT doc_id, body, n, cnt, k, k * 800 AS s0, least(k * 800 + 1000, n) AS e0
      FROM w, range(0, cnt) t(k)),
s AS (SELECT *, CASE WHEN k > 0 AND strpos(substr(body, s0 + 1, e0 - s0), ' ') - 1 > 0
                     THEN s0 + strpos(substr(body, s0 + 1, e0 - s0), ' ') ELSE s0 END AS s1 FROM k),
r AS (SELECT *, substr(body, s1 + 1, e0 - s1) AS rest FROM s),
e AS (SELECT *, CASE WHEN k < cnt - 1 AND contains(rest, ' ')
                          AND length(regexp_extract(rest, '^([\\s\\S]*) ', 1)) > 0
                     THEN s1 + length(regexp_extract(rest, '^([\\s\\S]*) ', 1)) ELSE e0 END AS e1 FROM r)
SELECT doc_id, k::INT AS chunk_id, substr(body, s1 + 1, e1 - s1) AS chunk_text, s1::INT AS start_idx, e1::INT AS end_idx
FROM e"""

CHUNK_MULTISCALE_SQL = _DOCS + """,
w AS (SELECT doc_id, body, length(body) AS n FROM d WHERE length(body) > 0),
tiles AS (
  SELECT doc_id, body, n, s.size, s.ord, t.k
  FROM w, (VALUES (1024, 0), (512, 1), (256, 2)) s(size, ord), range(0, CAST(ceil(n / s.size) AS BIGINT)) t(k)
  WHERE s.ord = 0 OR (s.ord = 1 AND n > 1024) OR (s.ord = 2 AND n > 512 AND n > 1024))
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY ord, k) - 1)::INT AS chunk_id,
       substr(body, k * size + 1, least(size, n - k * size)) AS chunk_text, (k * size)::INT AS start_idx,
       least(k * size + size, n)::INT AS end_idx, size::INT AS chunk_size
FROM tiles"""


def _sql_tokens(expr: str) -> str:
    return f"list_filter(regexp_split_to_array({expr}, '[{_ws()}]+'), lambda x: x <> '')"


CHUNK_WORD_COUNT_SQL = _DOCS + f""",
t AS (SELECT doc_id, {_sql_tokens('body')} AS toks FROM d WHERE body IS NOT NULL),
g AS (SELECT doc_id, toks, len(toks) AS m FROM t WHERE len(toks) > 0)
SELECT doc_id, i::INT AS chunk_id, array_to_string(toks[i * 200 + 1 : i * 200 + 200], ' ') AS chunk_text
FROM g, range(0, CAST(ceil(m / 200.0) AS BIGINT)) r(i)"""

CLEAN_CHAIN_SQL = _DOCS + f"""
SELECT doc_id,
       regexp_replace(regexp_replace(regexp_replace(lower(body), '[^\\p{{L}}\\p{{N}}_{_ws()}]', '', 'g'),
                                     '\\p{{Nd}}+', '', 'g'), '[{_ws()}]+', ' ', 'g') AS cleaned_text
FROM d"""

REMOVE_STOPWORDS_SQL = _DOCS + f"""
SELECT doc_id,
       CASE WHEN body IS NULL OR body = '' THEN NULL
            ELSE array_to_string(list_filter({_sql_tokens('body')},
                                             lambda x: lower(x) NOT IN ({_stop_list()})), ' ') END AS cleaned_text
FROM d"""

TOKENIZE_SQL = _DOCS + f"""
SELECT doc_id,
       CASE WHEN body IS NULL OR body = '' THEN NULL
            ELSE regexp_extract_all(body, '(?:[\\p{{L}}\\p{{N}}_]\\p{{M}}*)+|[^{_ws()}]') END AS tokens
FROM d"""

FILTER_TEXT_SQL = _DOCS + f""",
s AS (SELECT doc_id, length(body)::INT AS n_chars, len({_sql_tokens('body')})::INT AS n_words
      FROM d WHERE body IS NOT NULL)
SELECT * FROM s WHERE n_chars BETWEEN 200 AND 50000 AND n_words BETWEEN 30 AND 10000"""

_TOKEN_ROWS = _DOCS + f""",
t AS (SELECT doc_id, unnest(list_filter(regexp_split_to_array(lower(body), '[ \\t\\n\\x0B\\f\\r]'),
                                        lambda x: x <> '' AND x NOT IN ({_stop_list()}))) AS term
      FROM d WHERE body IS NOT NULL),
n AS (SELECT count(*) AS n_docs FROM d),
df AS (SELECT term, count(DISTINCT doc_id) AS df FROM t GROUP BY term),
vocab AS (SELECT term, df FROM df, n WHERE df >= 5 AND df <= 0.95 * n.n_docs ORDER BY df DESC, term LIMIT 10000)"""

CORPUS_VOCABULARY_SQL = _TOKEN_ROWS + """
SELECT term, (row_number() OVER (ORDER BY df DESC, term) - 1)::INT AS rank, df,
       ln((n.n_docs + 1.0) / (df + 1.0)) AS idf
FROM vocab, n"""

TERM_FREQUENCY_SQL = _TOKEN_ROWS + """
SELECT doc_id, term, count(*) AS tf FROM t JOIN vocab USING (term) GROUP BY doc_id, term"""


# -- single cleaning steps and fixed windows over the corpus ----------------------

def _cleaned(spark, base_dir: str, fn) -> DataFrame:
    return corpus_bodies(spark, base_dir).select("doc_id", fn("body").alias("cleaned_text"))


def lowercase(spark, base_dir: str) -> DataFrame:
    """Bodies lowercased."""
    return _cleaned(spark, base_dir, T.lowercase)


def remove_punctuation(spark, base_dir: str) -> DataFrame:
    """Bodies without characters other than letters, digits, underscore and whitespace."""
    return _cleaned(spark, base_dir, T.remove_punctuation)


def remove_numbers(spark, base_dir: str) -> DataFrame:
    """Bodies without runs of decimal digits."""
    return _cleaned(spark, base_dir, T.remove_numbers)


def collapse_whitespace(spark, base_dir: str) -> DataFrame:
    """Bodies with each whitespace run turned into one space (not trimmed)."""
    return _cleaned(spark, base_dir, T.collapse_whitespace)


def standardize_finance_terms(spark, base_dir: str) -> DataFrame:
    """Bodies with finance synonyms rewritten to their standard terms."""
    return _cleaned(spark, base_dir, lambda c: T.rewrite_terms(c, T.FINANCE_TERMS))


def extract_financial_metrics(spark, base_dir: str) -> DataFrame:
    """Amounts and percentages mentioned in each body."""
    docs = corpus_bodies(spark, base_dir)
    return docs.select("doc_id", T.extract_financial_metrics("body").alias("financial_metrics"))


def chunk_fixed(spark, base_dir: str, size: int = 1000, overlap: int = 0) -> DataFrame:
    """Fixed 1000-character windows, stopping at the first that reaches the end."""
    return _chunk_rows(spark, base_dir, C.chunk_fixed("body", size, overlap))


REMOVE_NUMBERS_SQL = _DOCS + """
SELECT doc_id, regexp_replace(body, '\\p{Nd}+', '', 'g') AS cleaned_text FROM d"""

COLLAPSE_WHITESPACE_SQL = _DOCS + f"""
SELECT doc_id, regexp_replace(body, '[{_ws()}]+', ' ', 'g') AS cleaned_text FROM d"""

CHUNK_FIXED_SQL = _DOCS + """,
w AS (SELECT doc_id, body, length(body) AS n FROM d WHERE length(body) > 0)
SELECT doc_id, k::INT AS chunk_id, substr(body, k * 1000 + 1, least(k * 1000 + 1000, n) - k * 1000) AS chunk_text,
       (k * 1000)::INT AS start_idx, least(k * 1000 + 1000, n)::INT AS end_idx
FROM w, range(0, CASE WHEN n <= 1000 THEN 1 ELSE CAST(ceil((n - 1000) / 1000.0) AS BIGINT) + 1 END) t(k)"""

TFIDF_NGRAMS_SQL = _DOCS + f""",
toks AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(body), '[ \\t\\n\\x0B\\f\\r]'),
                                    lambda x: x <> '' AND x NOT IN ({_stop_list()})) AS t
         FROM d WHERE body IS NOT NULL),
terms AS (SELECT doc_id, unnest(list_concat(t, list_transform(range(1, len(t)),
                                                              lambda i: t[i] || ' ' || t[i + 1]))) AS term
          FROM toks),
n AS (SELECT count(*) AS n_docs FROM d),
df AS (SELECT term, count(DISTINCT doc_id) AS df FROM terms GROUP BY term),
vocab AS (SELECT term, df FROM df, n WHERE df >= 5 AND df <= 0.95 * n.n_docs ORDER BY df DESC, term LIMIT 10000)
SELECT doc_id, term, count(*) * ln((any_value(n.n_docs) + 1.0) / (any_value(df) + 1.0)) AS weight
FROM terms JOIN vocab USING (term), n GROUP BY doc_id, term"""
