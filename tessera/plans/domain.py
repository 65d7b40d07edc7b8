"""The five-stage document job: extract, preprocess, chunk, embed, load.

One ``DomainJob`` covers the admin, HR, finance and IT helpdesk domains; they
differ only in settings (domain filter, term rewriting, an extraction column,
whether the text is markup). Each stage is a DataFrame transformation. A job can
save every stage's output as Parquet and later start from any saved stage, and it
reports how many records each stage processed, measured during the run itself.

Plan shape: one shuffle to drop repeated document keys; HTML parsing in Arrow
batches only for markup rows; cleaning and chunking inside the JVM, per row; the
chunk table is written once to the shared checkpoint folder so the vocabulary fit
and the weighting read it instead of recomputing it; the weighting counts each chunk's
tokens in place, by the (bounded, broadcast) vocabulary.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tessera.functions.html import html_text
from tessera.functions.text import (
    FINANCE_TERMS,
    IT_TERMS,
    clean_text,
    extract_error_codes,
    extract_financial_metrics,
    rewrite_terms,
)
from tessera.operators.chunking import chunk_fixed, chunk_semantic, explode_chunks
from tessera.operators.embedding import encode_column, stored_encoder
from tessera.operators.smoothing import smooth_overlap
from tessera.operators.tfidf import fit_vocabulary, remove_stop_tokens
from tessera.session import checkpointed, distinct_by, read_table, require_columns, scratch_path
from tessera.sinks.files import write_files

STAGES = ("extracted", "preprocessed", "chunked", "embedded")
LOADED = "loaded"


def normalized_domain(c) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


@dataclass
class DomainJob:
    """Settings of one domain's document job."""

    domain: str | None = None
    id_col: str = "doc_id"
    text_col: str = "body"
    content_type_col: str | None = "content_type"
    domain_col: str = "domain"
    term_mapping: Sequence[tuple[Sequence[str], str]] = ()
    extraction: tuple[str, Callable[[Column], Column]] | None = None
    clean: bool = True
    # Cut the prepared text into an array of chunks, add to or trim them, and give each text a vector;
    # fixed windows, nothing and TF-IDF weights if not given.
    chunker: Callable[[str], Column] | None = None
    smoother: Callable[[Column], Column] | None = None
    encoder: Callable[[str], Column] | None = None
    chunk_size: int = 1000
    overlap: int = 200
    min_df: int = 5
    max_df: float = 0.95
    max_features: int = 10000
    stop_language: str = "english"
    counts: dict = field(default_factory=dict)

    # -- stages -----------------------------------------------------------
    def extract(self, source: DataFrame) -> DataFrame:
        """Documents of the domain, one per key, with their text (markup parsed)."""
        needed = [self.id_col, self.text_col]
        if self.domain is not None:
            needed.append(self.domain_col)
        if self.content_type_col:
            needed.append(self.content_type_col)
        require_columns(source, needed)
        docs = source
        if self.domain is not None:
            docs = docs.where(normalized_domain(self.domain_col) == self.domain)
        docs = distinct_by(docs.select(*needed), [self.id_col])
        text = F.col(self.text_col)
        if self.content_type_col:
            is_html = F.col(self.content_type_col) == "text/html"
            text = F.coalesce(html_text(F.when(is_html, text)), F.when(~is_html, text))
        return docs.select(F.col(self.id_col).alias("doc_id"), text.alias("text"))

    def preprocess(self, extracted: DataFrame) -> DataFrame:
        """Rewrite terms, extract the domain's column from the rewritten text, clean."""
        text = rewrite_terms("text", self.term_mapping) if self.term_mapping else F.col("text")
        out = extracted.withColumn("text", text)
        if self.extraction:
            name, fn = self.extraction
            out = out.withColumn(name, fn(F.col("text")))
        return out.withColumn("prepared_text", clean_text("text") if self.clean else F.col("text")).drop("text")

    def chunk(self, preprocessed: DataFrame) -> DataFrame:
        """The prepared text's chunks, smoothed if wanted, one row each."""
        keep = ["doc_id"] + ([self.extraction[0]] if self.extraction else [])
        chunks = self.chunker("prepared_text") if self.chunker else chunk_fixed("prepared_text", self.chunk_size, self.overlap)
        chunks = self.smoother(chunks) if self.smoother else chunks
        return explode_chunks(preprocessed, chunks, keep)

    def embed(self, chunked: DataFrame) -> DataFrame:
        """Each chunk's vector, or its TF-IDF weights by a pruned vocabulary that is fitted on all chunks once."""
        if self.encoder:
            return chunked.withColumn("embedding", self.encoder("chunk_text"))
        tokens = remove_stop_tokens(
            F.filter(F.split("chunk_text", " "), lambda t: t != ""), self.stop_language
        )
        with_tokens = chunked.withColumn("_tokens", tokens)
        model = fit_vocabulary(with_tokens, "_tokens", self.min_df, self.max_df, self.max_features)
        self.vocabulary = model
        weighted = model.weight_arrays(with_tokens, ["doc_id", "chunk_id"], "_tokens")
        return weighted.drop("_tokens")

    # -- running ------------------------------------------------------------
    def run(self, source: DataFrame | None, target: str, stage_dir: str | None = None,
            start_at: str = "extracted", target_format: str = "parquet") -> DataFrame:
        """Run from ``start_at`` to the load; returns the target's rows as written.

        With ``stage_dir`` every stage's output is saved there as Parquet
        (replacing an earlier save of that stage) and a later stage can start from
        the previous stage's saved output. Started at ``loaded``, the job only
        writes the saved last stage to the target.
        """
        if start_at not in (*STAGES, LOADED):
            raise ValueError(f"start_at must be one of {(*STAGES, LOADED)}")
        first = (*STAGES, LOADED).index(start_at)
        if first > 0 and not stage_dir:
            raise ValueError("starting at a later stage needs the stage_dir of an earlier run")
        spark = (source.sparkSession if source is not None else None)
        steps = {
            "extracted": self.extract,
            "preprocessed": self.preprocess,
            "chunked": self.chunk,
            "embedded": self.embed,
        }
        self.counts = {}
        current = None
        if first > 0:
            spark = spark or _active_session()
            current = spark.read.parquet(os.path.join(stage_dir, STAGES[first - 1]))
        else:
            current = source
        for stage in STAGES[first:]:
            current = steps[stage](current)
            obs = Observation(stage)
            current = current.observe(obs, F.count(F.lit(1)).alias("records"))
            self.counts[stage] = obs
            spark = current.sparkSession
            if stage_dir:
                path = os.path.join(stage_dir, stage)
                current.write.mode("overwrite").parquet(path)
                current = spark.read.parquet(path)
            elif stage == "chunked":
                current = current.transform(checkpointed)
        loaded = Observation("loaded")
        write_files(current.observe(loaded, F.count(F.lit(1)).alias("records")),
                    target, target_format)
        self.counts["loaded"] = loaded
        return spark.read.format(target_format).load(target)

    def stage_counts(self) -> list[tuple[str, int]]:
        """(stage, records) for the stages of the last run, as observed while it ran."""
        return [(s, int(o.get["records"])) for s, o in self.counts.items()]


def _active_session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def hr_job(term_mapping: Sequence[tuple[Sequence[str], str]] = ()) -> DomainJob:
    return DomainJob(domain="hr", term_mapping=term_mapping)


def it_tickets_job_settings() -> DomainJob:
    return DomainJob(domain=None, id_col="ticket_id", text_col="description",
                     content_type_col=None, term_mapping=IT_TERMS,
                     extraction=("error_codes", extract_error_codes))


CHUNK_COLUMNS = ["doc_id", "chunk_id", "chunk_text", "start_idx", "end_idx"]


def _run(job: DomainJob, source: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    target = scratch_path(source.sparkSession, "chunks")
    out = job.run(source, target)
    return out.select(*CHUNK_COLUMNS, *extra, "terms", "weights")


def admin_docs_job(spark, base_dir: str) -> DataFrame:
    """Admin documents end to end: text, cleaning, 1000/200 chunks, TF-IDF, chunk table."""
    return _run(DomainJob(domain="admin"), read_table(spark, base_dir, "corpus_docs"))


def hr_docs_job(spark, base_dir: str, term_mapping=()) -> DataFrame:
    """HR documents end to end, with an optional caller-supplied term mapping."""
    return _run(hr_job(term_mapping), read_table(spark, base_dir, "corpus_docs"))


def finance_job() -> DomainJob:
    return DomainJob(domain="finance", term_mapping=FINANCE_TERMS,
                     extraction=("financial_metrics", extract_financial_metrics))


def finance_docs_job(spark, base_dir: str) -> DataFrame:
    """Finance documents: standardised finance terms and extracted amounts, then as admin."""
    return _run(finance_job(), read_table(spark, base_dir, "corpus_docs"), ["financial_metrics"])


def it_tickets_job_from(tickets: DataFrame) -> DataFrame:
    """Helpdesk tickets: standardised IT terms and error codes, then as admin."""
    return _run(it_tickets_job_settings(), tickets, ["error_codes"])


def it_tickets_job(spark, base_dir: str) -> DataFrame:
    return it_tickets_job_from(read_table(spark, base_dir, "helpdesk_tickets"))


def stage_row_counts(spark, base_dir: str) -> DataFrame:
    """Records processed by each stage of the admin job, observed during the run."""
    job = DomainJob(domain="admin")
    target = scratch_path(spark, "chunks")
    job.run(read_table(spark, base_dir, "corpus_docs"), target)
    return spark.createDataFrame(job.stage_counts(), "stage string, records bigint")


def docs_checkpoint_resume(spark, base_dir: str, stop_after: str = "chunked") -> DataFrame:
    """The admin job saved stage by stage, then resumed after the stage ``stop_after``.

    A first run saves every stage; the second starts from the saved output of that stage, as after
    a stop, and replaces the later saved stages. After ``embedded`` only the load is left.
    """
    source = read_table(spark, base_dir, "corpus_docs")
    stage_dir = scratch_path(spark, "stages")
    DomainJob(domain="admin").run(source, scratch_path(spark, "chunks"), stage_dir=stage_dir)
    following = (*STAGES, LOADED)[STAGES.index(stop_after) + 1]
    resumed = DomainJob(domain="admin").run(None, scratch_path(spark, "chunks"), stage_dir=stage_dir, start_at=following)
    return resumed.select(*CHUNK_COLUMNS, "terms", "weights")


def finance_vectors_job(spark, base_dir: str, chunker=lambda text: chunk_semantic(text, 100, 1000),
                        smoother=lambda chunks: smooth_overlap(chunks, 100, 100), encoder=None) -> DataFrame:
    """Finance documents as dense vectors of packed sections with context from their neighbours.

    The text isn't cleaned, as the sections follow from its punctuation and line breaks. Without
    an ``encoder`` the one in the table ``encoder_files`` is used.
    """
    if encoder is None:
        options = stored_encoder(read_table(spark, base_dir, "encoder_files"))
        encoder = lambda text: encode_column(text, **options)
    job = finance_job()
    job.clean, job.chunker, job.smoother, job.encoder = False, chunker, smoother, encoder
    out = job.run(read_table(spark, base_dir, "corpus_docs"), scratch_path(spark, "chunks"))
    return out.select(*CHUNK_COLUMNS, "financial_metrics", "embedding")


def chunk_top_terms(spark, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` terms of highest TF-IDF weight in each chunk of the whole corpus.

    Bodies are taken as plain text, cleaned, cut into 1000/200 chunks and weighted
    over all chunks; the weighted chunks are written to Parquet and read back, and
    the ranking is done inside each chunk's own term array (no window, no shuffle).
    """
    job = DomainJob(domain=None, content_type_col=None)
    weighted_path = scratch_path(spark, "weighted")
    weighted = job.run(read_table(spark, base_dir, "corpus_docs"), weighted_path)
    return top_terms(weighted, k)


def top_terms(weighted: DataFrame, k: int = 3) -> DataFrame:
    """Rank each row's (terms, weights) by rounded weight descending, then term."""
    pairs = F.arrays_zip(F.col("terms").alias("term"),
                         F.transform("weights", lambda w: F.round(w, 6)).alias("weight"))
    ranked = F.array_sort(
        F.filter(pairs, lambda p: p["weight"] > 0),
        lambda a, b: F.when(a["weight"] > b["weight"], -1)
        .when(a["weight"] < b["weight"], 1)
        .when(a["term"] < b["term"], -1)
        .when(a["term"] > b["term"], 1)
        .otherwise(0),
    )
    top = weighted.select("doc_id", "chunk_id", F.posexplode(F.slice(ranked, 1, k)).alias("pos", "p"))
    return top.select(
        "doc_id", "chunk_id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("p.term").alias("term"), F.col("p.weight").alias("weight"),
    )


# Expected-result SQL (DuckDB) for chunk_top_terms: the same cleaning, windows and weights.
def _chunk_top_terms_sql() -> str:
    from tessera.functions.patterns import WS
    from tessera.functions.stopwords import ENGLISH_STOP_WORDS

    stops = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    return f"""
WITH d AS (SELECT doc_id, any_value(body) AS body FROM corpus_docs GROUP BY doc_id),
c AS (SELECT doc_id, trim(regexp_replace(regexp_replace(lower(body), '[^\\p{{L}}\\p{{N}}_{WS}]', '', 'g'),
                                         '[{WS}]+', ' ', 'g'), ' ') AS t FROM d),
s AS (SELECT doc_id, t, length(t) AS n FROM c WHERE t IS NOT NULL AND length(t) > 0),
ch AS (SELECT doc_id, k AS chunk_id, substr(t, k * 800 + 1, least(k * 800 + 1000, n) - k * 800) AS chunk_text
       FROM s, range(0, CASE WHEN n <= 1000 THEN 1 ELSE CAST(ceil((n - 1000) / 800.0) AS BIGINT) + 1 END) g(k)),
tok AS (SELECT doc_id, chunk_id, unnest(list_filter(string_split(chunk_text, ' '),
                                                    lambda x: x <> '' AND x NOT IN ({stops}))) AS term FROM ch),
nn AS (SELECT count(*) AS n_chunks FROM ch),
df AS (SELECT term, count(DISTINCT (doc_id, chunk_id)) AS df FROM tok GROUP BY term),
vocab AS (SELECT term, df FROM df, nn WHERE df >= 5 AND df <= 0.95 * nn.n_chunks ORDER BY df DESC, term LIMIT 10000),
tf AS (SELECT doc_id, chunk_id, term, count(*) AS tf FROM tok JOIN vocab USING (term) GROUP BY ALL),
w AS (SELECT doc_id, chunk_id, term, round(tf * ln((nn.n_chunks + 1.0) / (df + 1.0)), 6) AS weight
      FROM tf JOIN vocab USING (term), nn),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id, chunk_id ORDER BY weight DESC, term) AS rank
      FROM w WHERE weight > 0)
SELECT doc_id, chunk_id::INT AS chunk_id, rank::INT AS rank, term, weight FROM r WHERE rank <= 3"""


CHUNK_TOP_TERMS_SQL = _chunk_top_terms_sql()
