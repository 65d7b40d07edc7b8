"""Jobs with the stored sentence encoder, against a plain use of its files."""

from __future__ import annotations

import numpy as np
import pytest
from tessera.plans import domain


def test_finance_vectors_cover_the_documents_of_the_domain_job(spark, sf001):
    rows = domain.finance_vectors_job(spark, sf001)
    known = domain.finance_docs_job(spark, sf001).select("doc_id", "financial_metrics").distinct()
    # Blank bodies have a section, but cleaning leaves nothing of them.
    rows = rows.where("trim(BOTH ' \n\t' FROM chunk_text) <> ''")
    assert rows.count() > 0 and rows.where("embedding IS NULL OR size(embedding) <> 64").count() == 0
    found = rows.select("doc_id", "financial_metrics").distinct()
    assert found.exceptAll(known).count() == known.exceptAll(found).count() == 0
