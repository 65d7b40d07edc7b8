"""tessera: text preparation for search and analytics, written as Spark jobs.

The library reads documents from files, catalog tables, relational and document
stores; extracts text from HTML; cleans and standardises it; cuts it into chunks;
weights terms by TF-IDF or encodes chunks into dense vectors; searches vectors;
and loads results in full, as type-2 history, or from change records.

Column-level building blocks live in ``tessera.functions``, DataFrame
transformations in ``tessera.operators``, readers and writers in
``tessera.sources`` and ``tessera.sinks``, end-to-end jobs in ``tessera.plans``
and continuous versions in ``tessera.streaming``.
"""

__version__ = "0.1.0"
