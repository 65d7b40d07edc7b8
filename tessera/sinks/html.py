"""Rows written as one-line HTML fragments, and read back.

Each row becomes ``<tr>`` with one ``<td data-col="name">`` per column. Values
are escaped (``&``, ``<``, ``>``, ``"``, ``'``) and line breaks become character
references, so a fragment is always one line and markup inside values shows as
text; a null is ``<td data-col="name" data-null="1"></td>``, unlike an empty
string. Escaping and parsing are built-in string expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters escaped in fragment values, in the order they are escaped.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;"),
           ("\r", "&#13;"), ("\n", "&#10;"))


def escape_html(c) -> Column:
    out = F.col(c) if isinstance(c, str) else c
    for raw, ref in ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(ref))
    return out


def unescape_html(c) -> Column:
    out = F.col(c) if isinstance(c, str) else c
    for raw, ref in reversed(ESCAPES):
        out = F.replace(out, F.lit(ref), F.lit(raw))
    return out


def to_fragment(columns: Sequence[str]) -> Column:
    cells = [
        F.when(F.col(c).isNull(), F.lit(f'<td data-col="{c}" data-null="1"></td>'))
         .otherwise(F.concat(F.lit(f'<td data-col="{c}">'), escape_html(F.col(c).cast("string")), F.lit("</td>")))
        for c in columns
    ]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))


def write_html(df: DataFrame, path: str, columns: Sequence[str] | None = None, mode: str = "overwrite") -> None:
    """Write one fragment per row as text files, from the executors."""
    columns = list(columns or df.columns)
    df.select(to_fragment(columns).alias("value")).write.mode(mode).text(path)


def read_html(spark, path: str, columns: Sequence[str]) -> DataFrame:
    """Parse fragments written by ``write_html`` back into string columns."""
    lines = spark.read.text(path)
    out = []
    for c in columns:
        cell = F.regexp_extract("value", f'<td data-col="{c}"( data-null="1")?>([^<]*)</td>', 0)
        is_null = cell.contains('data-null="1"')
        body = F.regexp_extract("value", f'<td data-col="{c}">([^<]*)</td>', 1)
        out.append(F.when(is_null, F.lit(None).cast("string")).otherwise(unescape_html(body)).alias(c))
    return lines.select(*out)
