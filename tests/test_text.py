"""Cleaning, rewriting, extraction and HTML functions on hand-made rows, including odd ones."""

from __future__ import annotations

import html as std_html
import re
import unicodedata

from pyspark.sql import functions as F

from tessera.functions import html as H
from tessera.functions import text as T
from tessera.operators.relational import filter_collection, lower_trim_columns


def one(spark, value, expr, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("t")).alias("o")).first().o


def test_punctuation_keeps_letters_of_any_script(spark):
    assert one(spark, "café_1, für!", T.remove_punctuation) == "café_1 für"
    assert one(spark, "café_1, für!", lambda c: T.remove_punctuation(c, ascii_only=True)) == "caf_1 fr"


def test_cleaning_follows_its_rule_for_every_character(spark):
    chars = [chr(i) for i in (*range(1, 0x370), *range(0x2000, 0x2070), 0x3000)]
    text = "".join(f"a{c}{c}Z {c}" for c in chars)
    kept = "".join(c for c in text if unicodedata.category(c)[0] in "LN" or c == "_" or c.isspace())
    assert one(spark, text, T.remove_punctuation) == kept
    spaced = "".join(" " if c.isspace() else c for c in text)
    assert one(spark, text, T.collapse_whitespace) == re.sub(" +", " ", spaced)


def test_cleaning_tells_common_characters_apart_first(spark):
    plan = spark.createDataFrame([("a",)], "t string").select(T.clean_text("t"))._jdf.queryExecution().analyzed().toString()
    assert "[[^a-z ]&&" in plan and "[[^!-~]&&" in plan


def test_clean_chain_feeds_each_step(spark):
    assert one(spark, "A1, B!", T.clean_chain) == "a b"
    assert one(spark, None, T.clean_chain) is None


def test_stopwords_keep_case_order_and_repeats(spark):
    assert one(spark, "The cat and the, cat", T.remove_stopwords) == "cat the, cat"
    assert one(spark, "the and", T.remove_stopwords) == ""
    assert one(spark, "", T.remove_stopwords) is None


def test_tokenize(spark):
    assert one(spark, "Hello, wörld!", T.tokenize) == ["Hello", ",", "wörld", "!"]
    assert one(spark, "café ok", T.tokenize) == ["café", "ok"]
    assert one(spark, " \t ", T.tokenize) == []
    assert one(spark, "", T.tokenize) is None


def test_term_rewriting_cascades_and_is_case_sensitive(spark):
    assert one(spark, "portable pc on LAN and lan", lambda c: T.rewrite_terms(c, T.IT_TERMS)) \
        == "laptop on LAN and network"
    assert one(spark, "income, outlay; shortfall incomes", lambda c: T.rewrite_terms(c, T.FINANCE_TERMS)) \
        == "revenue, expense; loss incomes"
    mapping = [(["a", "b c"], "b")]
    assert one(spark, "a c", lambda c: T.rewrite_terms(c, mapping)) == "b"


def test_extraction(spark):
    assert one(spark, "$10M, 5% and 2.3B in 12 months or 7 days", T.extract_financial_metrics) \
        == ["$10M", "5%", "2.3B", "12 m", "7 "]
    assert one(spark, "Error: E-42; error code 500; barcode 77", T.extract_error_codes) == ["E-42", "code", "77"]
    assert one(spark, None, T.extract_error_codes) == []


def test_ascii_punctuation(spark):
    assert one(spark, "a_b-c! «d» é", T.remove_ascii_punctuation) == "abc «d» é"


def test_html_text_and_tags(spark):
    page = '<h1>T</h1><script>x="</p>"</script><p>a <b>b</b> &amp; c</p>'
    assert one(spark, page, H.html_text) == "T a b & c"
    assert one(spark, page, lambda c: H.html_tag_text(c, ["p", "h1"])) == "ab& c T"
    assert one(spark, "<p>Hello</p>", H.html_strip_tags) == "Hello"
    assert one(spark, "", H.html_text) is None
    assert one(spark, "<div>x</div>", lambda c: H.html_tag_text(c, ["li"])) == ""


def test_html_nesting_and_unclosed(spark):
    page = "<ul><li>a<li>b</ul><!-- c --><style>p>q{}</style><p>one<p>two</body>"
    assert H.page_tag_text(page, ["li"]) == "ab b"
    assert H.page_tag_text(page, ["P"]) == "onetwo two"
    assert H.page_text(page) == "a b one two"


def test_unescape_one_pass(spark):
    text = "&amp;lt; &#65;&#x42; &copy; &bogus; <b>"
    assert one(spark, text, H.html_unescape) == std_html.unescape(text) == "&lt; AB © &bogus; <b>"


def test_lower_trim_and_filters(spark):
    df = spark.createDataFrame([(" Finance ", "\tX", 1)], "a string, b string, n int")
    assert tuple(lower_trim_columns(df).first()) == ("finance", "\tx", 1)
    nested = spark.createDataFrame(
        [("1", {"stats": {"views": 5}}), ("2", {"stats": None}), ("3", None)],
        "id string, article struct<stats:struct<views:bigint>>")
    kept = filter_collection(nested, {"article.stats.views": 5}).collect()
    assert [r.id for r in kept] == ["1"]


def test_stray_angle_bracket_and_empty_elements():
    from tessera.functions.html import page_tag_text, page_text

    assert page_text("<p>if x<5 then</p><b>y</b>") == "if x<5 then y"
    assert page_tag_text("<li>a</li><li/><li>b</li>", ["li"]) == "a  b"


def test_very_long_word(spark):
    from pyspark.sql import functions as F

    from tessera.functions.text import tokenize

    word = spark.range(1).select(F.repeat(F.lit("ab"), 500_000).alias("t"))
    assert word.select(F.size(tokenize("t"))).first()[0] == 1
