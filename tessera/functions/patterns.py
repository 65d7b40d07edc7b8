"""Character classes shared by the text functions.

Spark evaluates regular expressions with ``java.util.regex``, whose ``\\s`` and
``\\d`` are ASCII-only. Text here is multilingual, so the classes are spelled out:
``WS`` lists exactly the characters Python's ``str.isspace`` accepts, so that
"Unicode whitespace" means the same thing in Spark, in Python helpers and in tests.
"""

# Unicode whitespace, as Java character-class content (matches Python's str.isspace).
WS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# ASCII whitespace, the characters Spark ML's Tokenizer splits on one at a time.
ASCII_WS = r" \t\n\x0B\f\r"
# Word characters: letters, digits and underscore in any script.
WORD = r"\p{L}\p{N}_"
# Sentence terminators.
TERMINATORS = r".!?"


def escape_regex(literal: str) -> str:
    """Escape ``literal`` so a Java regular expression matches it verbatim."""
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}-&~#" else ch for ch in literal)


def escape_replacement(literal: str) -> str:
    """Escape ``literal`` for use as a Java ``replaceAll`` replacement."""
    return literal.replace("\\", "\\\\").replace("$", "\\$")


def let(value, body):
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark re-evaluates an outer expression each time a higher-order function's
    lambda refers to it; binding it through a one-element ``transform`` makes it
    a plain variable inside ``body``.
    """
    from pyspark.sql import functions as F

    return F.transform(F.array(value), body)[0]
