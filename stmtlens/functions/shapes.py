"""The shape of a SQL text: what stays when literals, comments and layout are taken away."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What a text is read as, from left to right: a comment, a quoted name, a quoted text, a word,
# other characters in a row, or a single character, such as a quote that is never closed.
TOKENS = "|".join([
    r"--[^\n]*+",
    r"/\*[\s\S]*?\*/",
    r"\"[^\"]*+\"",
    r"'[^']*+'",
    r"[\p{L}0-9_.]++",
    r"[^\p{L}0-9_.\"'/\-]++",
    r"[\s\S]",
])


def _is_text(token: Column) -> Column:
    return token.startswith("'") & (F.length(token) > 1)


def statement_shape(text: Column) -> Column:
    """The text with each literal as ``?``, each comment and run of blanks as one blank, trimmed.

    Literals are single-quoted texts, of which several in a row are one, and words that begin
    with a digit. Quoted names and the case of words are kept. Marks that are never closed are ordinary characters.
    """
    tokens = F.regexp_extract_all(text, F.lit(TOKENS), F.lit(0))

    def shown(token: Column, i: Column, all_: Column) -> Column:
        goes_on = (i > 0) & _is_text(F.get(all_, i - 1))
        return (
            F.when(_is_text(token), F.when(goes_on, "").otherwise("?"))
            .when(token.rlike("^[0-9]"), "?")
            .when(token.startswith("--") | (token.startswith("/*") & (F.length(token) > 3)), " ")
            .otherwise(token)
        )

    # An array of one element names the tokens, so that they are worked out once.
    shape = F.transform(F.array(tokens), lambda found: F.array_join(F.transform(found, lambda token, i: shown(token, i, found)), ""))[0]
    return F.trim(F.regexp_replace(shape, "[ \\t\\r\\n]+", " "))
