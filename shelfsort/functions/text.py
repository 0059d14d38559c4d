"""Column functions for product titles, folder names and image locations.

Every function maps Column -> Column with built-in Spark expressions, so they
stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the title network ignores: the first group becomes a space, the
# last two ('[' and '(') are deleted.
PUNCT_TO_SPACE = "])'\".,!?/-_+~"
PUNCT_TO_DELETE = "[("

# Unicode white space as Java regex: (?U) makes \s cover no-break and ideographic spaces.
_WS = r"(?U)\s"

# Script classes of the default tagger.
HANGUL_CLASS = r"\x{AC00}-\x{D7A3}\x{1100}-\x{11FF}\x{3131}-\x{318E}"
TOKEN_PATTERN = rf"[{HANGUL_CLASS}]+|[\p{{L}}&&[^{HANGUL_CLASS}]]+|\p{{Nd}}+"

# Word pattern of the n-gram counter: runs of two or more letters, digits or '_'.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

DEFAULT_IMAGE_BASE = "http://img.shopfeed.invalid/files/data/images/"


def strip_punctuation(c: Column) -> Column:
    """Delete '[' and '(' and turn ] ) ' " . , ! ? / - _ + ~ into spaces, without merging spaces."""
    return F.translate(c, PUNCT_TO_SPACE + PUNCT_TO_DELETE, " " * len(PUNCT_TO_SPACE))


def strip_unicode(c: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def clean_text(c: Column) -> Column:
    """Strip and lower-case, unless the text contains ':' (then it stays unchanged)."""
    return F.when(c.contains(":"), c).otherwise(F.lower(strip_unicode(c)))


def collapse_whitespace(c: Column) -> Column:
    """Turn every run of Unicode white space into one space and strip the ends."""
    return F.regexp_replace(F.regexp_replace(c, rf"{_WS}+", " "), r"^ | $", "")


def keep_letters(c: Column) -> Column:
    """Keep only ASCII space, Hangul compatibility letters and syllables, and A-Z / a-z."""
    return F.regexp_replace(c, r"[^ \x{3131}-\x{3163}\x{AC00}-\x{D7A3}A-Za-z]", "")


def tag_tokens(c: Column) -> Column:
    """Default script-run tagger: 'surface/Tag' tokens joined by single spaces.

    Runs of Hangul are tagged Hangul, runs of other letters Alpha and runs of
    decimal digits Number; every other character separates tokens.
    """
    runs = F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)
    tagged = F.transform(
        runs,
        lambda t: F.concat(
            t,
            F.lit("/"),
            F.when(t.rlike(rf"^[{HANGUL_CLASS}]"), F.lit("Hangul"))
            .when(t.rlike(r"^\p{Nd}"), F.lit("Number"))
            .otherwise(F.lit("Alpha")),
        ),
    )
    return F.array_join(tagged, " ")


def title_words(tokens: Column, pattern: str = WORD_PATTERN) -> Column:
    """Lower-cased words of a token string, as the n-gram counter sees them."""
    return F.regexp_extract_all(F.lower(tokens), F.lit(pattern), 0)


def ngram_terms(words: Column, max_n: int = 4) -> Column:
    """All runs of 1 to ``max_n`` consecutive words, each joined by one space."""
    def gram(n: int):
        # A one-argument lambda: Spark passes (element, index) to a two-argument one.
        return lambda i: F.array_join(F.slice(words, i, n), " ")

    parts = []
    for n in range(1, max_n + 1):
        size = F.size(words)
        parts.append(
            F.when(size >= n, F.transform(F.sequence(F.lit(1), size - n + 1), gram(n))).otherwise(
                F.array().cast("array<string>")
            )
        )
    return F.concat(*parts)


def digits_path(c: Column) -> Column:
    """Each character of the text followed by '/': 1203 -> '1/2/0/3/'."""
    return F.regexp_replace(c.cast("string"), "(.)", "$1/")


def image_url(product_seq: Column, base: str = DEFAULT_IMAGE_BASE) -> Column:
    """Catalog image URL: base, each digit of the key followed by '/', then 'img.jpg'."""
    return F.when(product_seq.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(base), digits_path(product_seq), F.lit("img.jpg"))
    )


def label_from_folder(folder: Column) -> Column:
    """Lower-case, then turn each run of characters outside a-z and 0-9 into one space."""
    return F.regexp_replace(F.lower(folder), "[^a-z0-9]+", " ")


def plain_int(c: Column, type_name: str = "bigint") -> Column:
    """Parse a trimmed plain integer ('-' allowed); anything else, or out of range, is null."""
    t = strip_unicode(c)
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast(type_name))


def decimal_number(c: Column) -> Column:
    """Parse a trimmed decimal number such as '15550.0' or '4740'; anything else is null."""
    t = strip_unicode(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
