"""Two comment tokenizers and the text normalization steps they use.

`words` is used for the frequency tables: "Well-known, isn't it?" yields wellknown and isnt.
`tokens` preserves the wording for comparing whole comments: it yields well, known, isn't and it.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORD_LENGTH = 4


def blank_nonprinting(text: Column) -> Column:
    """Replace every Unicode separator and control character with a space."""
    return F.regexp_replace(text, r"[\p{Z}\p{Cc}&&[^ ]]", " ")


def strip_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[0-9]", "")


def strip_punctuation(text: Column) -> Column:
    """Remove Unicode punctuation. Symbols such as $ and + are preserved."""
    return F.regexp_replace(text, r"\p{P}", "")


def dashes_to_space(text: Column) -> Column:
    """Replace hyphens and em dashes with spaces."""
    return F.regexp_replace(text, "[-—]", " ")


def keep_letters(text: Column) -> Column:
    """Remove everything except letters, ASCII whitespace, apostrophes and backticks."""
    return F.regexp_replace(text, r"[^\p{L}\s'’`]+", "")


def squeeze_blanks(text: Column) -> Column:
    """Collapse runs of two or more spaces or tabs into a single space."""
    return F.regexp_replace(text, r"[ \t]{2,}", " ")


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def words(text: Column, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Tokenize text into lowercase words in order, removing digits, punctuation and short words.

    Words are delimited by Unicode separators and control characters, as in `blank_nonprinting`.
    """
    # Matching printable ASCII first skips the Unicode category lookup for most characters.
    word_pattern = r"[!-~[^\p{Z}\p{Cc}]]" + f"{{{min_length},}}+"
    return F.regexp_extract_all(
        strip_punctuation(F.lower(strip_digits(text))), F.lit(word_pattern), 0
    )


def tokenize_without_stop_words(text: Column, stop_words: Collection[str]) -> Column:
    """Tokenize text with `words` and remove stop words, preserving order."""
    return F.filter(words(text), lambda word: ~word.isin(*stop_words))


def tokens(text: Column) -> Column:
    """Return the lowercase tokens in order, splitting on whitespace and dashes and preserving apostrophes."""
    return F.regexp_extract_all(
        keep_letters(dashes_to_space(F.lower(text))), F.lit(r"\S+"), 0
    )


def fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used to detect duplicates without shuffling the full text."""
    return F.unhex(F.sha2(text, 256))
