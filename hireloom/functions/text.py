"""Column expressions for decoding and normalising text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.expressions import as_column

# Valid multi-byte UTF-8 sequences (RFC 3629), matched against one character per byte.
_UTF8_SEQUENCE_PATTERN = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def normalise_label(label: Column | str) -> Column:
    """Trim and lowercase a label."""
    return F.lower(F.trim(label))


def strip_accents(text: Column) -> Column:
    """Remove diacritics from Latin letters. ASCII-only text skips the slow ``translate`` call."""
    letters = [chr(code) for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
    base_letters = [unicodedata.normalize("NFD", letter)[0] for letter in letters]
    combining_marks = [chr(code) for code in range(0x300, 0x370)]
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(
        F.translate(text, "".join(letters + combining_marks), "".join(base_letters))
    )


def decode_utf8(content: Column | str) -> Column:
    """Decode UTF-8, dropping invalid bytes. Replacement characters in the input are preserved."""
    text = as_column(content).cast("string")
    byte_string = F.decode(content, "ISO-8859-1")
    repaired = F.regexp_replace(
        byte_string, rf"({_UTF8_SEQUENCE_PATTERN})|[\x80-\xFF]", "$1"
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.encode(repaired, "ISO-8859-1").cast("string")
    )


def normalise_newlines(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
