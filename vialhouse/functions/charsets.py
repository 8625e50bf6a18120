"""Charset detection and strict decoding of binary columns."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"
UTF_16LE = "UTF-16LE"
UTF_16BE = "UTF-16BE"
WINDOWS_1252 = "windows-1252"

BYTE_ORDER_MARKS = {
    UTF_8: codecs.BOM_UTF8,
    UTF_16LE: codecs.BOM_UTF16_LE,
    UTF_16BE: codecs.BOM_UTF16_BE,
}

# Byte-level regexes for valid UTF-16: complete code units, with every high surrogate followed by a low one.
_VALID_UTF_16 = {
    UTF_16LE: r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    UTF_16BE: r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}

# Spark has no Windows-1252 decoder. The charset matches Latin-1 except for bytes 0x80 to 0x9F;
# these are the characters assigned in that range.
_WINDOWS_EXTRAS = bytes(range(0x80, 0xA0)).decode("cp1252", "ignore")
_WINDOWS_EXTRAS_AS_LATIN_1 = _WINDOWS_EXTRAS.encode("cp1252").decode("latin-1")


def as_latin_1(content: Column) -> Column:
    """Decode as Latin-1 (one character per byte) so string functions and regexes can work on raw bytes."""
    return F.decode(content, "ISO-8859-1")


def detect_bom_charset(content: Column) -> Column:
    """Return the charset indicated by a leading byte-order mark (BOM), or null if there is none."""
    return F.coalesce(
        *(F.when(_has_bom(content, charset), charset) for charset in BYTE_ORDER_MARKS)
    )


def detect_charset(content: Column) -> Column:
    """Detect the charset from the BOM, falling back to UTF-8 if fully valid and to Windows-1252 otherwise."""
    is_utf_8 = F.is_valid_utf8(content.cast("string"))
    return F.coalesce(
        detect_bom_charset(content),
        F.when(is_utf_8, UTF_8).when(~is_utf_8, WINDOWS_1252),
    )


def decode_text(content: Column) -> Column:
    """Decode content using its detected charset and strip the BOM.

    Decoding is strict: an invalid byte sequence is never replaced and makes the whole result null.
    """
    return (
        F.when(_has_bom(content, UTF_8), _decode_utf_8(_strip_bom(content, UTF_8)))
        .when(
            _has_bom(content, UTF_16LE),
            decode_utf_16(_strip_bom(content, UTF_16LE), UTF_16LE),
        )
        .when(
            _has_bom(content, UTF_16BE),
            decode_utf_16(_strip_bom(content, UTF_16BE), UTF_16BE),
        )
        .otherwise(F.coalesce(_decode_utf_8(content), _decode_windows_1252(content)))
    )


def decode_utf_16(content: Column, charset: str) -> Column:
    """Decode UTF-16LE or UTF-16BE, returning null for malformed input that would fail the Spark task."""
    no_surrogates = (F.length(content) % 2 == 0) & as_latin_1(content).rlike(
        r"\A(?>[^\xD8-\xDF]*)\z"
    )
    return F.when(
        no_surrogates | as_latin_1(content).rlike(_VALID_UTF_16[charset]),
        F.decode(content, charset),
    )


def text_hash(text: Column) -> Column:
    """Return the hex MD5 of the UTF-8 encoded text, so the hash is independent of the source charset."""
    return F.md5(text.cast("binary"))


def _has_bom(content: Column, charset: str) -> Column:
    bom = BYTE_ORDER_MARKS[charset]
    return F.substring(content, 1, len(bom)) == F.lit(bom)


def _strip_bom(content: Column, charset: str) -> Column:
    return F.substr(content, F.lit(len(BYTE_ORDER_MARKS[charset]) + 1))


def _decode_utf_8(content: Column) -> Column:
    return F.try_validate_utf8(content.cast("string"))


def _decode_windows_1252(content: Column) -> Column:
    def replace_byte(text: Column, byte: Column) -> Column:
        character = F.translate(byte, _WINDOWS_EXTRAS_AS_LATIN_1, _WINDOWS_EXTRAS)
        return F.when(character != byte, F.replace(text, byte, character))

    # These bytes are rare, so replacing each one is much cheaper than translating the whole string.
    special_bytes = F.array_distinct(
        F.regexp_extract_all(as_latin_1(content), F.lit(r"[\x80-\x9F]"), 0)
    )
    return F.aggregate(special_bytes, as_latin_1(content), replace_byte)
