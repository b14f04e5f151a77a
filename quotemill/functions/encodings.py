"""Charset detection and decoding for fetched page bodies."""

import codecs
import re
import sys
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
# Python codec names for web encodings, and the labels that browsers map to a superset encoding.
_WEB_CODECS_PATTERN = (
    r"utf-(8|16.*)|ascii|cp\d+|iso(8859|2022).*|koi8-.|euc_..|shift_jis|gb.*|big5.*"
)
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gbk",
    "utf-16": "utf-16-le",
}

_COMMENT_OR_META_RE = re.compile(
    rb"""(?is)<!--.*?(?:-->|$)|<meta[\s/]((?:"[^"]*+"|'[^']*+'|[^>])*+)"""
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_CONTENT_CHARSET_RE = re.compile(r"""charset\s*+=\s*+["']?([^\s"';]*)""")


class DecodedBody(NamedTuple):
    """A decoded page body and its encoding.

    ``decided_by`` is the source of the encoding: 'bom', 'header', 'meta' or 'default'.
    """

    decided_by: str
    encoding: str
    page_text: str


def decode_body(body: bytes, header_charset: str | None = None) -> DecodedBody:
    """Decode a body using its BOM, HTTP header charset or first meta charset, in that order.

    Unknown charsets are skipped. If none is found, try UTF-8 and fall back to windows-1252.
    Undecodable bytes are replaced with U+FFFD.
    """
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return DecodedBody(
                "bom", encoding, body[len(bom) :].decode(encoding, "replace")
            )
    if encoding := _normalise_encoding(header_charset or ""):
        return DecodedBody("header", encoding, body.decode(encoding, "replace"))
    if encoding := _detect_meta_encoding(body):
        return DecodedBody("meta", encoding, body.decode(encoding, "replace"))
    try:
        return DecodedBody("default", "utf-8", body.decode())
    except UnicodeDecodeError:
        return DecodedBody(
            "default", "windows-1252", body.decode("windows-1252", "replace")
        )


def decode_body_column(body: Column) -> Column:
    """Decode a binary column into a :class:`DecodedBody` struct. Returns null for a null body."""
    schema = pa.struct(dict.fromkeys(DecodedBody._fields, pa.string()))

    @arrow_udf(from_arrow_type(schema))
    def decode_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            (decode_body(b.as_py()) if b.is_valid else None for b in bodies), schema
        )

    return decode_bodies(body)


def _normalise_encoding(label: str) -> str | None:
    try:
        name = codecs.lookup(label).name
    except (LookupError, ValueError):
        return None
    if not re.fullmatch(_WEB_CODECS_PATTERN, name):
        return None
    return (
        _ENCODING_SUPERSETS.get(name, name)
        .replace("cp125", "windows-125")
        .replace("16-", "16")
    )


def _detect_meta_encoding(body: bytes) -> str | None:
    for match in _COMMENT_OR_META_RE.finditer(body):
        pairs = _ATTRIBUTE_RE.findall((match[1] or b"").decode("latin-1").lower())
        attributes = {name: value.strip("\"' /") for name, value in reversed(pairs)}
        labels = [attributes.get("charset", "")]
        if attributes.get("http-equiv") == "content-type":
            labels += _CONTENT_CHARSET_RE.findall(attributes.get("content", ""))
        for encoding in filter(None, map(_normalise_encoding, labels)):
            # The tag was readable as ASCII, so a UTF-16 declaration must be wrong.
            return "utf-8" if encoding.startswith("utf-16") else encoding
    return None
