"""Lenient URL parsing.

Referrers contain raw spaces, unescaped percent signs and repeated parameters, all of which Spark's
``parse_url`` rejects or parses incorrectly. These expressions accept any string and never fail.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

from touchledger.functions.text import (
    SPACE_PATTERN,
    WHITESPACE,
    strip_or_empty,
    escape_regex,
    strip,
)

_HEX = "[0-9A-Fa-f]"
_LONE_PERCENT = f"%(?!{_HEX}{{2}})"
# Java treats an encoded surrogate as one invalid sequence; Unicode counts each byte separately.
_SURROGATE_LEAD = f"%[Ee][Dd](?=%[ABab]{_HEX})"


def _ipv6_pattern() -> str:
    """Build a regex for the IPv6 address grammar in RFC 3986, section 3.2.2."""
    hextet = f"{_HEX}{{1,4}}"
    octet = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    low_32_bits = rf"(?:{hextet}:{hextet}|{octet}(?:\.{octet}){{3}})"

    def compressed_prefix(max_hextets: int) -> str:
        return (
            f"(?:{hextet}(?::{hextet}){{0,{max_hextets - 1}}})?::"
            if max_hextets
            else "::"
        )

    prefixes = [f"(?:{hextet}:){{6}}"] + [
        f"{compressed_prefix(n)}(?:{hextet}:){{{5 - n}}}" for n in range(6)
    ]
    return f"(?:{'|'.join(prefixes)}){low_32_bits}|{compressed_prefix(6)}{hextet}|{compressed_prefix(7)}"


_NAME = r"[^/?#\[\]@:]"
# The regex skips whitespace around the URL, which is much cheaper than stripping it first.
_HOST = (
    rf"\A{SPACE_PATTERN}*+(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//"
    r"(?:[^/?#\[\]]*@)??"
    rf"({_NAME}++(?!\z)|{_NAME}+(?<!{SPACE_PATTERN})|\[(?:{_ipv6_pattern()})\])"
    rf"(?::[^/?#\[\]@]*+)?(?:[/?#]|{SPACE_PATTERN}*+\z)"
)


def _remove_tabs_and_newlines(url: Column | str) -> Column:
    """Remove tabs and line breaks from a URL, as browsers do."""
    for control_char in "\t\r\n":
        url = replace(url, lit(control_char))
    return url


def origin(url: Column | str) -> Column:
    """Return a URL up to and including its third slash, which is enough to parse the host."""
    return left(url, length(substring_index(url, "/", 3)) + 1)


def common_origins(hostname: str) -> list[str]:
    """Return a host's HTTPS and HTTP origins, or an empty list for a non-standard hostname."""
    return (
        [f"https://{hostname}", f"http://{hostname}"]
        if re.fullmatch("[a-z0-9.-]+", hostname)
        else []
    )


def host_or_empty(url: Column | str) -> Column:
    """Extract the lowercase host without user info, port or IPv6 brackets; ``''`` if absent."""
    return lower(
        btrim(regexp_extract(_remove_tabs_and_newlines(url), _HOST, 1), lit("[]"))
    )


def host(url: Column | str) -> Column:
    """Like :func:`host_or_empty`, but return null if the URL has no host."""
    return nullif(host_or_empty(url), lit(""))


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL; return ``''`` for null."""
    return substring_index(substring_index(strip_or_empty(url), "#", 1), "?", 1)


def decode(text: Column) -> Column:
    """Decode ``+`` and ``%XX``. Malformed escapes are preserved; invalid UTF-8 becomes U+FFFD."""
    sanitized = regexp_replace(text, _LONE_PERCENT, "%25")
    decoded = url_decode(regexp_replace(sanitized, _SURROGATE_LEAD, "%FF"))
    return when(text.contains("%"), decoded).otherwise(
        replace(text, lit("+"), lit(" "))
    )


def split_query_params(url: Column | str) -> Column:
    """Extract the ``name=value`` query parameters that have a value, in order and still encoded."""
    query = regexp_extract(
        _remove_tabs_and_newlines(strip(url)), r"\A[^?#]*+\?([^#]*+)", 1
    )
    return regexp_extract_all(query, lit("(?<![^&])[^&=]*+=[^&]++"), 0)


def decode_param_name(param: Column) -> Column:
    """Decode the name of a ``name=value`` query parameter."""
    return decode(substring_index(param, "=", 1))


def decode_param_value(param: Column) -> Column:
    """Decode the value of a ``name=value`` query parameter; null if it has no ``=``."""
    return decode(get(split(param, "=", 2), 1))


def _escape_pattern(char: str) -> str:
    return "(?i:" + "".join(f"%{byte:02x}" for byte in char.encode()) + ")"


def _encoded_pattern(param_name: str) -> str:
    """Build a regex matching every query string encoding of a parameter name."""
    special_char_patterns = {" ": "[ +]", "%": _LONE_PERCENT} | dict.fromkeys(
        "&=#+", "(?!)"
    )
    return "".join(
        f"(?:{special_char_patterns.get(c, escape_regex(c))}|{_escape_pattern(c)})"
        for c in param_name
    )


def _keyword_pattern(params: Sequence[str]) -> str:
    """Build a regex that captures the keyword parameter's name and value in two groups.

    Names are tried in the order of ``params``. Only the first non-empty value of each name is
    considered, and it is selected unless it decodes to whitespace. Matching on the encoded text
    means that only the selected value has to be decoded.
    """
    param_patterns = (f"{_encoded_pattern(name)}=[^&#]" for name in params)
    seek_pattern = "|".join(
        f"(?:(?!{pattern})[^&#]*+&)*+(?={pattern})" for pattern in param_patterns
    )
    whitespace_pattern = "|".join(
        [r"\+", SPACE_PATTERN, f"(?=%)(?:{'|'.join(map(_escape_pattern, WHITESPACE))})"]
    )
    return rf"\A[^?#]*+\?(?:{seek_pattern or '(?!)'})([^=]*+)=(?!(?:{whitespace_pattern})*+(?![^&#]))([^&#]++)"


def keyword_param(url: Column | str, params: Sequence[str]) -> Column:
    """Return the name of the parameter that contains the keyword, or ``''``."""
    return decode(
        regexp_extract(_remove_tabs_and_newlines(url), _keyword_pattern(params), 1)
    )


def encoded_keyword(url: Column | str, params: Sequence[str]) -> Column:
    """Return the URL-encoded value of the keyword parameter, or ``''``."""
    return regexp_extract(_remove_tabs_and_newlines(url), _keyword_pattern(params), 2)


def keyword(encoded: Column) -> Column:
    """Decode, strip and lowercase an :func:`encoded_keyword`; null if there is none."""
    return when(encoded != "", lower(strip(decode(encoded))))
