"""SQL expressions for splitting CSV lines and strictly parsing numeric fields.

A plain cast is too lenient for ingestion: it parses ``30d`` as 30 and truncates ``0.5`` to 0.
"""

from collections.abc import Sequence

from ledgerlift.functions.literals import literal, is_in

# Strings that represent a missing value in the input files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "#N/A",
    "<NA>",
)
INFINITIES = ("inf", "-inf")

_QUOTED_COMMA = literal(r'^[^"]*+(?:"[^",]*+"[^"]*+)*+"')
_FIELD_AND_COMMA = literal(r'((?:"(?:[^"]++|"")*+")?[^,]*+),')
_QUOTED_FIELD = literal(r'^"([^"]*+)"([^"]*+)\z')
_QUOTED_TEXT = literal(r'^"((?:[^"]++|"")*+)"')
_DECIMAL_NUMBER = literal(r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z")
_PLAIN_INTEGER = literal(r"^[+-]?\d++(?:\.0*+)?\z")


def split_fields(line: str) -> str:
    """Split a CSV line on commas outside quotes, preserving the quotes in each field."""
    return f"""CASE WHEN contains({line}, '"') AND {line} RLIKE {_QUOTED_COMMA}
                    THEN regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA})
                    ELSE split({line}, ',') END"""


def has_unclosed_quote(line: str) -> str:
    """Check whether the line contains an odd number of double quotes."""
    return f"""(octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1"""


def strip_quotes_and_spaces(field: str) -> str:
    """Remove the field's enclosing quotes, then trim leading and trailing spaces."""
    unquoted = f"regexp_replace({field}, {_QUOTED_FIELD}, '$1$2')"
    return f"""trim(IF(startswith({field}, '"'), {unquoted}, {field}))"""


def unquote_field(field: str) -> str:
    """Remove the field's enclosing quotes and unescape doubled quotes."""
    unquoted = f"""replace(regexp_replace({field}, {_QUOTED_TEXT}, '$1'), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""


def is_missing(text: str, markers: Sequence[str] = MISSING_MARKERS) -> str:
    """Check whether the text is null or a missing-value marker."""
    return f"({text} IS NULL OR {is_in(text, markers)})"


def parse_number(
    text: str, data_type: str, infinities: Sequence[str] = INFINITIES
) -> str:
    """Parse the text as ``data_type``, returning null if it is not a valid value of that type."""
    if data_type != "double":
        return _parse_integer(text, data_type)
    return f"""CASE WHEN {text} RLIKE {_DECIMAL_NUMBER} OR {is_in(text, infinities)}
                    THEN try_cast({text} AS double) END"""


def _parse_integer(text: str, data_type: str) -> str:
    """Parse an integer without converting through a double, since ids need all 64 bits.

    A number in scientific notation is an integer if rounding preserves its significant digits.
    This rare branch is wrapped in a lambda to exclude it from codegen; inlining it for every
    column generates a method too large for the JVM to compile.
    """
    rounded = "try_cast(rare AS decimal(20, 0))"
    fallback_expr = f"""CASE WHEN rare NOT RLIKE {_DECIMAL_NUMBER} THEN NULL
                           WHEN {_significant_digits("rare")} = '' THEN 0
                           WHEN abs(try_cast(rare AS double)) < 1 THEN NULL
                           WHEN {_significant_digits("rare")} = {_significant_digits(rounded)}
                           THEN try_cast({rounded} AS {data_type}) END"""
    return f"""CASE WHEN {text} RLIKE {_PLAIN_INTEGER}
                    THEN try_cast(substring_index({text}, '.', 1) AS {data_type})
                    ELSE transform(array({text}), rare -> {fallback_expr})[0] END"""


def _significant_digits(number: str) -> str:
    return f"btrim(regexp_replace(string({number}), '[eE].*|[^0-9]', ''), '0')"
