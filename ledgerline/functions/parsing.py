"""Decoding response bodies and parsing the text values they carry.

Everything here is a Column expression evaluated inside whole-stage code
generation; no row ever passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import constants as C

# Whole-number text: optional sign, ASCII digits, optional surrounding whitespace.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Characters that a cast to a number ignores around the digits.
TRIMMED_BY_CAST = "".join(map(chr, [*range(0x21), 0x7f]))
# A colon before an unquoted number: cheap to search for, and rare, as the API sends text.
NUMBER_HINT = r":\s*+[-0-9]"
# A JSON text in its quotes.
JSON_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# An object that holds no other, as reports are.
PLAIN_OBJECT = rf'\{{[^{{}}"]*+(?:{JSON_TEXT}[^{{}}"]*+)*+\}}'
# An object key, then the unquoted number that is its value.
NUMBER_VALUE = rf'([{{,]\s*+{JSON_TEXT}\s*+:\s*+)(-?[0-9][0-9.eE+-]*+)'
# Stands before the text of a value that came as a JSON number.
NUMBER_MARK = "\ue000"
# A period end written exactly as yyyy-MM-dd.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_whole_number(text: Column) -> Column:
    """Integer text to bigint; anything else (decimals, exponents, '--', 'None', overflow) is null.

    The cast alone is right unless control characters surround the digits,
    which it trims; only such text meets the slower pattern.
    """
    return F.when((F.btrim(text, F.lit(TRIMMED_BY_CAST)) == text) | text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_fiscal_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text that names a real calendar day, else null."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def read_object(text: Column, schema: str) -> Column:
    """The JSON object that ``text`` consists of, as a list of one; anything else has another size or is null.

    The parser ignores what follows the first value and takes single quotes.
    Read as the only element of a list, with those off, such text fails.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})


def only_element(listed: Column) -> Column:
    """The object read by :func:`read_object`, null unless it is the only one."""
    return F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))


def reports_as_received(body: Column) -> Column:
    """The texts of the annualReports elements, spaces and all, as far as they are plain objects."""
    return F.regexp_extract_all(F.regexp_extract(body, r'(?s)"annualReports"\s*:(.*)', 1), F.lit(PLAIN_OBJECT), F.lit(0))


def same_json(received: Column, parsed: Column) -> Column:
    """``received`` if it is the JSON value that the parser gives as ``parsed``, else ``parsed``.

    The parser returns a nested value without its spaces.
    """
    again = F.from_json(F.concat(F.lit("["), received, F.lit("]")), "array<string>")
    return F.when(F.get(again, F.lit(0)) == parsed, received).otherwise(parsed)


def with_numbers_marked(text: Column) -> Column:
    """JSON text whose number values are rewritten as marked text.

    Only text counts as a reported value, yet a map of text values cannot tell
    ``"5"`` from ``5``. The mark keeps a number from being taken for a value
    while its digits stay readable through :func:`unmarked`.
    """
    return F.when(text.rlike(NUMBER_HINT), F.regexp_replace(text, NUMBER_VALUE, r'$1"\\ue000$2"')).otherwise(text)


def unmarked(value: Column) -> Column:
    """A report value as it was sent, without the mark of a number."""
    return F.ltrim(value, F.lit(NUMBER_MARK))


def is_throttle_notice(information: Column) -> Column:
    """The message the API sends when the call rate limit is hit."""
    return F.coalesce(information.contains(C.THROTTLE_MARKER), F.lit(False))


def dedupe_report_keys(report: Column) -> Column:
    """A report map in which a key repeated in the JSON keeps only its last value.

    Maps decoded from JSON keep every occurrence of a repeated key. The common
    case (no repeats) is returned as is; otherwise entries with a later
    occurrence of the same key are dropped.
    """
    keys = F.map_keys(report)
    entries = F.transform(F.map_entries(report), lambda e, i: F.struct(
        e["key"].alias("key"), e["value"].alias("value"), i.alias("i")))
    last_only = F.filter(entries, lambda e: ~F.exists(
        entries, lambda o: (o["key"] == e["key"]) & (o["i"] > e["i"])))
    rebuilt = F.map_from_entries(F.transform(last_only, lambda e: F.struct(e["key"], e["value"])))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), report).otherwise(rebuilt)
