"""Column expressions for strict parsing of a single CSV record.

``from_csv`` tolerates malformed quoting and does not report why a record is invalid. Quarantining needs
both strict validation and a rejection reason, so fields are parsed with regexes. All quantifiers are
possessive, so matching runs in linear time and does not recurse, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNCLOSED_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = _UNCLOSED_QUOTED_FIELD + '"'
_UNQUOTED_FIELD = r'(?!")[^,]*+'
_FIELD = rf"(?:{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_FIELD_WITHOUT_STRAY_QUOTE = rf'(?:{_QUOTED_FIELD}|[^,"]*+)'


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, keeping their quotes and stopping at the first field with malformed quoting."""
    field_pattern = rf"\G({_QUOTED_FIELD}|{_UNQUOTED_FIELD}),"
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(field_pattern), 1)


def is_fully_parsed(fields: Column | str, record: Column | str) -> Column:
    """Check whether `split_fields` consumed the entire record, which means its quoting is valid."""
    return F.octet_length(F.array_join(fields, ",")) == F.octet_length(record)


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text is a valid record prefix that ends inside a quoted field."""
    return text.rlike(rf"\A(?:{_FIELD},)*+{_UNCLOSED_QUOTED_FIELD}\z")


def completes_record(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field closes it and validly ends the record.

    Returns false if parsing the line as a continuation leaves a stray quote and the line is a well-formed
    record on its own.
    """

    def all_fields_match(text: Column, field: str) -> Column:
        return text.rlike(rf"\A(?:{field},)*+{field}\z")

    continuation = F.concat(F.lit('"'), line)
    is_likely_continuation = all_fields_match(
        continuation, _FIELD_WITHOUT_STRAY_QUOTE
    ) | ~all_fields_match(line, _FIELD_WITHOUT_STRAY_QUOTE)
    return all_fields_match(continuation, _FIELD) & is_likely_continuation


def is_integer(value: Column) -> Column:
    """Check whether the string is a plain integer that is guaranteed to fit in a bigint."""
    return value.rlike(r"\A-?[0-9]{1,18}\z")
