"""Column expressions that split CSV content into records and fields.

``from_csv`` repairs malformed quoting, pads short lines and truncates long ones, hiding errors validation must detect.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from rationlens.functions.columns import ColumnOrName, as_column

# An RFC 4180 field. Possessive quantifiers keep matching time linear in the line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# A possibly malformed field. Only a leading quote starts quoting; if unterminated, it consumes the remaining input.
_LENIENT_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?:\A\uFEFF)?+(?!\z)({_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+)(?:\r?\n)?"


def split_records(content: ColumnOrName) -> Column:
    """Split file content into records, keeping empty lines and stripping line terminators and the byte order mark.

    Line breaks inside quoted fields are preserved.
    """
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 1)


def parse_record(record: ColumnOrName) -> Column:
    """Parse a record into values, with empty fields as null. Return null if the quoting is malformed."""
    return transform(
        split_raw_fields(record),
        lambda field: when(~field.isin("", '""'), unquoted(field)),
    )


def split_raw_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    line = as_column(line)
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by ``split_raw_fields`` and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
