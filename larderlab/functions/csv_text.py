"""Expressions that take CSV text apart and give its fields types.

The dialect has commas, optional double quotes, doubled inner quotes, line breaks inside quotes, LF
or CRLF record ends and no backslash escapes. All quantifiers are possessive, so matching needs
neither backtracking nor stack, however long a field is.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from larderlab.functions.labels import first_match

MISSING_TOKEN = "NA"

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"
_UNCLOSED_QUOTE = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_SIMPLY_QUOTED = r'\A"[^",]*+"(?:,"[^",]*+")*+\z'
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"


def has_header(content: Column, names: Sequence[str]) -> Column:
    """True if the first record of a file consists of exactly these names, quoted or not."""
    header = ",".join(rf'(?:\Q{name}\E|"\Q{name}\E")' for name in names)
    return content.rlike(rf"\A(?:\r?\n)*+{header}(?:\r?\n|\z)")


def split_records(content: Column) -> Column:
    """The records of a file, header included, without their line ends and without empty lines."""
    return regexp_extract_all(content, lit(_RECORD), 0)


def ends_in_quotes(line: Column, starts_inside: bool) -> Column:
    """True if a quoted field runs on past the end of a line, which may start inside one."""
    reopened = concat(lit('"'), line) if starts_inside else line
    return when(line.contains('"'), reopened.rlike(_UNCLOSED_QUOTE)).otherwise(
        starts_inside
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """The texts of a record's fields. Only records with special characters need the pattern."""
    bare = replace(record, lit('","'), lit(","))
    by_pattern = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return (
        when(~record.contains('"'), split(record, ","))
        .when(record.rlike(_SIMPLY_QUOTED), split(btrim(bare, lit('"')), ","))
        .otherwise(transform(by_pattern, _unquote))
    )


def get_field_text(fields: Column, position: int | Column) -> Column:
    """The field at a position counted from 0; blank if the record is too short."""
    return coalesce(get(fields, position), lit(""))


def is_present(text: Column) -> Column:
    """True unless a field is blank or the token for a missing value."""
    return ~text.isin("", MISSING_TOKEN)


def cast_field(text: Column, kind: DataType) -> Column:
    """A field as a value of its type: null if it is missing or is no value of that type.

    Blank text stays blank. Numbers must be written in plain decimal, which is stricter than a cast:
    ``NaN``, ``1d`` and ``0x1p3`` are not numbers, and ``2.0`` is not an integer.
    """
    if isinstance(kind, StringType):
        return when(text != MISSING_TOKEN, text)
    if isinstance(kind, NumericType):
        text = when(
            text.rlike(_INTEGER if isinstance(kind, IntegralType) else _DECIMAL), text
        )
    return text.try_cast(kind)


def cast_record(fields: Column, schema: StructType) -> Column:
    """A record's fields as a struct. A short record is padded, and surplus fields are ignored."""

    def record(texts: Column) -> Column:
        values = (
            cast_field(get_field_text(texts, place), column.dataType).alias(column.name)
            for place, column in enumerate(schema)
        )
        return struct(*values)

    # Inlined into a stage's generated code, a wide record makes a method too long for the JVM to
    # compile. Going through a lambda keeps it out.
    return transform(array(fields), record)[0]


def get_rejection_reason(fields: Column, typed: Column, schema: StructType) -> Column:
    """Why a record cannot be loaded, or null: a field that is not of its type, or a missing key."""
    unreadable = [
        (
            typed[name].isNull() & is_present(get_field_text(fields, place)),
            f"unreadable_{name}",
        )
        for place, name in enumerate(schema.names)
        if not isinstance(schema[name].dataType, StringType)
    ]
    return first_match([*unreadable, (typed[schema.names[0]].isNull(), "missing_key")])
