"""Strict parsing of JSON Lines and CSV input against a declared schema.

Spark's file readers are lenient: they coerce ``"7"`` to a number, ignore text after a JSON object and repair
broken quotes. Data loaded into a vault is permanent, so each line must match the feed's schema exactly or
is rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vaultweave.errors import MetadataError

# Column names for the raw line and its reject reason (null for valid lines).
BODY = "body"
REJECT_REASON = "reject_reason"

# The accepted string format for each type. Decimal patterns are derived from precision and scale.
_TYPE_PATTERNS = {
    BooleanType(): "true|false",
    LongType(): "-?[0-9]+",
    DateType(): "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    TimestampNTZType(): "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Match a JSON string (possibly unterminated) and a JSON number that is not used as an object key.
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
_JSON_NUMBER = (
    r"(?<![0-9])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxNestingDepth": "1000000",
}

# Match a CSV field: quoted with inner quotes doubled, or unquoted text that does not start with a quote.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


@dataclass(frozen=True)
class Field:
    """A field in a feed's schema. Missing or malformed values are parsed as null.

    If ``reject_as`` is set, a line with a malformed value is rejected with that reason, as is a line missing a
    ``required`` field. ``pattern`` restricts the accepted format. ``path`` is the field's path in a JSON
    record, such as ``address.city``, and defaults to its name.
    """

    name: str
    data_type: DataType = StringType()
    reject_as: str | None = None
    required: bool = False
    pattern: str | None = None
    path: str | None = None

    def __post_init__(self) -> None:
        if self.data_type not in _TYPE_PATTERNS and not isinstance(
            self.data_type, StringType | DecimalType
        ):
            raise MetadataError(
                f"field {self.name} cannot be read as {self.data_type.simpleString()}"
            )
        if self.required and not self.reject_as:
            raise MetadataError(
                f"the required field {self.name} needs a reason to reject lines with"
            )

    def value_of(self, raw_value: Column) -> Column:
        """Cast ``raw_value`` to the field's type, returning null unless it fully matches the accepted format."""
        pattern = self.pattern or _pattern_for_type(self.data_type)
        typed_value = raw_value.try_cast(self.data_type)
        return (
            F.when(_is_full_match(raw_value, pattern), typed_value)
            if pattern
            else typed_value
        )


@dataclass(frozen=True)
class JsonLines:
    """A feed with one JSON object per line. Undeclared fields are ignored, so the source may add more.

    If an object has duplicate keys, the last value is used.
    """

    fields: Sequence[Field]

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add a column per field and ``reject_reason``, which is 'syntax' for a malformed line."""
        paths = {field: (field.path or field.name).split(".") for field in self.fields}
        # Use explode so each line is parsed once. A plain column would be re-parsed for every reference in a filter.
        parsed_df = lines_df.withColumn(
            "_frame",
            F.explode(F.array(_parse_framed_json(path[0] for path in paths.values()))),
        )
        record = F.get("_frame.items", 0)
        sentinel = F.get("_frame.items", 1)["end_of_line"]
        is_object = (
            F.isnull("_frame.damage")
            & record.isNotNull()
            & sentinel.eqNullSafe(_end_sentinel())
        )

        raw_values = {
            field: _json_member(record, path) for field, path in paths.items()
        }
        typed_values = {
            field: field.value_of(_untag_json_value(raw, field.data_type))
            for field, raw in raw_values.items()
        }
        return _with_values_and_reject_reason(
            parsed_df, F.when(~is_object, "syntax"), raw_values, typed_values
        ).drop("_frame")


@dataclass(frozen=True)
class CsvLines:
    """A feed with one CSV record per line. Values are not trimmed, and empty fields are treated as missing."""

    fields: Sequence[Field]

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Drop headers, then add a column per field and ``reject_reason``, which is 'fields' for a malformed line."""
        header = ",".join(field.name for field in self.fields)
        record_pattern = ",".join([_CSV_FIELD] * len(self.fields))
        raw_values = {
            field: _unquote_csv_field(
                F.regexp_extract(BODY, rf"\A{record_pattern}\z", position)
            )
            for position, field in enumerate(self.fields, start=1)
        }
        typed_values = {field: field.value_of(raw) for field, raw in raw_values.items()}
        is_record = _is_full_match(F.col(BODY), record_pattern).eqNullSafe(True)
        return _with_values_and_reject_reason(
            lines_df.where(~F.col(BODY).eqNullSafe(header)),
            F.when(~is_record, "fields"),
            raw_values,
            typed_values,
        )


LineFormat = JsonLines | CsvLines


def _with_values_and_reject_reason(
    lines_df: DataFrame,
    line_error: Column,
    raw_values: Mapping[Field, Column],
    typed_values: Mapping[Field, Column],
) -> DataFrame:
    """Add the typed columns and set the reject reason to the line-level error or the first field-level error."""
    field_errors = (
        F.when(
            F.isnull(field.name) & (raw.isNotNull() | F.lit(field.required)),
            field.reject_as,
        )
        for field, raw in raw_values.items()
        if field.reject_as
    )
    typed_df = lines_df.withColumns(
        {field.name: value for field, value in typed_values.items()}
    )
    return typed_df.withColumn(REJECT_REASON, F.coalesce(line_error, *field_errors))


def _pattern_for_type(data_type: DataType) -> str | None:
    if not isinstance(data_type, DecimalType):
        return _TYPE_PATTERNS.get(data_type)
    integer_part = f"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
    return (
        rf"{integer_part}(?:\.[0-9]{{1,{data_type.scale}}})?"
        if data_type.scale
        else integer_part
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _parse_framed_json(field_names: Iterable[str]) -> Column:
    """Parse the line as the first of two ``items`` in a JSON envelope; ``damage`` is the corrupt record column.

    On a bare line the parser stops after the first value. The envelope forces it to continue to a sentinel that
    the line cannot spoof. The sentinel is the second item only if the line contains exactly one JSON value.
    """
    record_schema = StructType(
        [StructField(f":{name}", StringType()) for name in dict.fromkeys(field_names)]
    )
    envelope_schema = (
        StructType()
        .add("items", ArrayType(record_schema.add("end_of_line", StringType())))
        .add("damage", StringType())
    )
    envelope = F.concat(
        F.lit('{"items":['),
        _tag_json_tokens(BODY),
        F.lit(',{"end_of_line":"'),
        _end_sentinel(),
        F.lit('"}]}'),
    )
    return F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)


def _end_sentinel() -> Column:
    return F.xxhash64(BODY).cast("string")


def _tag_json_tokens(json_col: str) -> Column:
    """Tag strings and keys as ``":text"`` and numbers as ``"7:"``, without changing whether the JSON is valid.

    Every value can then be read as a string, avoiding cast failures and rounding while preserving its JSON type.
    """
    return F.regexp_replace(json_col, f"{_JSON_STRING}|{_JSON_NUMBER}", '"$2:$1"')


def _untag_json_value(tagged_value: Column, data_type: DataType) -> Column:
    """Return the untagged text of a value whose JSON type corresponds to ``data_type``."""
    if isinstance(data_type, BooleanType):
        return tagged_value
    if isinstance(data_type, LongType | DecimalType):
        return F.substring_index(tagged_value, ":", 1)
    return F.when(tagged_value.startswith(":"), F.substr(tagged_value, F.lit(2)))


def _json_member(record: Column, path: Sequence[str]) -> Column:
    member = record[f":{path[0]}"]
    for name in path[1:]:
        nested = F.from_json(
            F.when(member.startswith("{"), member),
            StructType().add(f":{name}", StringType()),
        )
        member = nested[f":{name}"]
    return member


def _unquote_csv_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))
