"""Column expressions for JSON payloads and their record arrays.

A payload holds one series' entire lookback window in a single row, so its records can be parsed,
validated and deduplicated with array functions, without a shuffle.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroseries.functions.columns import ColumnOrName, as_column, bind
from macroseries.functions.parsing import is_malformed, parse_date, parse_number

# Source field names for a record's date and value.
DATE_FIELD = "data"
VALUE_FIELD = "valor"
RECORDS_SCHEMA = f"array<struct<{DATE_FIELD}: string, {VALUE_FIELD}: string>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EMPTY_DOCUMENT_PATTERN = r"\A[ \t\r\n]*+(\[[ \t\r\n]*+\]|\{[ \t\r\n]*+\})[ \t\r\n]*+\z"
# Random, so that input text cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().hex
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Maps a JSON value's first character to its type, after all strings have been prefixed with "s".
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def _parse_with_sentinel(text: ColumnOrName, schema: str, sentinel: str) -> Column:
    """Parse `[text, sentinel]` as an array of `schema`.

    Spark stops reading after the first JSON value and ignores trailing content. The sentinel is
    parsed as the second of two elements only if `text` is exactly one complete value.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f",{sentinel}]"))
    return F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)


def is_valid_json(text: ColumnOrName) -> Column:
    """Return whether `text` is exactly one JSON value, of any type. False for null."""
    parsed = _parse_with_sentinel(text, "string", f'"{_END_SENTINEL}"')
    return F.slice(parsed, 2, 2).eqNullSafe(F.array(F.lit(_END_SENTINEL)))


def is_empty_document(text: ColumnOrName) -> Column:
    """Return whether `text` is an empty JSON array or object."""
    return as_column(text).rlike(_EMPTY_DOCUMENT_PATTERN)


def array_length(text: ColumnOrName) -> Column:
    """Return the length of a JSON array of any element type; null if it is not a valid array."""
    return F.when(is_valid_json(text), F.json_array_length(text)).cast("long")


def parse_raw_records(payload: ColumnOrName) -> Column:
    """Parse records with string fields, in order; null unless `payload` is an array of objects."""
    return _parse_object_array(payload, RECORDS_SCHEMA)


def infer_record_schemas(payload: ColumnOrName) -> Column:
    """Infer each record's schema as an array of (`field_name`, `json_type`) structs.

    Returns null unless `payload` is an array of objects. For duplicate keys, the last value wins.
    """

    def infer_field(field: Column) -> Column:
        first_char = F.left(field["value"], F.lit(1))
        cases = [
            F.when(first_char == prefix, name) for prefix, name in _JSON_TYPES.items()
        ]
        json_type = F.coalesce(
            *cases, F.when(first_char.isNull(), "null").otherwise("number")
        )
        name = F.substr(field["key"], F.lit(2))
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    def infer_schema(fields: Column) -> Column:
        deduped = F.filter(
            fields, lambda x, i: F.array_position(fields["key"], x["key"]) == i + 1
        )
        return F.transform(deduped, infer_field)

    # Spark reads every value as a string, so prefix JSON strings to distinguish "1" from 1.
    prefixed = F.regexp_replace(payload, _JSON_STRING_PATTERN, '"s$1"')
    records = _parse_object_array(prefixed, "array<map<string, string>>")
    return F.transform(
        records, lambda record: bind(F.reverse(F.map_entries(record)), infer_schema)
    )


def _parse_object_array(payload: ColumnOrName, schema: str) -> Column:
    def validate(parsed: Column) -> Column:
        records = F.get(parsed, 0)
        sentinel = F.get(F.get(parsed, 1), 0)
        is_complete = (F.size(parsed) == 2) & (sentinel[DATE_FIELD] == _END_SENTINEL)
        return F.when(is_complete & F.forall(records, F.isnotnull), records)

    return bind(
        _parse_with_sentinel(
            payload, schema, f'[{{"{DATE_FIELD}":"{_END_SENTINEL}"}}]'
        ),
        validate,
    )


def typed_columns(raw: Column) -> Column:
    """Parse raw records into a struct of parallel arrays: `raw_dates`, `dates` and `values`.

    Spark runs higher-order function bodies in interpreted mode, where building a struct per record
    would cost as much as the parsing.
    """
    return F.struct(
        raw[DATE_FIELD].alias("raw_dates"),
        F.transform(raw[DATE_FIELD], parse_date).alias("dates"),
        F.transform(raw[VALUE_FIELD], parse_number).alias("values"),
    )


def has_malformed_date(raw_dates: ColumnOrName, dates: ColumnOrName) -> Column:
    """Return whether any record has a non-empty date string that failed to parse."""
    return F.array_contains(F.zip_with(raw_dates, dates, is_malformed), True)


def has_valid_record(dates: ColumnOrName, values: ColumnOrName) -> Column:
    """Return whether any record has both a non-null date and a non-null value."""
    return F.exists(
        zip_records(obs_date=dates, value=values),
        lambda record: record["obs_date"].isNotNull() & record["value"].isNotNull(),
    )


def zip_records(**fields: ColumnOrName) -> Column:
    """Zip parallel arrays into one array of structs with the given field names."""
    return F.arrays_zip(
        *[as_column(array).alias(name) for name, array in fields.items()]
    )


def first_valid_per_date(dates: ColumnOrName, values: ColumnOrName) -> Column:
    """Return the first valid record per date as (`obs_date`, `ordinal`, `value`), in date order."""

    def deduplicate(ordered: Column) -> Column:
        # Invalid records have a null date and sort first. Index -1 is null too, so all are dropped.
        return F.filter(
            ordered,
            lambda record, i: ~record["obs_date"].eqNullSafe(
                F.get(ordered, i - 1)["obs_date"]
            ),
        )

    valid_dates = F.zip_with(
        dates, values, lambda day, value: F.when(value.isNotNull(), day)
    )
    indexed_records = zip_records(
        obs_date=valid_dates, ordinal=array_indices(dates), value=values
    )
    return bind(F.sort_array(indexed_records), deduplicate)


def array_indices(items: ColumnOrName) -> Column:
    """Return the zero-based index of each array element."""
    count = F.array_size(items)
    return F.slice(F.sequence(F.lit(0), count.cast("long")), 1, count)


def count_where(items: ColumnOrName, condition: Callable[..., Column]) -> Column:
    """Count the array elements that satisfy `condition`."""
    return F.array_size(F.filter(items, condition)).cast("long")


def count_duplicated_values(items: ColumnOrName) -> Column:
    """Count the distinct values that occur more than once in an array, ignoring nulls."""

    def find_duplicates(ordered: Column) -> Column:
        return F.filter(ordered, lambda item, i: item == F.get(ordered, i - 1))

    return F.array_size(
        F.array_distinct(bind(F.sort_array(items), find_duplicates))
    ).cast("long")


def count_gaps(dates: ColumnOrName, threshold_days: int) -> Column:
    """Count the gaps longer than `threshold_days` between consecutive dates in an array."""

    def count_sorted_gaps(ordered: Column) -> Column:
        return count_where(
            ordered,
            lambda day, i: F.datediff(day, F.get(ordered, i - 1)) > threshold_days,
        )

    return bind(F.sort_array(dates), count_sorted_gaps)
