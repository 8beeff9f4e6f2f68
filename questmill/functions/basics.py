"""General-purpose column expressions shared by the other modules."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often it is used."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true; explode it for one row per name."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def map_of(values: Mapping[object, ColumnOrName]) -> Column:
    """Build a map with literal keys; explode it to unpivot columns into key-value rows."""
    return F.create_map(
        *(arg for key, value in values.items() for arg in (F.lit(key), value))
    )


def concat_non_null_arrays(*arrays: ColumnOrName) -> Column:
    """Concatenate arrays, treating null arrays as empty."""
    return F.flatten(F.array_compact(F.array(*arrays)))


def array_if_all_valid(array: Column, is_valid: Callable[[Column], Column]) -> Column:
    """Return the array if every element satisfies ``is_valid``, otherwise null."""
    return bind(array, lambda elements: F.when(F.forall(elements, is_valid), elements))


def trunc_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", as_column(value).cast("bigint"), F.lit(divisor))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    return trunc_div(value, divisor) - (as_column(value) % divisor < 0).cast("bigint")


def descending_sort_key(value: ColumnOrName) -> Column:
    """Return an integer key that sorts in reverse order. Unlike negation, it cannot overflow."""
    return F.bitwise_not(value)


def zero_pad(value: ColumnOrName, width: int) -> Column:
    """Format a number as a string left-padded with zeros to ``width``, without truncating it."""
    text = as_column(value).cast("string")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def label_at(code: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label at zero-based index ``code``, or null if it is out of range."""
    return F.get(F.lit(list(labels)), as_column(code))


def coalesce_sentinel(
    value: ColumnOrName, sentinel: object, *fallbacks: Column
) -> Column:
    """Return the value, or the first non-null fallback if the value is null or the sentinel."""
    return F.coalesce(F.nullif(as_column(value), F.lit(sentinel)), *fallbacks)


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check whether a string is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def text_after(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first separator, or null if there is no separator."""
    position = F.instr(text, separator)
    return F.when(position > 0, F.substr(text, position + len(separator)))


def text_before(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the first separator, or null if there is no separator."""
    return F.when(
        as_column(text).contains(separator), F.substring_index(text, separator, 1)
    )


def text_before_last(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the last separator, or null if there is no separator."""
    suffix_len = F.length(F.substring_index(text, separator, -1)) + len(separator)
    return F.when(
        as_column(text).contains(separator), F.left(text, F.length(text) - suffix_len)
    )


def strip_prefix(text: ColumnOrName, *prefixes: str) -> Column:
    """Remove the first matching prefix; return null if none matches."""
    text = as_column(text)
    stripped = [
        F.when(text.startswith(p), F.substr(text, F.lit(len(p) + 1))) for p in prefixes
    ]
    return F.coalesce(*stripped, F.lit(None).cast("string"))


def strip_suffix(text: ColumnOrName, *suffixes: str) -> Column:
    """Remove the first matching suffix; return null if none matches."""
    text = as_column(text)
    stripped = [
        F.when(text.endswith(s), F.left(text, F.length(text) - len(s)))
        for s in suffixes
    ]
    return F.coalesce(*stripped, F.lit(None).cast("string"))
