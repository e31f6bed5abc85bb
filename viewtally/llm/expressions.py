"""Built-in expressions on texts and arrays. Their cost stays about linear in a text's length, however long it is."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    call_function,
    coalesce,
    create_map,
    exp,
    get,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The runs of characters outside the character class ``separators``. Null has no words."""
    return array_remove(split(null_to_empty(text), f"[{separators}]+"), "")


def split_lines(text: Column | str) -> Column:
    """The text split at line feeds. Null, like the empty text, is one empty line."""
    return split(null_to_empty(text), "\n")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, rather than wherever and whenever ``body`` mentions it."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """The sum of an array, as a double."""
    return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)


def running_totals(values: Column) -> Column:
    """Each element's sum with those before it, by doubling; appending to an array would take quadratic time."""

    def add_earlier(sums: Column, level: Column) -> Column:
        reach = call_function("shiftleft", lit(1), level)
        return transform(
            sums,
            lambda own, at: when(at >= reach, own + get(sums, at - reach)).otherwise(
                own
            ),
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, add_earlier
        )

    return bind_once(values, scan)


def positions_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    """The positions, from 0, of the elements that meet ``condition``."""
    return array_compact(transform(items, lambda item, at: when(condition(item), at)))


def literal_map(entries: Mapping, kind: str) -> Column:
    """A constant of the map type ``kind``, which may be empty."""
    return create_map(*(lit(part) for entry in entries.items() for part in entry)).cast(
        kind
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
