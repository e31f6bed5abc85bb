"""Generate command-line options from a function's typed parameters, so each setting is declared only once."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime
from typing import Any


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": _parse_timestamp},
    Sequence[int]: {"type": int, "nargs": "+"},
}
# Field names that would be ambiguous outside their dataclass.
_OPTION_NAME_OVERRIDES = {"minutes": "window_minutes", "max_bytes": "max_file_bytes"}


def add_options(
    parser: argparse.ArgumentParser, target: Callable, defaults: Any = None
) -> None:
    """Add an option for each parameter of ``target`` that has a default. Dataclasses expand to one per field."""
    for parameter in _parameters_with_defaults(target):
        default = getattr(defaults, parameter.name, parameter.default)
        if is_dataclass(parameter.annotation):
            add_options(parser, parameter.annotation, default)
        else:
            flag = "--" + _OPTION_NAME_OVERRIDES.get(
                parameter.name, parameter.name
            ).replace("_", "-")
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            parser.add_argument(
                flag,
                dest=parameter.name,
                default=default,
                help="default: %(default)s",
                **type_kwargs
            )


def kwargs_from_args(args: argparse.Namespace, target: Callable) -> dict[str, Any]:
    """Build keyword arguments for ``target`` from the parsed options registered by ``add_options``."""
    kwargs = {}
    for parameter in _parameters_with_defaults(target):
        name = parameter.name
        param_type = parameter.annotation
        kwargs[name] = (
            param_type(**kwargs_from_args(args, param_type))
            if is_dataclass(param_type)
            else getattr(args, name)
        )
    return kwargs


def _parameters_with_defaults(target: Callable) -> Iterator[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return (
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    )
