"""Credentials, read only from environment variables to keep them out of command lines, config and logs."""

import os
from dataclasses import dataclass, field
from typing import Self


@dataclass(frozen=True)
class Credentials:
    """A username and password, both excluded from ``repr``."""

    username: str = field(repr=False)
    password: str = field(repr=False)

    @classmethod
    def required(cls, prefix: str) -> Self:
        """Read ``<prefix>_USERNAME`` and ``<prefix>_PASSWORD``, raising ``ValueError`` if either is missing."""
        names = _env_var_names(prefix)
        missing = [name for name in names if not os.environ.get(name)]
        if missing:
            raise ValueError(f"missing environment variables: {', '.join(missing)}")
        return cls(*(os.environ[name] for name in names))

    @classmethod
    def optional(cls, prefix: str) -> Self | None:
        """Like ``required``, but return ``None`` if neither variable is set."""
        return (
            cls.required(prefix)
            if any(os.environ.get(name) for name in _env_var_names(prefix))
            else None
        )


def _env_var_names(prefix: str) -> tuple[str, str]:
    return f"{prefix}_USERNAME", f"{prefix}_PASSWORD"
