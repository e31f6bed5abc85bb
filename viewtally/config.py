"""Settings shared by the counting jobs."""

from dataclasses import dataclass
from typing import Self

MEBIBYTE = 1 << 20
CHECKPOINT_INTERVAL_S = 10

# SLOs: the maximum delay between a window's end and its result, and the error budget (1 in N)
# for both idle minutes and rejected events.
FRESHNESS_TARGET_S = 120
ERROR_BUDGET_ONE_IN = 1_000


@dataclass(frozen=True)
class ValidationRules:
    """Rules an event must pass to be counted, in addition to having a non-blank postcode.

    Event times are accepted from ``earliest_ts`` (2020-01-01T00:00:00Z) until ``max_ahead_s`` after "now",
    both bounds inclusive. ``postcode_pattern`` is a regular expression that must match the whole postcode.
    """

    earliest_ts: int = 1_577_836_800
    max_ahead_s: int = 3_600
    postcode_pattern: str | None = None

    def __post_init__(self) -> None:
        if self.earliest_ts < 0 or self.max_ahead_s < 0:
            raise ValueError(f"time limits may not be negative: {self}")


@dataclass(frozen=True)
class WindowRules:
    """Tumbling event-time windows, aligned to the epoch.

    The *event-time clock* is the maximum event time seen so far. A window *fires* when the clock is ``bound_s``
    (the watermark delay) past its end, accepts updates for another ``grace_s`` (the allowed lateness), and
    then *closes*. Events that arrive for a closed window are late.
    """

    minutes: int = 1
    bound_s: int = 5
    grace_s: int = 30

    def __post_init__(self) -> None:
        if self.minutes < 1 or self.bound_s < 0 or self.grace_s < 0:
            raise ValueError(
                f"windows last at least a minute and no delay may be negative: {self}"
            )

    @property
    def length_s(self) -> int:
        return self.minutes * 60

    @property
    def fires_after_s(self) -> int:
        """Seconds of event time from a window's start until it fires."""
        return self.length_s + self.bound_s

    @property
    def closes_after_s(self) -> int:
        """Seconds of event time from a window's start until it closes."""
        return self.fires_after_s + self.grace_s


@dataclass(frozen=True)
class RollingPolicy:
    """Age, inactivity and size limits for rolling over and publishing an output file."""

    max_age_s: int = 60
    max_idle_s: int = 30
    max_bytes: int = 10 * MEBIBYTE

    def __post_init__(self) -> None:
        if min(self.max_age_s, self.max_idle_s, self.max_bytes) < 1:
            raise ValueError(f"rolling limits must be positive: {self}")

    @property
    def interval_s(self) -> int:
        """The longest trigger interval that meets both time limits, since files close at the end of each batch."""
        return min(self.max_age_s, self.max_idle_s)


@dataclass(frozen=True)
class CountSettings:
    """Settings that determine a count job's output. With ``final_only``, a window is emitted once, when it closes."""

    windows: WindowRules = WindowRules(minutes=1)
    validation: ValidationRules = ValidationRules()
    rolling: RollingPolicy = RollingPolicy()
    final_only: bool = False


@dataclass(frozen=True)
class OutputFolders:
    """Output directories of a count job. An output with no directory set is not computed."""

    raw: str | None = None
    counts: str | None = None
    dead_letters: str | None = None

    def __post_init__(self) -> None:
        paths = [
            folder.rstrip("/")
            for folder in (self.raw, self.counts, self.dead_letters)
            if folder
        ]
        if len(set(paths)) < len(paths):
            raise ValueError(f"each output needs a folder of its own: {self}")

    @classmethod
    def under(cls, root: str) -> Self:
        return cls(f"{root}/raw", f"{root}/counts", f"{root}/dead_letters")
