"""Report parameters: the search pattern, the time window and the interval width."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Default search pattern: 5 to 15 three-character units, each either
# [a-c][e-g][0-3] or [A-Z][5-9][f-w].  Java regular-expression syntax.
DEFAULT_PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

# Shortest match of the default pattern: five units of three ASCII characters.
DEFAULT_PATTERN_MIN_BYTES = 15

# The words mode 3 counts wherever they stand as a token (case-sensitive).
LEVEL_WORDS = ("WARN", "DEBUG", "INFO", "ERROR")

# The five standard level names of the logging layout.
STANDARD_LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR")

DAY_MS = 86_400_000

_TIME = re.compile(r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{3})")


def parse_time_of_day(text: str) -> int:
    """Milliseconds after midnight of an exact ``HH:mm:ss.SSS`` string.

    Raises ``ValueError`` for anything else, so bad parameters fail on the
    Spark driver before a job starts instead of inside a task.
    """
    m = _TIME.fullmatch(text) if isinstance(text, str) else None
    if m is None:
        raise ValueError(f"not a time of day HH:mm:ss.SSS: {text!r}")
    h, mi, s, ms = (int(g) for g in m.groups())
    return ((h * 60 + mi) * 60 + s) * 1000 + ms


@dataclass(frozen=True)
class ReportParams:
    """One parameter set of the analyser.

    ``start``/``end`` bound the mode 1 window (both ends exclusive); ``start``
    is also the origin of the intervals; ``minutes`` is the interval width.
    """

    pattern: str = DEFAULT_PATTERN
    start: str = "00:00:00.000"
    end: str = "23:59:59.666"
    minutes: int = 1
    num_files: int = 1

    def __post_init__(self):
        parse_time_of_day(self.start)
        parse_time_of_day(self.end)
        if not isinstance(self.minutes, int) or self.minutes < 1:
            raise ValueError(f"interval minutes must be an integer >= 1: {self.minutes!r}")
        if not isinstance(self.num_files, int) or self.num_files < 1:
            raise ValueError(f"number of output files must be >= 1: {self.num_files!r}")

    @property
    def start_ms(self) -> int:
        return parse_time_of_day(self.start)

    @property
    def end_ms(self) -> int:
        return parse_time_of_day(self.end)

    @property
    def width_ms(self) -> int:
        return self.minutes * 60_000


# Values the analyser falls back to when a parameter is absent or mistyped.
CODE_DEFAULTS = ReportParams()

# The parameter set the analyser ships with in its configuration file.
SHIPPED = ReportParams(start="11:04:23.777", end="15:48:08.258", minutes=5)
