"""Run configuration for the load and build stages."""

import tomllib
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

WALKING_DISTANCE_M = 100.0
RETENTION_DAYS = 7


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    Attributes:
        agency: Agency tag to insert if the database has no agency yet.
        as_of: Logical date of the run. Jobs never read the system clock, so rerunning
            with the same settings produces the same tables.
        retention_days: Calendar days of readings to retain, including ``as_of``. Vehicles
            not seen within this period are considered inactive.
        walking_distance_m: Maximum distance between two stops for a walking connection.
    """

    agency: str | None = None
    as_of: date = field(default_factory=date.today)
    retention_days: int = RETENTION_DAYS
    walking_distance_m: float = WALKING_DISTANCE_M

    def __post_init__(self) -> None:
        if self.retention_days < 1:
            raise ValueError("retention_days must be at least 1")
        if not self.walking_distance_m >= 0:
            raise ValueError("walking_distance_m must not be negative")

    @classmethod
    def from_file(cls, path: str | Path) -> "Settings":
        """Read settings from a TOML file whose keys are the attribute names."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))
