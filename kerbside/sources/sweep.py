"""Checkpoint a table's retention progress so that purged partitions are not scanned again.

An expired partition leaves a folder that is empty or contains only rows with null timestamps. A
table accumulates thousands per year. The checkpoint lets purges and time-range reads skip them.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass

from kerbside.sources.files import SharedPath


@dataclass(frozen=True)
class SweepMark:
    """A retention checkpoint recording which partition folders have been purged.

    Folders whose names sort below ``before`` have no timestamped rows unless listed in ``pending``.
    The default checkpoint marks nothing as purged, so it is valid for any table.
    """

    before: str = ""
    pending: frozenset[str] = frozenset()

    @classmethod
    def load(cls, file: SharedPath) -> "SweepMark":
        """Load the checkpoint, falling back to the default if the file is missing or truncated."""
        try:
            state = json.loads(file.read_text())
        except (OSError, ValueError):
            return cls()
        return cls(state["before"], frozenset(state["pending"]))

    def save(self, file: SharedPath) -> None:
        file.write_text(
            json.dumps({"before": self.before, "pending": sorted(self.pending)})
        )

    def clears(self, folder: str) -> bool:
        return folder < self.before and folder not in self.pending

    def revised(
        self,
        scanned_folders: Collection[str],
        populated_folders: Collection[str],
        before: str = "",
    ) -> "SweepMark":
        """Return an updated checkpoint, given which scanned folders may still have timestamped rows.

        Advancing the checkpoint to ``before`` requires scanning every newly covered folder.
        """
        before = max(before, self.before)
        pending_folders = {folder for folder in populated_folders if folder < before}
        return SweepMark(
            before, self.pending.difference(scanned_folders) | pending_folders
        )
