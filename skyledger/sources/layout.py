"""The data lake layout, ``raw/<area>/<station>/<day>/<file>``, and rules for pruning listings."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

LISTING_SCHEMA = "file_path string, modified_at timestamp, body_bytes bigint"

_FOLDER_DEPTH = 4


class ListingEntry(NamedTuple):
    """A file or folder to list. A folder is filtered to ``days`` unless ``days`` is ``None``."""

    file_path: str
    days: list[str] | None
    modified_at: datetime | None = None
    body_bytes: int | None = None

    @property
    def is_folder(self) -> bool:
        """Whether this entry is a folder, indicated by a trailing slash."""
        return self.file_path.endswith("/")

    def child(self, name: str) -> ListingEntry | None:
        """Return the entry for subfolder ``name``, or ``None`` if it is hidden or pruned.

        Only the first date segment in a path is matched against ``days``.
        """
        path = f"{self.file_path}{name}/"
        if is_hidden(path):
            return None
        if self.days is None or not _is_iso_date(name):
            return ListingEntry(path, self.days)
        return ListingEntry(path, None) if name in self.days else None


def get_subfolder_depth(folder: str) -> int:
    """Return the expected number of subfolder levels below ``folder``, which ends in a slash."""
    return max(_FOLDER_DEPTH - folder.count("/"), 0)


def is_hidden(path: str) -> bool:
    """Return whether ``path`` is a temporary, checksum or marker file, or in a hidden folder."""
    return "/_" in path or "/." in path


def _is_iso_date(name: str) -> bool:
    try:
        return date.fromisoformat(name).isoformat() == name
    except ValueError:
        return False
