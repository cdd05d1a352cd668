"""Storage cleanup, strictly limited to paths created by this process.

A path can be deleted only if the code that created it registered it here, in memory. Ownership never
comes from stored data, arguments or configuration, so a wrong location or a corrupt commit cannot
cause data loss. Output from earlier runs is left to the storage system's retention tools.
"""

from fnmatch import fnmatch

from stonetrade.storage.files import Location

# Files expected in a table directory: Spark's Parquet output and the commit file.
_OWN_NAMES = ("part-*.parquet", "_SUCCESS", "_commit.json")

# Maps each owned path to the modification time of its last written file.
_finished_at: dict[str, int] = {}


def register_owned_path(location: Location, last_file: Location | None = None) -> None:
    """Register a file, or a directory and its last written file, that the caller just created at an unused path."""
    _finished_at[location.path] = (last_file or location).size_and_time()[1]


def remove_owned_path(location: Location, entry: str | None = None) -> bool:
    """Delete an owned file or directory, or one `entry` in it. Return True if the target no longer exists.

    Files added later by other writers are preserved, along with their parent directories.
    """
    target = location / entry if entry else location
    if location.path in _finished_at and target.exists():
        _remove(target, _finished_at[location.path], is_own=not entry)
        if not location.exists():
            del _finished_at[location.path]
    return not target.exists()


def _remove(target: Location, finished_at: int, is_own: bool = False) -> None:
    if target.is_file():
        is_own = is_own or any(
            fnmatch(target.path.rpartition("/")[2], pattern) for pattern in _OWN_NAMES
        )
        if is_own and target.size_and_time()[1] <= finished_at:
            target.unlink()
        return
    for name in target.names():
        _remove(target / name, finished_at)
    if not target.names():
        target.unlink()
