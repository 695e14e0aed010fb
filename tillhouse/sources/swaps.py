"""Commit changes to a Parquet table by swapping in staged files, with recovery and rollback.

Spark writes new files to a staging folder. The renames that commit them are recorded in a
write-ahead log before any is applied, so the next job to open the table completes an interrupted
swap. Replaced files are retained, so a rollback applies the same renames in reverse. The table
remains a plain Parquet folder compatible with any reader. Only one job may write to a table at
a time.
"""

import hashlib
import posixpath
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from typing import Any

from tillhouse.sources.folder import Folder

_PENDING = "_swaps/pending.json"
_DONE = "_swaps/done"
_FILES = "_swaps/files"
_FILE_THREADS = 32

# Striped locks stop a thread from recovering a swap that another thread in the job is committing.
_LOCKS = [threading.Lock() for _ in range(64)]


@dataclass(frozen=True)
class Swap:
    """A table commit: its label (unique per table), sequence number, renames and metadata."""

    label: str
    number: int
    moves: list[list[str]]
    note: dict[str, Any]

    def moves_folders(self) -> bool:
        """Return whether the swap adds or removes entire partitions."""
        return any(
            not any(path.endswith(".parquet") for path in move) for move in self.moves
        )


def _label_suffix(label: str) -> str:
    return f"-{hashlib.sha256(label.encode()).hexdigest()}.json"


def _parallel_map(func: Callable[[Any], Any], items: list[Any]) -> list[Any]:
    """Apply a file system operation to each item, using a thread pool for large inputs."""
    if len(items) <= 2 * _FILE_THREADS:
        return list(map(func, items))
    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        return list(pool.map(func, items))


def _parents(path: str) -> list[str]:
    """Return the ancestor folders of a relative path, outermost first."""
    segments = path.split("/")
    return ["/".join(segments[:depth]) for depth in range(1, len(segments))]


class Swaps:
    """Commits, recovers and rolls back swaps for the table in `folder`."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._renaming = _LOCKS[hash(folder.uri) % len(_LOCKS)]

    @staticmethod
    def new_staging() -> str:
        """Return a unique staging path for a new swap, relative to the table folder."""
        return f"{_FILES}/{uuid.uuid4().hex}"

    def earlier_files(self) -> str | None:
        """Return the folder of replaced and uncommitted files, or None if it does not exist."""
        self.finish_pending()
        return self._folder.path(_FILES) if self._folder.exists(_FILES) else None

    def find(self, label: str) -> Swap | None:
        """Return the committed swap with this label, or None."""
        self.finish_pending()
        names = self._folder.names_ending_in(_DONE, _label_suffix(label))
        return (
            Swap(**self._folder.read_record(f"{_DONE}/{names[0]}")) if names else None
        )

    def version(self) -> int:
        """Return the table version, which increments with every swap and rollback."""
        self.finish_pending()
        return self._folder.count(_DONE)

    def standing(self) -> Iterator[Swap]:
        """Lazily yield swaps, newest first, skipping rollbacks and the swaps they reverted."""
        self.finish_pending()
        rolled_back = set()
        for name in reversed(self._folder.names(_DONE)):
            swap = Swap(**self._folder.read_record(f"{_DONE}/{name}"))
            if "undoes" in swap.note:
                rolled_back.add(swap.note["undoes"])
            elif swap.label not in rolled_back:
                yield swap

    def swap(
        self,
        label: str,
        staging_dir: str,
        added: list[str],
        replaced: list[str],
        metadata: dict[str, Any],
    ) -> Swap:
        """Swap the table's `replaced` files for the `added` files under `staging_dir`."""
        archive_moves = [
            [path, f"{staging_dir}/_replaced/{index}"]
            for index, path in enumerate(self._leaving(replaced, added))
        ]
        publish_moves = [
            [f"{staging_dir}/{path}", path] for path in self._arriving(added)
        ]
        return self._carry_out(label, archive_moves + publish_moves, metadata)

    def undo_last(self) -> Swap | None:
        """Roll back the latest swap still in effect and return it, or None if there is none."""
        latest = next(self.standing(), None)
        if latest is None:
            return None
        reverse_moves = [
            [destination, source] for source, destination in reversed(latest.moves)
        ]
        self._carry_out(f"undo-{latest.label}", reverse_moves, {"undoes": latest.label})
        return latest

    def finish_pending(self) -> None:
        """Complete a swap that was interrupted, if there is one."""
        with self._renaming:
            if record := self._folder.read_record(_PENDING):
                self._finish(Swap(**record))

    def _leaving(self, replaced: Iterable[str], added: Iterable[str]) -> list[str]:
        """Return the paths to archive, using the whole folder where it would be left empty."""
        to_archive = set(replaced)
        target_dirs = {parent for path in added for parent in _parents(path)}
        candidate_dirs = {
            parent for path in to_archive for parent in _parents(path)
        } - target_dirs
        for parent in sorted(candidate_dirs, key=lambda path: -path.count("/")):
            contents = {
                posixpath.join(parent, name) for name in self._folder.names(parent)
            }
            if contents <= to_archive:
                to_archive -= contents
                to_archive.add(parent)
        return sorted(to_archive)

    def _arriving(self, added: list[str]) -> list[str]:
        """Return the paths to publish, using the whole folder where it is new to the table."""
        parents = {parent for path in added for parent in _parents(path)}
        new_dirs = {parent for parent in parents if not self._folder.exists(parent)}
        return sorted(
            {next((p for p in _parents(path) if p in new_dirs), path) for path in added}
        )

    def _carry_out(
        self, label: str, moves: list[list[str]], metadata: dict[str, Any]
    ) -> Swap:
        if self.find(label):
            raise ValueError(
                f"{self._folder.uri} already had a change labelled {label}."
            )
        if not all(_parallel_map(self._folder.exists, [source for source, _ in moves])):
            raise FileNotFoundError(
                f"Files that {label} needs have left {self._folder.uri}."
            )
        swap = Swap(label, self._folder.count(_DONE), moves, metadata)
        with self._renaming:
            self._folder.write_record(_PENDING, asdict(swap))
            self._finish(swap)
        return swap

    def _finish(self, swap: Swap) -> None:
        _parallel_map(self._move_once, swap.moves)
        self._move_once(
            [_PENDING, f"{_DONE}/{swap.number:010d}{_label_suffix(swap.label)}"]
        )

    def _move_once(self, move: list[str]) -> None:
        """Apply a move idempotently, resuming it if an earlier attempt or a reader started it."""
        source, destination = move
        try:
            self._folder.move(source, destination)
        except OSError:
            if not self._folder.exists(destination):
                raise
            if self._folder.exists(source):
                self._complete_copy(source, destination)

    def _complete_copy(self, source: str, destination: str) -> None:
        """Finish a non-atomic object store rename (a copy followed by a delete).

        The redundant copy is archived with the replaced files.
        """
        folder = self._folder
        if not folder.is_file(source):
            for name in folder.names(source):
                self._move_once([f"{source}/{name}", f"{destination}/{name}"])
        elif folder.size(destination) < folder.size(source):
            folder.move(destination, self.new_staging())
            folder.move(source, destination)
        if folder.exists(source):
            folder.move(source, self.new_staging())
