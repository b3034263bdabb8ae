"""Staged commits that update a folder of part files only after the new files are fully written.

New files are written to a staging directory and then renamed into place. Replaced files are
archived under ``_history`` for rollback or expiry by storage lifecycle rules. Renames are recorded
in a write-ahead journal, so the next write can complete an interrupted commit.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from tillhouse.filesystem import Location, OwnedFolder
from tillhouse.runtime import utc_now

HISTORY_DIR = "_history"

# Writes part files to a path that does not exist yet.
Writer = Callable[[str], object]
Move = tuple[str, str]


@dataclass(frozen=True)
class VersionedFolder:
    """The versioned folder ``name`` under ``root``. Supports only one writer at a time.

    ``label`` names its history directory. ``other_names`` lists alternative folder names for the
    same table, for example in another format.
    """

    root: Location
    name: str
    label: str
    other_names: Sequence[str] = ()

    @property
    def place(self) -> Location:
        return self.root / self.name

    def find(self) -> Location | None:
        """Locate the table, using the archived copy if a commit was interrupted between renames."""
        for name in (self.name, *self.other_names):
            if any((self.root / name).names()):
                return self.root / name
        archive_paths = (
            target
            for source, target in self._pending()
            if source in (self.name, *self.other_names)
        )
        return next(
            (
                self.root / path
                for path in archive_paths
                if any((self.root / path).names())
            ),
            None,
        )

    def replace(self, writer: Writer) -> None:
        """Replace the table with the output of ``writer``, whichever name it is stored under."""
        commit_dir, commit_path = self._stage(writer)
        existing_names = [
            name
            for name in (self.name, *self.other_names)
            if (self.root / name).exists()
        ]
        if existing_names:
            archive_moves = [
                (name, f"{commit_path}/old/{name}") for name in existing_names
            ]
            self._commit(
                commit_dir,
                [*archive_moves, (f"{commit_path}/new/{self.name}", self.name)],
            )
        else:
            (commit_dir / f"new/{self.name}").move_to(self.place)
            commit_dir.remove()

    def patch(self, writer: Writer, outdated: Sequence[str]) -> None:
        """Replace only the ``outdated`` files with the output of ``writer``."""
        commit_dir, commit_path = self._stage(writer)
        staging_path = f"new/{self.name}"
        add_moves = [
            (f"{commit_path}/{staging_path}/{f}", f"{self.name}/{f}")
            for f in (commit_dir / staging_path).names()
        ]
        archive_moves = [
            (f"{self.name}/{file}", f"{commit_path}/old/{file}") for file in outdated
        ]
        self.place.make_folder()
        self._commit(commit_dir, [*add_moves, *archive_moves])

    def finish(self) -> None:
        """Apply any pending renames from the journal. Call this before reading data to modify."""
        if not self._journal.exists():
            return
        for source, target in self._pending():
            if (self.root / source).exists() and not (self.root / target).exists():
                (self.root / source).move_to(self.root / target)
        self._journal.move_to(
            self.root / f"{self._history}/{_generate_unique_name()}.json"
        )

    @property
    def _history(self) -> str:
        return f"{HISTORY_DIR}/{self.label}"

    @property
    def _journal(self) -> Location:
        return self.root / f"{self._history}/pending.json"

    def _pending(self) -> list[Move]:
        return json.loads(self._journal.read_bytes()) if self._journal.exists() else []

    def _stage(self, writer: Writer) -> tuple[OwnedFolder, str]:
        self.finish()
        commit_path = f"{self._history}/{_generate_unique_name()}"
        commit_dir = self.root.new_folder(commit_path)
        try:
            (commit_dir / "new").make_folder()
            writer(f"{commit_dir.uri}/new/{self.name}")
        except BaseException:
            commit_dir.remove()
            raise
        return commit_dir, commit_path

    def _commit(self, commit_dir: Location, moves: list[Move]) -> None:
        (commit_dir / "old").make_folder()
        self._journal.write_bytes(json.dumps(moves).encode())
        self.finish()


def _generate_unique_name() -> str:
    return f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
