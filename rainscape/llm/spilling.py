"""A priority queue that keeps a bounded number of messages in memory."""

from __future__ import annotations

import heapq
import struct
import uuid
from collections.abc import Iterator

from pyarrow import fs

_RECORD = struct.Struct("<24sqq")
_READ = 4096 * _RECORD.size

Message = tuple[bytes, int, int]  # 24 bytes by which messages are sorted, and two numbers


class SpillingQueue:
    """Messages in the order of their keys, smallest first.

    When more than ``most`` messages wait in memory, the later half is written to
    ``folder`` as a sorted run, which is read back piece by piece when its turn
    comes and removed at its end.
    """

    def __init__(self, folder: str, most: int = 200_000) -> None:
        self.folder, self.most = folder, most
        self.waiting: list[Message] = []
        self.runs: list[tuple[Message, int, Iterator[Message]]] = []
        self.spilled = 0

    def push(self, message: Message) -> None:
        heapq.heappush(self.waiting, message)
        if len(self.waiting) > self.most:
            self._spill()

    def _spill(self) -> None:
        self.waiting.sort()
        half = len(self.waiting) // 2
        later, self.waiting = self.waiting[half:], self.waiting[:half]
        files, folder = fs.FileSystem.from_uri(self.folder)
        files.create_dir(folder, recursive=True)
        path = f"{folder}/{uuid.uuid4().hex}.run"
        with files.open_output_stream(path) as out:
            for at in range(0, len(later), 4096):
                out.write(b"".join(_RECORD.pack(*m) for m in later[at : at + 4096]))
        self.spilled += 1
        self._next(self.spilled, self._read(files, path))

    @staticmethod
    def _read(files: fs.FileSystem, path: str) -> Iterator[Message]:
        with files.open_input_stream(path) as run:
            while data := run.read(_READ):
                yield from _RECORD.iter_unpack(data)
        files.delete_file(path)

    def _next(self, number: int, run: Iterator[Message]) -> None:
        if message := next(run, None):
            heapq.heappush(self.runs, (message, number, run))

    def first(self) -> bytes | None:
        """The smallest key that waits."""
        heads = [queue[0] for queue in (self.waiting, [r[0] for r in self.runs[:1]]) if queue]
        return min(heads)[0] if heads else None

    def pop(self) -> Message:
        if self.runs and (not self.waiting or self.runs[0][0] < self.waiting[0]):
            message, number, run = heapq.heappop(self.runs)
            self._next(number, run)
            return message
        return heapq.heappop(self.waiting)
