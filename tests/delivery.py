"""Helpers for feeding rows to a streaming job in micro-batches."""

import random
from pathlib import Path

from roadreel import schemas
from roadreel.streaming.arrivals import Inbox
from roadreel.streaming.frames import BufferedJob
from tests import odd_corpus


class InboxRunner:
    """Writes rows to an inbox, then starts a job and waits until it has processed them."""

    def __init__(
        self, spark, root: Path, name: str = "messages", schema: str = schemas.MESSAGES
    ):
        self.name = name
        self.folder = root / "in box 100%"
        self.output = str(root / "out")
        self.folder.mkdir()
        self.inbox = Inbox(spark, str(self.folder), schema)

    def send(self, rows: list[dict]) -> None:
        file_index = len(list(self.folder.iterdir()))
        odd_corpus.write_table(self.folder / f"{file_index}.parquet", self.name, rows)

    def buffered(self, job_class: type[BufferedJob], *args, **kwargs):
        return job_class(self.inbox.spark, self.output, self.inbox, *args, **kwargs)

    def run(self, job) -> None:
        stream_args = [] if isinstance(job, BufferedJob) else [self.inbox.stream()]
        job.start(*stream_args, availableNow=True).awaitTermination()

    def forget_that_the_last_increment_finished(self) -> None:
        """Simulate a crash between the job's commit and Spark's checkpoint commit."""
        commits_dir = Path(self.output, "checkpoint/commits")
        last_commit = max(
            path.name for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (last_commit, f".{last_commit}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def cut(rows: list[dict], num_batches: int, seed: int = 0) -> list[list[dict]]:
    bounds = [
        0,
        *sorted(random.Random(seed).sample(range(1, len(rows)), num_batches - 1)),
        len(rows),
    ]
    return [rows[start:end] for start, end in zip(bounds, bounds[1:])]
