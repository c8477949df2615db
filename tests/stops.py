"""Failure injection helpers that interrupt a job just before each write is committed."""

from pyspark.errors import StreamingQueryException

from tallyhouse.sources import folders


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


class FailureInjector:
    """Track interrupted writes so that each one fails only once."""

    def __init__(self):
        self.targets = set()

    @property
    def count(self):
        return len(self.targets)

    def retry(self, job):
        """Run ``job``, retrying after each injected failure until it succeeds."""
        while True:
            failures_before = self.count
            try:
                return job()
            except (InjectedFailure, StreamingQueryException):
                if self.count == failures_before:
                    raise


def fail_before_each_write(monkeypatch, within=""):
    """Fail the first attempt to publish each directory under ``within``."""
    injector = FailureInjector()
    original_move = folders.move

    def move_or_fail(spark, source, target):
        if target.startswith(within) and target not in injector.targets:
            injector.targets.add(target)
            raise InjectedFailure(target)
        original_move(spark, source, target)

    monkeypatch.setattr(folders, "move", move_or_fail)
    return injector


def fail_after_each_batch(job, injector):
    """Fail a stream once per micro-batch, after the batch is written but before it is committed."""
    original_write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        if batch_id not in injector.targets:
            injector.targets.add(batch_id)
            raise InjectedFailure(batch_id)

    job.write_batch = write_then_fail
    return job
