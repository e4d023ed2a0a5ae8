"""Fault injection that fails a job after a partition's files are written but before it is committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from farpoint.sources.storage import PartitionStore


class InjectedFailure(Exception):
    """A simulated failure raised by a test."""


@contextmanager
def stop_at_write(store_name: str, part_suffix: str) -> Iterator[None]:
    original_publishing = PartitionStore.publishing

    @contextmanager
    def fail_before_commit(store: PartitionStore, name: str) -> Iterator[str]:
        with original_publishing(store, name) as output_dir:
            yield output_dir
            if store.root.endswith(store_name) and name.endswith(part_suffix):
                raise InjectedFailure(f"stopped at {name}")

    with patch.object(PartitionStore, "publishing", fail_before_commit):
        yield
