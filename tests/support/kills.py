"""Fault injection that simulates a job being killed during a partition overwrite."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest

from zonetrail.sinks import rewrite


@contextmanager
def killed_while_replacing_partitions(folder: Path):
    """Inject and expect a crash after old partitions under ``folder`` are deleted but before new ones are written."""
    original_replace_partitions = rewrite.replace_partitions

    def delete_partitions_and_raise(df, path, partition_by):
        if not Path(path).is_relative_to(folder):
            return original_replace_partitions(df, path, partition_by)
        for (value,) in df.select(*partition_by).distinct().collect():
            shutil.rmtree(f"{path}/{partition_by[0]}={value}")
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rewrite, "replace_partitions", delete_partitions_and_raise)
        yield
