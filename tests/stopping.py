"""Simulate a job failure just before a write is committed."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from matchlake.sources.files import HadoopFileSystem


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at(table):
    """Expect the enclosed job to write a load to ``table``, and fail it before the commit."""
    original_rename = HadoopFileSystem.rename
    table_name = Path(table.path).name
    commit_paths = f"{table.path}/", str(Path(table.path).parent / "_next" / table_name)

    def rename_or_fail(fs, source_path, new_path):
        if commit_paths[0] in new_path or new_path.endswith(commit_paths[1]):
            raise SimulatedJobFailure
        original_rename(fs, source_path, new_path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(HadoopFileSystem, "rename", rename_or_fail)
        yield
