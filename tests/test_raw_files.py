"""A drop folder of raw files read as rows and classified.

File contents are made up for the test.
"""

import json
import os
import tempfile
from thermoline.sources.raw_files import OPEN_BYTES, DropFolderReader, read_drop_folder


def test_files_are_dealt_to_tasks_by_size(spark, tmp_path):
    for k in range(6):
        (tmp_path / f"f{k}.json").write_text("é" * k)
    groups = DropFolderReader(str(tmp_path), True, 2 * OPEN_BYTES).partitions()
    assert [len(g.files) for g in groups] == [2, 2, 2]
    assert sorted((r.size_bytes, r.body) for r in read_drop_folder(spark, str(tmp_path)).collect()) == [(2 * k, "é" * k) for k in range(6)]
    (tmp_path / "none").mkdir()
    assert read_drop_folder(spark, str(tmp_path / "none")).isEmpty()
