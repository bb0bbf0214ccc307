from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillwatch.filesystem import Folder, UniqueFolder
from tillwatch.parallel import map_concurrently
from tillwatch.scratch import (
    IterationCheckpoints,
    materialize,
    scratch_path,
    scratch_scope,
)


def first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    scratch_file = first_input_file(materialize(spark.range(3)))
    assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_iteration_retains_last_two_checkpoints(spark):
    checkpoints = IterationCheckpoints("state")
    files = [first_input_file(checkpoints.advance(spark.range(3))) for _ in range(3)]
    assert [file.exists() for file in files] == [False, True, True]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_file = first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = map_concurrently(
            spark, lambda n: first_input_file(materialize(spark.range(n))), [1, 2]
        )
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_cleanup_preserves_user_provided_directory(spark, tmp_path):
    user_dir = tmp_path / "given"
    user_dir.mkdir()
    UniqueFolder(spark, str(user_dir)).remove_if_own()
    Folder(spark, str(user_dir)).remove_if_own()
    assert list(tmp_path.iterdir()) == [user_dir]
