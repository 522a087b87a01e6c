"""Tests for scratch storage and file utilities."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart.runtime import files
from starmart.runtime.output import write_and_reload
from starmart.runtime.scratch import (
    CHECKPOINT_DIR_KEY,
    Workspace,
    materialize,
    get_scratch_root,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark, "steps") as workspace:
        intermediate_df = workspace.save(spark.range(3))
        result_df = materialize(intermediate_df)
        paths = [
            Path(uri.removeprefix("file://")) for uri in intermediate_df.inputFiles()
        ]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert result_df.count() == 3


@pytest.mark.parametrize(
    "existing", ["out", "out/notes.txt", "out/party.csv", "out [1]/photos/1.png"]
)
def test_write_does_not_overwrite_non_table_files(spark, tmp_path, existing):
    (tmp_path / existing).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / existing).write_text("keep")
    with pytest.raises(FileExistsError):
        write_and_reload(spark.range(3), str(tmp_path), existing.partition("/")[0])
    assert (tmp_path / existing).read_text() == "keep"


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_text(spark, f"{tmp_path}/1.json", "é")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{tmp_path}/1.json", "other")
    assert (
        files.read_text(spark, files.find_last_glob_match(spark, f"{tmp_path}/*.json"))
        == "é"
    )
