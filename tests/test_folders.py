"""Tests for shared storage folders and versioned journals."""

from types import SimpleNamespace

import pytest

from lastknown.session import get_shared_folder
from lastknown.sources.folders import Journal, create_work_folder


def test_work_folders_are_created_under_configured_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    first_path, second_path = (
        create_work_folder(configured_session, "job").path for _ in range(2)
    )
    assert first_path.startswith(f"{tmp_path}/job-")
    assert first_path != second_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_only_temporary_folders_can_be_removed(folder):
    with folder.fresh("scratch") as scratch:
        scratch.publish_json("note.json", {"text": "é"})
        assert scratch.read_json("note.json") == {"text": "é"}
        assert not hasattr(scratch / "..", "remove")
    assert folder.names() == []
    assert not hasattr(folder, "remove")


def test_new_journal_reader_finds_latest_version(folder):
    writer = Journal(folder, 0)
    for version in range(20):
        assert Journal(folder, 0).latest() == writer.latest() == (version, version)
        writer.publish(version + 1, version + 1)


def test_two_writers_cannot_publish_the_same_version(folder):
    Journal(folder, {}).publish(1, "first")
    with pytest.raises(FileExistsError):
        Journal(folder, {}).publish(1, "second")
    assert Journal(folder, {}).latest() == (1, "first")
