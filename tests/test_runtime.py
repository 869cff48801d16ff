"""Tests for scratch storage, file system helpers and concurrent jobs."""

from types import SimpleNamespace

import pytest

from meterhouse.runtime.files import HadoopFileSystem
from meterhouse.runtime.scratch import checkpoint, get_shared_folder
from meterhouse.runtime.session import broadcast_limit, run_concurrently


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"


def test_shared_folder_falls_back_to_local_dir_only_in_local_mode():
    assert "meterhouse-" in get_shared_folder(make_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))


@pytest.mark.parametrize(
    ("text", "limit"), [("-1", -1), ("10485760b", 10 << 20), ("64MB", 64 << 20)]
)
def test_broadcast_limit_parses_size_strings(spark, setting, text, limit):
    setting("spark.sql.autoBroadcastJoinThreshold", text)
    assert broadcast_limit(spark) == limit


def test_checkpointed_iterative_joins_do_not_stall_planner(spark):
    df = spark.range(3)
    for _ in range(20):
        df = checkpoint(df.join(df, "id").join(df, "id"))
    assert df.count() == 3


def test_create_text_does_not_overwrite_existing_file(spark, folder):
    fs = HadoopFileSystem(spark, folder)
    fs.create_text(f"{folder}/notes/a.txt", "première")
    with pytest.raises(FileExistsError):
        fs.create_text(f"{folder}/notes/a.txt", "second")
    assert fs.names(f"{folder}/notes") == ["a.txt"]
    assert fs.read_text(f"{folder}/notes/a.txt") == "première"


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    try:
        actual = run_concurrently(
            spark, lambda n: (n, context.getLocalProperty("owner")), range(20)
        )
    finally:
        context.setLocalProperty("owner", None)
    assert actual == [(n, "nightly") for n in range(20)]
