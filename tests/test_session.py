from types import SimpleNamespace

import pytest

from lakeladder.plans.environment import Environment
from lakeladder.session import run_in_parallel, materialize, scratch_folder


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_run_in_parallel_completes_all_jobs_and_reports_all_failures(spark):
    finished = []
    with pytest.raises(ZeroDivisionError) as exc_info:
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: {}["second"], lambda: finished.append(True)]
        )
    assert finished and "second" in exc_info.value.__notes__[0]
    assert run_in_parallel(spark, [lambda: 1, lambda: 2]) == [1, 2]


def test_environment_rejects_unsafe_name(env):
    with pytest.raises(ValueError, match="environment"):
        Environment("dev; drop", env.warehouse)
