"""Session helpers: shuffle sizing and the shared work folder."""

from loanrisk import session


def test_shuffle_partitions_follow_input_size():
    assert session.shuffle_partitions_for(0) == 8
    assert session.shuffle_partitions_for(100 * 1024**4) == 819_200


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    a, b = session.work_dir(spark, "job"), session.work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
