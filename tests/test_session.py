from clickloom.session import checkpoint_root, fresh_work_path


def test_work_paths_live_under_the_shared_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = checkpoint_root(spark)
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert root.endswith("/_clickloom")
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = fresh_work_path(spark, "job"), fresh_work_path(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
