"""Whether a path exists: only a missing path counts as absent."""

from unittest.mock import MagicMock

import pytest

from tidemark.sources.tables import exists


def test_missing_and_present_paths(spark, scratch):
    assert exists(spark, scratch + "/none") is False
    spark.range(1).write.parquet(scratch + "/some")
    assert exists(spark, scratch + "/some") is True


def test_another_failure_is_raised():
    session = MagicMock()
    path = session.sparkContext._jvm.org.apache.hadoop.fs.Path.return_value
    path.getFileSystem.return_value.globStatus.side_effect = PermissionError("access denied")
    with pytest.raises(PermissionError):
        exists(session, "/denied")
