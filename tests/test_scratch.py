from pathlib import Path

import pytest

from modelyard.runtime import (
    map_concurrently,
    own_scratch,
    scratch_path,
    get_checkpoint_dir,
    stash,
)


def test_scratch_context_cleans_up_only_its_own_tables(spark, output):
    outer_df = stash(spark.range(3))
    with own_scratch(spark):
        scratch_dir = Path(scratch_path(spark, "any")).parent
        tables = map_concurrently(spark, stash, [spark.range(4), spark.range(5)])
        with own_scratch(spark):
            published_df = output.table("numbers", stash(tables[0]))
        assert Path(scratch_path(spark, "any")).parent == scratch_dir
        assert len(list(scratch_dir.iterdir())) == 2
    assert not scratch_dir.exists()
    assert (outer_df.count(), published_df.count()) == (3, 4)


def test_scratch_context_cleans_up_on_exception(spark):
    with pytest.raises(KeyError), own_scratch(spark):
        scratch_dir = Path(scratch_path(spark, "any")).parent
        raise KeyError
    assert not scratch_dir.exists()
    assert Path(scratch_path(spark, "any")).parent == Path(get_checkpoint_dir(spark))
