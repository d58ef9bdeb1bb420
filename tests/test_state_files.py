"""Test that an available-now run checkpoints its state as SST files, so a restart has no changelog to replay."""

from cograph.sources.tables import SCHEMAS
from cograph.streaming.activity import ClubActivityTracker
from tests.support import assert_rows_equal, at, make_df


def test_available_now_run_writes_sst_files_and_no_changelog(spark, tmp_path):
    make_df(spark, [(1, 1, 1.0, at(), at())], SCHEMAS["ratings"]).write.parquet(
        str(tmp_path / "inbox")
    )
    job = ClubActivityTracker(
        spark,
        str(tmp_path / "job"),
        make_df(spark, [(1, 10)], "user_id long, club_id long"),
        1,
    )
    [query] = job.start(
        spark.readStream.schema(SCHEMAS["ratings"]).parquet(str(tmp_path / "inbox"))
    )
    query.awaitTermination()
    assert_rows_equal(job.read(), [(10, at().date(), 1, 0, 1)])
    assert list(tmp_path.rglob("*.sst")) and not list(tmp_path.rglob("*.changelog"))
