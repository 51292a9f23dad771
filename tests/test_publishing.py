"""Published tables are replaced in one step."""

import pytest

from driftwood import runtime
from driftwood.jobs import sessions as jobs
from driftwood.sinks.tables import current_version, read_published, replace_table


def test_second_version_replaces_the_first_and_a_failing_one_does_not(spark, tmp_path):
    path = str(tmp_path / "mart")
    assert current_version(spark, path) is None
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    replace_table(spark.range(3), path)
    opened = read_published(spark, path)
    replace_table(spark.range(5), path, "id int")
    assert read_published(spark, path).schema.simpleString() == "struct<id:int>"
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(9).selectExpr("if(id < 8, id, raise_error('made to fail')) AS id"), path)
    assert read_published(spark, path).count() == 5
    assert opened.count() == 3
    # A mart may be computed from its own published version.
    replace_table(read_published(spark, path).filter("id > 0"), path)
    assert read_published(spark, path).count() == 4


def test_mart_has_a_lasting_place(spark, sf0001):
    returned = jobs.user_activity_daily(spark, sf0001)
    jobs.user_activity_daily(spark, sf0001)
    published = read_published(spark, runtime.published_path(spark, "user_activity_daily"))
    assert published.count() == returned.count() and published.exceptAll(returned).isEmpty()
