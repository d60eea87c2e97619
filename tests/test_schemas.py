import pytest

from ridewatch.schemas import TABLE_DDL
from ridewatch.sources import tables


@pytest.mark.parametrize("name", sorted(TABLE_DDL))
@pytest.mark.parametrize("which", ["sf_tiny", "odd"])
def test_tables_have_the_record_schema(spark, request, which, name):
    folder = request.getfixturevalue(which)
    got = tables.read_table(spark, folder, name).schema.simpleString()
    want = spark.createDataFrame([], TABLE_DDL[name]).schema.simpleString()
    assert got == want
