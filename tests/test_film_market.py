import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelcast.operators.drift import measure_drift
from reelcast.plans.release_clashes import count_rivals
from tests.fixtures import FILM_SCHEMA, film


def test_copies_are_one_rival_and_none_of_each_other(spark):
    first = film(1, "2024-03-01", None, None, None, " drama,WAR ")
    rows = [first, (2, *first[1:]), film(3, "2024-3-8", None, None, None, "Drama"), film(4, "2024-03-09", None, None, None, None),
            film(5, "2024-02-30", None, None, None, "Drama")]
    got = {r["film_id"]: tuple(r)[1:] for r in count_rivals(spark.createDataFrame(rows, FILM_SCHEMA), 7).collect()}
    assert got == {1: (dt.date(2024, 3, 1), 1, 1, 1), 2: (dt.date(2024, 3, 1), 1, 1, 1),
                   3: (dt.date(2024, 3, 8), 2, 2, 1), 4: (dt.date(2024, 3, 9), 1, 1, 0)}


@pytest.mark.parametrize("part_rows", [1, 3, 1000])
def test_drift_is_the_same_however_values_are_spread(spark, part_rows):
    rows = [(False, float(v), None) for v in (1, 2, 3, 4)] + [(True, float(v), 1.0) for v in (3, 4, 5, 5)] + [(True, None, 1.0)]
    df = spark.createDataFrame(rows, "new boolean, a double, b double")
    got = {r["measure"]: tuple(r)[1:] for r in measure_drift(df, {"a": F.col("a"), "b": F.col("b")}, F.col("new"), part_rows).collect()}
    assert got == {"a": (0.0, 0.2, 0.5), "b": (1.0, 0.0, None)}
    old = measure_drift(df.where("NOT new"), {"a": F.col("a")}, F.col("new"), part_rows).collect()
    assert [tuple(r) for r in old] == [("a", 0.0, None, None)]


def test_drift_computes_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.range(100).selectExpr("double(id) AS a", "id % 3 = 0 AS new").mapInArrow(counted, "a double, new boolean")
    assert measure_drift(df, {"a": F.col("a")}, F.col("new"), 10).count() == 1 and read.value == 100
