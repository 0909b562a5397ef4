"""The column profile, with its rows dealt to many tasks."""

from payguard.operators import profile


def test_profile_tells_apart_so_many_rows_a_task(spark, monkeypatch):
    monkeypatch.setattr(profile, "TASK_ROWS", 50)
    df = spark.createDataFrame([(i, None if i % 2 else float("nan") if i % 4 else i % 5 + 0.5, "x") for i in range(400)], "a int, b double, c string")
    assert sorted(map(tuple, profile.column_profile(df).collect())) == [("a", "int", 0, 400), ("b", "double", 300, 6), ("c", "string", 0, 1)]
