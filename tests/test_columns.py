import datetime as dt


from loadwright.functions.columns import region_of, to_zone


def test_region_examples(spark):
    df = spark.createDataFrame([(7,), (8,), (25,), (26,), (None,), (-1,), (0,), (22,)], "n int")
    got = [r[0] for r in df.select(region_of("n")).collect()]
    assert got == ["NORTH AMERICA", "SOUTH AMERICA", "ASIA PACFIC", "UNKNOWN", "UNKNOWN", "UNKNOWN",
                   "NORTH AMERICA", "ASIA PACFIC"]


def test_to_zone_across_daylight_saving(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 7, 59, 59),), (dt.datetime(2024, 3, 10, 8, 0, 0),), (None,)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(to_zone("ts", "America/Chicago")).collect()]
    assert got == [dt.datetime(2024, 3, 10, 1, 59, 59), dt.datetime(2024, 3, 10, 3, 0, 0), None]
    assert dict(df.select(to_zone("ts", "America/Chicago").alias("x")).dtypes)["x"] == "timestamp_ntz"
