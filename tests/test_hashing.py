import datetime as dt
import decimal

import pytest

from loadwright.functions.hashing import hash_text, row_hash, stamp_rows, with_key_value_hashes


def test_safe_and_plain_vectors(spark):
    df = spark.createDataFrame([(1, 23), (12, 3)], "a int, b int")
    got = df.select(hash_text(df).alias("t"), row_hash(df).alias("s"), row_hash(df, encoding="plain").alias("p")).collect()
    assert [tuple(r) for r in got] == [
        ("1:12:23", "a40629d1fbd7d99d1a220fb7912106ff", "202cb962ac59075b964b07152d234b70"),
        ("2:121:3", "9b4ce92f4a93cb6ad9fea95cfd871e6b", "202cb962ac59075b964b07152d234b70"),
    ]


def test_null_empty_and_tilde(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a", "~")], "a string, b string")
    got = df.select(hash_text(df).alias("t"), row_hash(df).alias("s"), row_hash(df, encoding="plain").alias("p")).collect()
    assert [tuple(r) for r in got] == [
        ("1:a~", "d8357ed33ce4f4b25a65e040621813c8", None),
        ("1:a0:", "781fc5ed55f2cd7fa6340509511e6a68", "0cc175b9c0f1b6a831c399e269772661"),
        ("1:a1:~", "632d5d79950303e6151ed7aaced60890", "203f7064ac64e4e47c1a67e95c6a85af"),
    ]


def test_text_forms_of_types(spark):
    row = (decimal.Decimal("1.50"), dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 3, 4, 5, 6), True, "Ødrun ä")
    df = spark.createDataFrame([row], "d decimal(18,2), day date, ts timestamp_ntz, b boolean, s string")
    text = df.select(hash_text(df)).first()[0]
    assert text == "4:1.5010:2024-01-0526:2024-01-05 03:04:05.0000064:true7:Ødrun ä"


def test_hash_and_stamp_columns_are_skipped(spark):
    df = spark.createDataFrame([(1, "x", dt.datetime(2024, 1, 1))], "a int, hash_key string, etl_recorded_ts timestamp_ntz")
    assert df.select(hash_text(df)).first()[0] == "1:1"
    stamped = stamp_rows(df, dt.datetime(2024, 1, 15))
    r = stamped.first()
    assert r["etl_recorded_ts"] == dt.datetime(2024, 1, 15)
    assert r["hash_key"] == spark.sql("select md5('1:1')").first()[0]


def test_no_columns_hash_none(spark):
    df = spark.range(1).select()
    assert df.select(row_hash(df)).first()[0] == spark.sql("select md5('none')").first()[0]


def test_unknown_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        row_hash(df, ["a", "a "])


def test_key_and_value_hashes_equal_for_equal_keys(spark):
    df = spark.createDataFrame([("k", 1), ("k", 2), (None, 3)], "k string, v int")
    out = with_key_value_hashes(df, ["k"], ["v"]).collect()
    assert out[0]["key_hash_key"] == out[1]["key_hash_key"] != out[2]["key_hash_key"]
    assert out[2]["key_hash_key"] == spark.sql("select md5('~')").first()[0]
    assert len({r["value_hash_key"] for r in out}) == 3


def test_timestamp_text_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0),)], "ts timestamp_ntz")
        assert df.select(hash_text(df)).first()[0] == "26:2024-03-10 02:30:00.000000"
        inst = spark.sql("select timestamp_micros(1710037800000001) as t")   # 2024-03-10 02:30:00.000001 UTC
        assert inst.select(hash_text(inst)).first()[0] == "26:2024-03-10 02:30:00.000001"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
