from loadwright.sources.variant import variant_columns


def test_typed_paths(spark):
    # made-up payloads for the test, including a truncated one
    df = spark.createDataFrame([(1, '{"k": 7, "tags": ["a", "b"], "d": {"os": "ios"}, "r": {"s": 0.5}}'),
                                (2, '{"k": "x", "tags": "no", "d": {"os": 3}, "r": {"s": 2}}'),
                                (3, '{bad'), (4, None), (5, '{"K": 7, "k": null}')], "id int, p string")
    fields = {"k": ("$.k", "int"), "tags": ("$.tags", "array<string>"), "os": ("$.d.os", "string"),
              "s": ("$.r.s", "double")}
    got = {r["id"]: (r["k"], r["tags"], r["os"], r["s"]) for r in variant_columns(df, "p", fields, ["id"]).collect()}
    assert got == {1: (7, ["a", "b"], "ios", 0.5), 2: (None, None, None, 2.0), 3: (None, None, None, None),
                   4: (None, None, None, None), 5: (None, None, None, None)}
