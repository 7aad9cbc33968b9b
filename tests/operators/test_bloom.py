from tallyhouse.operators.bloom import bloom_semi_join


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-25_000, 25_000)
    filtered_df = bloom_semi_join(df, df.filter("id % 10 = 0"), "id")
    assert filtered_df.filter("id % 10 = 0").count() == 5000
    assert filtered_df.count() < 5000 + 45_000 / 30
    assert bloom_semi_join(df, df.limit(0), "id").isEmpty()
