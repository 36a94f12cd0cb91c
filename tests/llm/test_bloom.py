import pytest

from formflow.llm import bloom
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("max_words", [1, bloom.MAX_WORDS])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_join_matches_plain_join_regardless_of_filter_saturation(
    spark, monkeypatch, how, max_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    large_df = spark.range(500).selectExpr("nullif(id % 400, 3) AS key", "id AS wide")
    small_df = spark.range(0, 900, 9).selectExpr("id AS key", "-id AS verdict")
    assert_same_rows(
        bloom.bloom_join(large_df, small_df, "key", how),
        large_df.join(small_df, "key", how),
    )
