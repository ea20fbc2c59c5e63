"""Test that published identifiers compress to nearly their raw binary size."""

from musterbook.sources.datasets import store


def test_hexadecimal_identifiers_are_compressed(spark, tmp_path):
    ids_df = spark.range(5000, numPartitions=1).selectExpr(
        "sha2(CAST(id AS string), 256) AS id"
    )
    assert store(ids_df, f"{tmp_path}/ids").distinct().count() == 5000
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 5000 * 45
