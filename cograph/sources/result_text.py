"""Read and write edge scores and clusters as sorted text, without headers or spaces.

Each output is a new directory whose part files, concatenated in part number order, form one sorted file.
"""

from pyspark.sql import DataFrame, SparkSession


def write_betweenness(scores_df: DataFrame, path: str) -> None:
    """Write ``src, dst, betweenness`` as lines like ``(2,4,12.0)``, sorted numerically by ``src``, then ``dst``."""
    sorted_df = scores_df.orderBy("src", "dst")
    sorted_df.selectExpr(
        "concat('(', src, ',', dst, ',', betweenness, ')')"
    ).write.text(path)


def read_betweenness(spark: SparkSession, path: str) -> DataFrame:
    """Read ``src, dst, betweenness`` from the output of :func:`write_betweenness`, without loss of precision."""
    fields_df = spark.read.text(path).selectExpr(
        "split(btrim(value, '()'), ',') AS fields"
    )
    return fields_df.selectExpr(
        "bigint(fields[0]) AS src",
        "bigint(fields[1]) AS dst",
        "double(fields[2]) AS betweenness",
    )


def write_communities(clusters_df: DataFrame, path: str) -> None:
    """Write ``cluster_id, members`` as lines like ``[1,2,10]``, sorted by smallest member."""
    clusters_df.orderBy("cluster_id").selectExpr(
        "concat('[', members, ']')"
    ).write.text(path)


def read_communities(spark: SparkSession, path: str) -> DataFrame:
    """Read ``cluster_id, size, line`` from the output of :func:`write_communities`."""
    return spark.read.text(path).selectExpr(
        "bigint(btrim(substring_index(value, ',', 1), '[]')) AS cluster_id",
        "length(value) - length(replace(value, ',')) + 1L AS size",
        "value AS line",
    )
