"""Per-drive reports with a grand total row for the whole corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def sum_with_total(df: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """Sum ``count_columns`` per dataset and overall in one pass, treating nulls as zero.

    The total row has ``is_total`` true and an empty dataset name, and exists even for empty input.
    """
    # A rollup over empty input has no grand total, so add a placeholder row with a null dataset.
    placeholder = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        "string(NULL) AS dataset"
    )
    return (
        df.unionByName(placeholder, allowMissingColumns=True)
        .rollup("dataset")
        .agg(
            expr("grouping(dataset) = 1 AS is_total"),
            *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns],
        )
        .where("is_total OR dataset IS NOT NULL")
        .selectExpr("is_total", "coalesce(dataset, '') AS dataset", *count_columns)
    )
