"""Helpers for declaring schemas and conforming DataFrames to them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from varve.functions.text import parse_lossless

Schema = Mapping[str, str]
"""A mapping of column names to Spark SQL types, in table order."""


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to their types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    nulls = ", ".join(f"CAST(NULL AS {data_type})" for data_type in schema.values())
    return spark.sql(
        f"SELECT * FROM VALUES ({nulls}) AS nulls({', '.join(schema)}) WHERE false"
    )


def parse_text(
    df: DataFrame, schema: Schema, required: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns into their declared types; other columns pass through.

    Invalid rows get an error message in ``reason`` and their original values as JSON in ``text``.
    """
    error_exprs = [
        *(
            f"if(raw.{name} IS NOT NULL AND {name} IS NULL, '{name} is not a {data_type}', NULL)"
            for name, data_type in schema.items()
        ),
        *(f"if(raw.{name} IS NULL, '{name} is missing', NULL)" for name in required),
    ]
    return (
        df.selectExpr("*", f"struct({', '.join(schema)}) AS raw")
        .withColumns(
            {
                name: parse_lossless(name, data_type)
                for name, data_type in schema.items()
            }
        )
        .selectExpr(
            "*", f"nullif(concat_ws('; ', {', '.join(error_exprs)}), '') AS reason"
        )
        .selectExpr("* EXCEPT (raw)", "if(reason IS NULL, NULL, to_json(raw)) AS text")
    )
