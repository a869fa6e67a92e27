"""Identity resolution: link responses that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct

from formhouse.functions.names import surrogate_key
from formhouse.functions.people import usable_address, usable_student_number
from formhouse.operators.components import connected_components
from formhouse.operators.joins import join_aggregated
from formhouse.runtime import materialize
from formhouse.schema import ROW_KEY_COLUMNS


def resolve_respondent_identities(harmonized_df: DataFrame) -> DataFrame:
    """Assign each response to a person based on shared email addresses and student numbers.

    Graph edges link emails to student numbers rather than responses to responses, so a placeholder
    entered by a third of all respondents is still a single node. Both identifiers are hashed before
    anything is written, and each person is identified by the row key of their first response.
    """
    email = usable_address(col("email"))
    student_number = usable_student_number(col("npm"))
    hashed_df = materialize(
        harmonized_df.select(
            *ROW_KEY_COLUMNS,
            surrogate_key(email).alias("address"),
            surrogate_key(student_number).alias("number"),
        )
    )
    components_df = connected_components(
        hashed_df.select("address", "number").dropna().distinct()
    )
    linked_df = (
        hashed_df.withColumn("node", coalesce("address", "number"))
        .dropna(subset="node")
        .join(components_df, "node", "left")
        .select(
            *ROW_KEY_COLUMNS,
            "address",
            "number",
            coalesce("component", "node").alias("person"),
        )
    )
    persons_df = (
        linked_df.groupBy("person", "address", "number")
        .agg(F.min(struct(*ROW_KEY_COLUMNS)).alias("first"), count("*").alias("rows"))
        .groupBy("person")
        .agg(
            F.min("first")["sheet_id"].alias("first_sheet_id"),
            F.min("first")["row_no"].alias("first_row_no"),
            F.sum("rows").alias("responses"),
            count_distinct("address").alias("addresses"),
            count_distinct("number").alias("numbers"),
        )
    )
    return join_aggregated(linked_df, persons_df, ["person"]).drop(
        "person", "address", "number"
    )
