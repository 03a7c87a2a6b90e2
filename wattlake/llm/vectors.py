"""Clean and deduplicate embeddings for the vector operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, when


def clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one `vector` per `vec_id`, set to null if it is missing or has a null or non-finite component.

    Duplicate ids keep the greatest valid vector. Rows with a null id are dropped.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        embeddings.where(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(when(is_finite, col("embedding"))).alias("vector"))
    )
